import os

import corpus_pipeline


def test_pipeline_packs_one_of_equal_documents_each(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()}
    rows = corpus_pipeline.run(spark, sf001).collect()
    kept = {r.doc_id for r in rows}
    texts = [" ".join(docs[i].split()) for i in kept]
    assert len(set(texts)) == len(texts) > len(docs) / 2
    lengths = {}
    for r in rows:
        lengths[r.sequence_id] = lengths.get(r.sequence_id, 0) + r.length
    assert max(lengths.values()) <= 1024
