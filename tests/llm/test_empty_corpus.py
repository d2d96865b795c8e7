import os

import pytest

import corpus_pipeline
from carelake.llm import language_id


def test_an_empty_table_gives_an_empty_result(spark, sf001, tmp_path):
    spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert language_id.language_job(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_without_any_language_to_learn_fail_rather_than_vanish(odd_documents):
    model = language_id.train(odd_documents.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd_documents, model).collect()} == {language_id.UNDETERMINED}
    with pytest.raises(Exception, match="no labelled documents"):
        language_id.with_known_language(odd_documents, model).count()
