import base64
import random

import pyarrow as pa
import tiktoken

from carelake.llm import rank_bpe


def library():
    with open(rank_bpe.ranks_path(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return ranks, tiktoken.Encoding("own", pat_str=rank_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_every_token_has_a_slot_of_its_own():
    ranks, _ = library()
    vocabulary = rank_bpe.Vocabulary(ranks)
    assert all(vocabulary.rank(token) == rank for token, rank in ranks.items())
    assert len(vocabulary.tokens) == len(ranks) and vocabulary.rank(b"no such token") is None


def test_ids_are_those_of_the_library(spark, odd_documents, no_documents):
    """Made-up texts of odd characters, some newer than others in Unicode, and very long pieces."""
    _, expected = library()
    draw = random.Random(3)
    pool = "ab'sreLL  \n\t 12½٣éßñ中文かな　 \u0085\xa0\x1c\x1fЖд!?<|>՘࢏裰\U0001f600\U000107bb\U00010940࢏ก"
    texts = ["".join(draw.choices(pool, k=draw.randint(0, 40))) for _ in range(5000)]
    texts += ["", None, "a" * 50_000, "ab" * 3000, " " * 5000, "\n" * 77 + "x", "<|endoftext|> x"]
    texts += ["".join(chr(draw.choice([draw.randint(32, 0xD7FF), draw.randint(0xE000, 0x1FFFF)])) for _ in range(30)) for _ in range(500)]
    encoder = rank_bpe.rank_encoder(rank_bpe.ranks_path())
    ids, bounds = encoder.encode_all(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [expected.encode_ordinary(t or "") for t in texts]
    assert encoder.decode_all(ids, bounds).to_pylist() == [(t or "").encode() for t in texts]

    found = rank_bpe.encode_by_ranks(odd_documents, rank_bpe.ranks_path()).collect()
    want = [(r.doc_id, expected.encode_ordinary(r.text or "")) for r in odd_documents.collect()]
    assert sorted(map(repr, ((r.doc_id, r.ids) for r in found))) == sorted(map(repr, want))
    assert rank_bpe.encode_by_ranks(no_documents, rank_bpe.ranks_path()).count() == 0
