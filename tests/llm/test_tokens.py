import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm.bpe import Encoder, encode, tokenizer_path
from carelake.llm.packing import pack, pack_documents, plan_sequences

PIECES = ["a", "th", "in", "é", "ß", "1", "23", "!", "'", "'s", " ", "  ", "\n", "\t", "\x1c", "\xa0", " ", "漢",
          "\U0001f600", "<|endoftext|>", "x" * 50, "_", "\x00", "​", "́"]


@pytest.mark.parametrize("leaf", [8, 1024])
def test_encoding_equals_the_tokenizers_library(leaf):
    own, draw = Encoder(tokenizer_path(), leaf=leaf), random.Random(3)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(1500)] + [None, ""]
    for start in range(0, len(texts), 400):
        part = texts[start : start + 400]
        ids, bounds = own.encode_all(pa.array(part))
        want = [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in part]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want
        assert own.decode_all(ids, bounds).to_pylist() == [t or "" for t in part]


def test_tree_concatenation_of_unsplit_text():
    own, draw = Encoder(tokenizer_path(), leaf=8), random.Random(4)
    for _ in range(100):
        text = "".join(draw.choices("etaoinshrdlé", k=draw.randint(17, 3000)))
        assert own.encode_long(text) == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_odd_documents_are_encoded(odd_documents, no_documents):
    rows = encode(odd_documents, tokenizer_path(), decode_back=True).collect()
    assert Counter((r.doc_id, r.decoded) for r in rows) == Counter((r.doc_id, r.text or "") for r in odd_documents.collect())
    assert encode(no_documents, tokenizer_path()).count() == 0


def test_plan_uses_every_piece_once_and_wastes_little():
    lengths = np.minimum(1024, np.random.default_rng(0).lognormal(6, 1, 50_000).astype(int) + 2)
    plan, used = plan_sequences(Counter(lengths.tolist()), 1024), Counter()
    for filling, times in plan:
        assert sum(filling) <= 1024
        for length in filling:
            used[length] += times
    assert used == Counter(lengths.tolist())
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 1024 + 1


def check_places(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_documents_are_packed_whole(spark, odd_documents, no_documents):
    rows = pack_documents(odd_documents, tokenizer_path(), capacity=64).collect()
    check_places(rows, 64)
    longest = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 5)
    assert all(a[1] + a[2] == b[1] for a, b in zip(longest, longest[1:])) and all(p[2] == 64 for p in longest[1:])
    assert pack_documents(no_documents, tokenizer_path()).count() == 0
    pieces = spark.range(500).selectExpr("id AS doc_id", "0 AS piece", "1 + id % 10 AS length")
    many = pack(pieces, capacity=10, per_block=30).collect()
    assert len(many) == 500 and len({r.sequence_id for r in many}) == 275
    check_places(many, 10)


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark):
    draw, size = random.Random(11), 16
    texts = [None, ""] + ["".join(draw.choices(PIECES, k=draw.randint(0, 60))) for _ in range(200)]
    tokenizer, want = Encoder(tokenizer_path()).tokenizer, set()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        want |= {(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path(), capacity=size).collect()
    check_places(rows, size)
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path().startswith(os.environ["TOKENIZER_DIR"])
