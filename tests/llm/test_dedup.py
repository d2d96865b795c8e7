import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from carelake.llm import exact_dedup, repeats, simhash, substring_dedup, suffix_dedup


@pytest.fixture(scope="module")
def passages(spark):
    """Made-up texts of few words, with passages that many of them share."""
    draw = random.Random(5)
    phrase = lambda n: [draw.choice("ab cd ef gh ij kl mn op".split()) for _ in range(n)]
    shared = [phrase(draw.randint(5, 25)) for _ in range(6)]
    rows = [(None, None), (0, ""), (900, "ab " * 60)]
    for i in range(1, 150):
        words = phrase(draw.randint(0, 12))
        for _ in range(draw.randint(0, 3)):
            words += draw.choice(shared)[: draw.randint(4, 25)] + phrase(draw.randint(0, 6))
        rows.append((i, draw.choice([" ", "  ", "\n"]).join(words)))
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("crowd", [3, 1000])
def test_passages_match_brute_force(passages, monkeypatch, crowd):
    rows, docs = passages
    monkeypatch.setattr(repeats, "CROWD", crowd)
    size, first = 10, {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    order = lambda i: (i is None, i or 0)
    for i in sorted(words, key=order):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    want = set()
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - size + 1):
            if order(first[tuple(own[k : k + size])]) < order(i):
                gone |= set(range(k, k + size))
        want.add((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    assert {tuple(r) for r in substring_dedup.without_repeated_passages(docs, size).collect()} == want


@pytest.mark.parametrize("crowd", [1, 1000])
def test_passage_goes_from_every_copy_of_a_block(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    # Made-up words: an early document has the passage in other surroundings than the repeated blocks.
    a, b, c, d, e, f, passage = ([f"{name}{i}" for i in range(60)] for name in "abcdefp")
    rows = [(1, c + passage + d), (2, (a + passage + b) * 2), (None, e + passage + f), (None, ["x"] + e + passage + f)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    kept = {r.kept for r in substring_dedup.without_repeated_passages(docs).collect()}
    assert kept == {" ".join(words) for words in (c + passage + d, (a + b) * 2, e + f, ["x"] + e + f)}


@pytest.mark.parametrize("crowd", [3, 1000])
def test_strings_match_brute_force(passages, monkeypatch, crowd):
    rows, docs = passages
    monkeypatch.setattr(repeats, "CROWD", crowd)
    size, places = 30, defaultdict(int)
    texts = {i: (t or "").encode() for i, t in rows}
    for t in texts.values():
        for k in range(len(t) - size + 1):
            places[t[k : k + size]] += 1
    want = set()
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if places[t[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        want.add((i, len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(t, gone) if not g)))
    found = suffix_dedup.without_repeated_strings(docs, size).collect()
    assert {(*r[:4], bytes(r.kept)) for r in found} == want


@pytest.mark.parametrize("crowd", [1, 1000])
def test_strings_that_overlap_their_own_copy_go(spark, monkeypatch, crowd):
    """A word written again and again holds equal windows, although no other text has it."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(9)
    rows, want = [], {}
    for i in range(80):
        word = "".join(draw.sample("abcdefghijklmnop", draw.randint(4, 12)))
        times = 400 // len(word) + draw.randint(0, 3)
        rows.append((i, f"<{i}>{word * times}<{i}>"))
        want[i] = len(word) * times if len(word) * times >= 400 + len(word) else 0
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = suffix_dedup.without_repeated_strings(docs).collect()
    assert {r.doc_id: r.n_removed for r in found} == want and 0 < sum(map(bool, want.values())) < 80


def test_common_passages_and_long_periods_take_few_rows(spark):
    """A passage in very many texts is cut into few parts each; a text of one letter has few anchors."""
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage = letters(450)
    docs = spark.createDataFrame([(i, letters(300) + passage + letters(300)) for i in range(1100)], "doc_id long, text string")
    found = suffix_dedup.without_repeated_strings(docs).collect()
    assert {r.n_removed for r in found} <= set(range(450, 480)) and len(found) == 1100
    same = np.full(1_000_000, 97, np.uint8)
    first, _, _ = repeats.anchors(suffix_dedup.BYTES.hashes(same, None, None), np.array([0, len(same)]), 400, 134)
    assert len(first) < 10_000


def test_odd_documents_keep_their_rows(odd_documents, no_documents):
    for operator in (substring_dedup.without_repeated_passages, suffix_dedup.without_repeated_strings,
                     exact_dedup.exact_duplicates, simhash.near_duplicates):
        assert operator(odd_documents).count() == odd_documents.count()
        assert operator(no_documents).count() == 0


def test_exact_duplicates_match_brute_force(spark):
    draw = random.Random(7)
    rows = [(i, "".join(draw.choices(["a", "b", " ", "\t", "\n ", "\xa0"], k=draw.randint(0, 4)))) for i in range(400)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in found.collect()} == want


def test_exact_duplicates(odd_documents, no_documents):
    found = {(r.doc_id, r.text_sha256): r for r in exact_dedup.exact_duplicates(odd_documents).collect()}
    same = hashlib.sha256(b"The same text, twice.").hexdigest()
    assert (found[2, same].keep_id, found[2, same].group_size, found[2, same].kept) == (1, 3, False)
    empty = hashlib.sha256(b"").hexdigest()
    assert found[None, empty].keep_id == 3 and found[None, empty].group_size == 3
    kept = exact_dedup.without_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 7, 8, 9]
    assert exact_dedup.without_exact_duplicates(no_documents).count() == 0


@pytest.mark.parametrize("crowd", [16, 4096])
def test_near_components_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 1 << 63, 12, np.uint64)
    prints = {}
    for i in range(700):  # crowded balls around few centres, with chains between their members
        bits = int(centres[i % 12 if i % 3 else 0])
        for b in draw.integers(0, 64, draw.integers(0, 9)):
            bits ^= 1 << int(b)
        prints[i] = bits
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(i, signed(b)) for i, b in prints.items()], "doc_id long, bits long")
    got = {r.bits: r.component_id for r in simhash.near_components(df).collect()}
    assert {i: got[signed(b)] for i, b in prints.items()} == {i: root(i) for i in prints}


def test_fingerprints_are_majority_votes_over_shingles():
    draw = random.Random(6)
    for n in (0, 1, 2, 3, 4, 50, 400):
        words = draw.choices(["Ab", "cd", "É", "\xa0", "x1", "no"], k=n)
        text, low = draw.choice([" ", "\n\t"]).join(words), [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        runs = [" ".join(low[i : i + 3]) for i in range(max(1, n - 2))] if n else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == want


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one two three four"), (None, "five six seven eight"), (3, "nine ten eleven twelve"), (3, "red green blue"),
            (4, "red green blue")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in simhash.without_near_duplicates(docs).collect()) == sorted(t for _, t in rows[:4])


def test_near_duplicates_leave_one(odd_documents):
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 3, 5, 7, 9}
    assert 4 not in {r.doc_id for r in kept.collect()}
