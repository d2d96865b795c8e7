import math
import random
import re
from collections import Counter

from carelake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, k):
    """Every document scored for every item."""
    docs = [(i, Counter(terms(t))) for i, t in docs]
    docs = [(i, own, sum(own.values())) for i, own in docs if own]
    n, total = len(docs), sum(size for *_, size in docs)
    holding = Counter(t for _, own, _ in docs for t in own)
    out = set()
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for i, own, size in docs:
            length = 100 - 50 + 50 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in wanted & own.keys())
            if score:
                scores.append((-score, i is None, i or 0))
        out |= {(item, rank, None if last else i, -score) for rank, (score, last, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_matches_brute_force(spark, monkeypatch):
    """Made-up texts with ties, NULLs, characters outside ASCII and repeated item ids, in grids of few cells."""
    draw = random.Random(2)
    words = ["été", "Été", "x1", "the", "The", "a-b", "straße", "数据", "q", "zz", "42", "w\x7fv"] + [f"r{i}" for i in range(40)]
    text = lambda n: draw.choice([" ", ", "]).join(draw.choices(words, k=draw.randint(0, n)))
    docs = [(i, text(30)) for i in range(400)] + [(i, "the q 42") for i in range(400, 420)] + [(500, None), (None, "the q zz")]
    items = [(i, text(12)) for i in range(12)] + [(3, "zz 42"), (20, None), (21, "-"), (None, "q the")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
              spark.createDataFrame(items, "item_id long, text string"))
    for cells, size in ((4_000_000, 32 << 20), (100, 200)):
        monkeypatch.setattr(search, "GRID_CELLS", cells)
        monkeypatch.setattr(search, "ITEM_BYTES", size)
        assert {tuple(r) for r in search.search(*frames, 15).collect()} == ranking(docs, items, 15)


def test_nothing_to_search(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "text"), (2, "absent")], "item_id long, text string")
    assert search.search(no_documents, items).count() == 0
    assert search.search(odd_documents, items.limit(0)).count() == 0
    assert {r.item_id for r in search.search(odd_documents, items).collect()} == {1}
