"""Document fingerprints as Merkle trees over paragraphs and sections.

A paragraph is a sentence or line, cut after every ``LONG`` words if it has none of
their marks. A section is a run of paragraphs that ends with one whose digest is a
multiple of ``SECTION``, so that an edit moves the borders of the sections around it only. The
digest of a section covers those of its paragraphs, the root those of all sections: equal
roots mean equal texts, and where roots differ, the differing sections and paragraphs
show what was edited. Short texts also carry their words, as few paragraphs say little.

Written as text: the root, the sections (each a digest and, after a colon, its paragraphs)
and, for short texts, the words: ``root/section:pppp/section:pp//wwww``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from carelake.llm.documents import slices, texts_of

LONG = 16
SECTION = 8
SHORT = 64
DIGITS = 10  # hexadecimal digits kept of a paragraph's or word's digest

WORD = re.compile(r"\s*\S+\s*")


def paragraphs(text: str) -> list[str]:
    """The text's paragraphs; joined, they are the text."""
    parts: list[str] = []
    for line in text.splitlines(keepends=True):
        words, current = WORD.findall(line) or [line], []
        for word in words:
            current.append(word)
            if len(current) == LONG or word.rstrip().endswith((".", "!", "?")):
                parts.append("".join(current))
                current = []
        if current:
            parts.append("".join(current))
    return parts


def fingerprint(text: str) -> str:
    digests = [xxh3_64_intdigest(p) for p in paragraphs(text)]
    root, sections, current = blake2b(digest_size=16), [], []
    for i, digest in enumerate(digests, 1):
        current.append(digest)
        if digest % SECTION == 0 or i == len(digests):
            section = blake2b(b"".join(d.to_bytes(8, "little") for d in current), digest_size=8)
            root.update(section.digest())
            sections.append(section.hexdigest() + ":" + "".join(f"{d:016x}"[:DIGITS] for d in current))
            current = []
    words = text.split() if len(text) < 16 * SHORT else []
    tail = "//" + "".join(f"{xxh3_64_intdigest(w):016x}"[:DIGITS] for w in words) if 0 < len(words) <= SHORT else ""
    return "/".join([root.hexdigest(), *sections]) + tail


def _split(digests: str) -> list[str]:
    return [digests[i : i + DIGITS] for i in range(0, len(digests), DIGITS)]


def _levels(written: str) -> tuple[str, list[tuple[str, list[str]]], list[str]]:
    tree, _, words = written.partition("//")
    root, *sections = tree.split("/")
    return root, [(s, _split(p)) for s, p in (x.split(":") for x in sections)], _split(words)


def likeness(a: str, b: str) -> float:
    """Share of paragraphs (of words, if both texts are short) that two fingerprints have in common."""
    (root_a, sections_a, words_a), (root_b, sections_b, words_b) = _levels(a), _levels(b)
    if root_a == root_b:
        return 1.0
    if not (words_a and words_b):
        words_a, words_b = ([p for _, own in s for p in own] for s in (sections_a, sections_b))
    most = max(len(words_a), len(words_b))
    return (Counter(words_a) & Counter(words_b)).total() / most if words_a and words_b else 0.0


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Which paragraphs of the new text stand in no section or place of the old one."""
    (root_old, before, _), (root_new, after, _) = _levels(old), _levels(new)
    if root_old == root_new:
        return []
    same = {section for section, _ in before}
    left = Counter(p for section, own in before if section not in {s for s, _ in after} for p in own)
    edited, at = [], 0
    for section, own in after:
        for place, paragraph in enumerate(own if section not in same else (), at):
            if left[paragraph]:
                left[paragraph] -= 1
            else:
                edited.append(place)
        at += len(own)
    return edited


def with_fingerprints(docs: DataFrame, versions: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``fingerprint`` of ``text``, and for each other version ``v`` of the text
    (a string column) ``v_fingerprint`` and ``v_likeness``, how like the text it is (0 to 1).

    The texts themselves are left out, other columns carried along; one named like
    a new column is replaced by it. NULL counts as the empty text.
    """
    added = {"fingerprint": "string"}
    for version in versions:
        added |= {f"{version}_fingerprint": "string", f"{version}_likeness": "double"}
    carried = [f for f in docs.schema if f.name not in ("text", *versions, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            columns = [batch.column(f.name) for f in carried]
            own = [fingerprint(t) for t in texts_of(batch)]
            columns.append(pa.array(own, pa.string()))
            for version in versions:
                other = [fingerprint(t) for t in texts_of(batch, version)]
                columns += [pa.array(other, pa.string()), pa.array(map(likeness, own, other), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in carried), *added])

    schema = StructType([*carried, *(StructField(name, _TYPES[kind]) for name, kind in added.items())])
    return docs.select(*[F.col(f"`{f.name}`") for f in carried], "text", *versions).mapInArrow(run, schema)


_TYPES = {"string": StringType(), "double": DoubleType()}
