"""Language identification by the nearest of several centroids per language.

A text is the vector of its letter trigrams' counts (hashed to ``BINS`` places,
weighted by inverse document frequency, normalised). Training clusters the
vectors of each language by spherical k-means; a text gets the language of the
centroid with the highest cosine. Texts far from every centroid are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import text_bytes
from carelake.llm.documents import read_documents, slices

BINS = 1 << 13
UNDETERMINED = "und"
# ASCII other than letters counts as a gap between words.
LETTER = np.arange(256, dtype=np.uint32)
LETTER[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` trigram counts (at least 0) per text; gaps alone count nothing."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    code = LETTER[data]
    grams = np.zeros(len(code), np.uint32)
    if len(code) > 2:
        grams[1:-1] = (code[:-2] * 0x9E3779B1 ^ code[1:-1] * 0x85EBCA77 ^ code[2:] * 0xC2B2AE3D) >> 19
        real = (code[:-2] != 32).astype(np.int8) + (code[1:-1] != 32) + (code[2:] != 32) >= 2
        grams[1:-1][~real] = BINS
    counts = np.empty((len(offsets) - 1, BINS), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        counts[i] = np.bincount(grams[a + 1 : max(a + 1, b - 1)], minlength=BINS + 1)[:BINS]
    return counts


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text its language, cosine (0 to 1) and number of trigrams; ``und`` for texts without a letter."""
        counts = trigram_counts(texts)
        if not self.languages:
            return [UNDETERMINED] * len(counts), np.zeros(len(counts)), counts.sum(1)
        vectors = counts * self.weights
        norms = np.linalg.norm(vectors, axis=1)
        cosine = (vectors @ self.centroids.T) / np.maximum(norms, 1e-12)[:, None]
        best = cosine.argmax(1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        scores = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
        return ([self.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered, strict=True)],
                np.where(lettered, scores, 0.0), counts.sum(1))


def train(labelled: DataFrame, per_language: int = 400, clusters: int = 4, rounds: int = 8) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language in ``labelled`` (``doc_id, text, lang``).

    The sample is bounded by that parameter and chosen by a hash of the id, so it
    is the same in every run; everything else in this module reads all rows. Without
    a labelled text the model knows no language.
    """
    nothing = LanguageModel([], np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32))
    sizes = {r["lang"]: r["n"] for r in labelled.where("lang IS NOT NULL").groupBy("lang")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return nothing
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & drawn).select(
        "doc_id", "lang", F.col("text")).toArrow().combine_chunks().sort_by([("doc_id", "ascending")])
    texts, languages = rows["text"].combine_chunks(), np.array(rows["lang"].to_pylist())
    counts = trigram_counts(texts)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    vectors = normalised(counts * weights)
    names, centroids = [], []
    for language in sorted(set(languages)):
        own = vectors[languages == language]
        own = own[own.any(1)]
        if not len(own):
            continue
        centres = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
        for _ in range(rounds):
            nearest = (own @ centres.T).argmax(1)
            centres = normalised(np.stack([own[nearest == k].sum(0) if (nearest == k).any() else centre
                                           for k, centre in enumerate(centres)]))
        names += [language] * len(centres)
        centroids.append(centres)
    if not names:
        return nothing
    return LanguageModel(names, np.concatenate(centroids).astype(np.float32), weights)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` per document; ``und`` and 0 where the text is NULL or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2 << 20):
            for start in range(0, part.num_rows, 512):
                batch = part.slice(start, 512)
                languages, scores, _ = shared.value.predict(batch.column("text"))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(languages), "score": pa.array(scores)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.15, enough: int = 200) -> DataFrame:
    """The rows of ``docs`` whose text has a letter and is near a centroid, columns unchanged.

    Texts of ``enough`` trigrams need a cosine of ``least``. Shorter texts match few of a
    centroid's trigrams however well they fit, so they need proportionally less. Fails on texts
    where the model knows no language, as all of them would go.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 2 << 20):
            if not shared.value.languages:
                raise ValueError("no labelled documents to learn a language from")
            for start in range(0, part.num_rows, 512):
                batch = part.slice(start, 512)
                languages, scores, trigrams = shared.value.predict(batch.column("text"))
                near = scores >= least * np.minimum(1, trigrams / enough)
                yield batch.filter(pa.array((np.array(languages) != UNDETERMINED) & near))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))), F.lit(5)) == 0


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicts every document's language after learning from those not held out."""
    docs = read_documents(spark, source_dir)
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
