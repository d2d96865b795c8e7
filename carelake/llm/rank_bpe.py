"""Byte-pair encoding and decoding by a file of token ranks, with a lookup in two tiers.

A text is cut into pieces by a pattern, and no token crosses the end of a piece. Most pieces
are tokens themselves: a minimal perfect hash over the vocabulary finds their ranks
at once. Only the others are merged: their bytes are linked, and a heap
gives the next pair to join, the one of the lowest rank, the leftmost first.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from sys import byteorder

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carelake.llm.bpe import SPACE, SPLIT, gather, text_bytes
from carelake.llm.documents import read_documents, slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MASK = (1 << 64) - 1
ODD = 0x9E3779B97F4A7C15

# How many bytes follow a character's first one, where that byte tells that the character is no white space.
SOLID = np.full(256, -1, np.int8)
SOLID[:128] = np.where(SPACE[:128], -1, 0)
SOLID[0xC3:0xE0] = 1
SOLID[[0xE0, *range(0xE4, 0xF0)]] = 2
SOLID[0xF0:0xF8] = 3
MARKS = b".,;:!?"


class Vocabulary:
    """Tokens under a minimal perfect hash: as many slots as tokens, each token in one of its own.

    Tokens are dealt into buckets. Of a crowded bucket, the first factor is kept that sends all its
    tokens to free slots; a token alone in its bucket takes a slot that is left, kept as a negative number.
    """

    def __init__(self, tokens: dict[bytes, int]):
        size = self.size = len(tokens)
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(size)]
        for token in tokens:
            digest = xxh3_64_intdigest(token)
            buckets[digest % size].append((digest, token))
        self.factors = [0] * size
        self.tokens: list[bytes | None] = [None] * size
        crowded = sorted((b for b in range(size) if len(buckets[b]) > 1), key=lambda b: -len(buckets[b]))
        for bucket in crowded:
            factor = 1
            while True:
                slots = [self._slot(digest, factor) for digest, _ in buckets[bucket]]
                if len(set(slots)) == len(slots) and all(self.tokens[s] is None for s in slots):
                    break
                factor += 1
            self.factors[bucket] = factor
            for slot, (_, token) in zip(slots, buckets[bucket], strict=True):
                self.tokens[slot] = token
        free = (slot for slot in range(size) if self.tokens[slot] is None)
        for bucket in range(size):
            if len(buckets[bucket]) == 1:
                slot = next(free)
                self.factors[bucket] = -1 - slot
                self.tokens[slot] = buckets[bucket][0][1]
        self.ranks = [tokens[token] for token in self.tokens]

    def _slot(self, digest: int, factor: int) -> int:
        return (((digest ^ (factor * ODD)) * ODD & MASK) >> 32) % self.size

    def rank(self, piece: bytes) -> int | None:
        digest = xxh3_64_intdigest(piece)
        factor = self.factors[digest % self.size]
        slot = -1 - factor if factor <= 0 else self._slot(digest, factor)
        return self.ranks[slot] if self.tokens[slot] == piece else None


class CharacterKinds(dict):
    """Stand-ins for characters outside ASCII, of the kind that the vocabulary's own splitter takes them for.

    Splitters know different versions of Unicode, and later ones have more letters.
    """

    def __init__(self):
        import tiktoken

        single = {bytes([b]): b for b in range(256)}
        self.kinds = [(tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single, special_tokens={}), stand_in)
                      for kind, stand_in in ((r"\p{L}", "é"), (r"\p{N}", "²"), (r"\s", "\t"))]

    def __missing__(self, code: int) -> str:
        character = chr(code)
        self[code] = character if code < 128 else next(
            (stand_in for kind, stand_in in self.kinds if kind.encode_ordinary(character)), "§")
        return self[code]


class RankEncoder:
    """Encodes texts to the ranks of their tokens and back."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as file:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.vocabulary = Vocabulary(tokens)
        # Merging begins with single bytes and pairs of them: their ranks by value.
        self.single = [tokens[bytes([b])] for b in range(256)]
        self.pairs = [[tokens.get(bytes([a, b])) for b in range(256)] for a in range(256)]
        self.pattern = regex.compile(SPLIT)
        self.kinds = CharacterKinds()
        by_rank = {rank: token for token, rank in tokens.items()}
        pieces = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        # Pieces recur from batch to batch; long ones are not kept.
        self.merged = lru_cache(maxsize=400_000)(self.merge)

    def pieces(self, text: bytes) -> list[bytes]:
        characters = text.decode()
        # Most texts are a word, perhaps after a space and before a mark.
        word, mark = (characters[:-1], text[-1:]) if text[-1] in MARKS else (characters, b"")
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return [text[:-1], mark] if mark else [text]
        if len(characters) == len(text):
            return [p.encode() for p in self.pattern.findall(characters)]
        spans = (m.span() for m in self.pattern.finditer(characters.translate(self.kinds)))
        return [characters[start:end].encode() for start, end in spans]

    def merge(self, piece: bytes) -> bytes:
        """The ranks of a piece that is no token itself, as 32-bit integers."""
        rank, size, pairs = self.vocabulary.rank, len(piece), self.pairs
        ranks = [self.single[b] for b in piece]  # of the part that starts here; -1 where none does any more
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))  # of the part that ends here
        heap = [(joint, at, at + 2) for at in range(size - 1) if (joint := pairs[piece[at]][piece[at + 1]]) is not None]
        heapify(heap)
        while heap:
            joined, start, end = heappop(heap)
            middle = ends[start]
            if ranks[start] < 0 or middle == size or ends[middle] != end:
                continue  # one of its parts has been joined with another one
            ranks[start], ranks[middle], ends[start], starts[end] = joined, -1, end, start
            if start and (joint := rank(piece[starts[start] : end])) is not None:
                heappush(heap, (joint, starts[start], end))
            if end < size and (joint := rank(piece[start : ends[end]])) is not None:
                heappush(heap, (joint, start, ends[end]))
        return array("i", [r for r in ranks if r >= 0]).tobytes()

    def encode_word(self, word: bytes) -> bytes:
        out = []
        for piece in self.pieces(word):
            found = self.vocabulary.rank(piece)
            if found is not None:
                out.append(found.to_bytes(4, byteorder))
            else:
                out.append(self.merged(piece) if len(piece) <= 64 else self.merge(piece))
        return b"".join(out)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of all texts in a row, and where each text's begin (plus the end).

        No piece holds a space after something other than white space, so texts are
        cut there first, and each distinct part is encoded once.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), offsets
        solid, kind = np.zeros(len(data) + 4, bool), SOLID[data]
        for following in range(4):
            solid[np.flatnonzero(kind == following) + following] = True
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (data[1:] == 32) & solid[: len(data) - 1]
        cuts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(cuts)
        bounds = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        encoded = [self.encode_word(w) for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), np.int32)
        index = words.indices.to_numpy()
        lengths = sizes[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gather(flat, (np.cumsum(sizes) - sizes)[index], lengths), ends[np.searchsorted(starts, offsets)]

    def decode_all(self, ranks: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of the texts whose ranks lie between neighbouring ``bounds``."""
        lengths = self.lengths[ranks]
        data = gather(self.bytes, self.starts[ranks], lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[bounds].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


@lru_cache(maxsize=4)
def rank_encoder(ranks_file: str) -> RankEncoder:
    """The worker's encoder for a file of ranks, loaded once."""
    return RankEncoder(ranks_file)


def ranks_path(folder: str | None = None, name: str = RANKS_FILE) -> str:
    """A file of ranks in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_by_ranks(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (an array of token ranks) and ``decoded`` (the bytes read back from them).

    One row per row of ``docs``; NULL and empty texts have no ids. Strings of special
    tokens are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = rank_encoder(ranks_file)
        for batch in slices(batches, "text", 8 << 20):
            ranks, bounds = own.encode_all(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ranks)),
                "decoded": own.decode_all(ranks, bounds)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")


def rank_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of tokens, digests of its ids as decimals and of the bytes decoded from them."""
    tokens = encode_by_ranks(read_documents(spark, source_dir), ranks_path())
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
