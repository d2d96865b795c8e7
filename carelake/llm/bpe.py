"""Byte-pair encoding and decoding of whole texts.

Byte-pair encoders never merge across the start of a run of white space, so a
text is the concatenation of its words, each with the white space before it.
The words of many texts are gathered, each distinct word is encoded once, and the
texts' ids are put together from those of their words.

A word too long to be encoded at one go (a text without spaces, a data URL)
is cut into halves of halves; the leaves are encoded as one batch, which the
encoder may spread over threads, and joined as a tree: around each join a
growing window is encoded anew until its outermost tokens are those that
both sides have there. Neighbouring tokens then agree everywhere, which for
byte-pair encoding means that the result is that of the whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.documents import read_documents, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
# How the vocabulary's texts are cut before any merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
# First bytes of two-byte characters from U+00C0 on: none of them is white space.
LATIN = np.zeros(256, bool)
LATIN[0xC3:0xE0] = True
# Characters whose first byte is below this are letters, or not, in all versions of Unicode.
SETTLED = 0xCD


def byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character: printable
    Latin-1 bytes as themselves, the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in a row, and where each text starts (plus the end)."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    texts = pa.concat_arrays([texts]) if texts.offset == 0 else pa.concat_arrays([texts, pa.array([], pa.string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(data) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes texts to token ids and back."""

    def __init__(self, tokenizer_file: str, leaf: int = 1024):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.leaf = leaf
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(tokenizer_file, encoding="utf-8") as file:
            added = {t["id"]: t["content"] for t in json.load(file)["added_tokens"]}
        to_byte = byte_characters()
        pieces = {i: bytes(to_byte[c] for c in token) for token, i in self.tokenizer.get_vocab(False).items()
                  if i not in added}
        self.plain = tiktoken.Encoding("words", pat_str=SPLIT, special_tokens={},
                                       mergeable_ranks={piece: i for i, piece in pieces.items()})
        pieces |= {i: content.encode() for i, content in added.items()}
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_lengths = np.array([len(p) for p in self.pieces])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.specials = re.compile("(" + "|".join(map(re.escape, added.values())) + ")" if added else r"(?!)()")

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (plus the end)."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, "<u4"), offsets
        # A word starts at a space after a character that certainly is none, and where a text starts.
        space = SPACE[data]
        solid = (data < 128) & ~space
        solid[1:] |= LATIN[data[:-1]]
        starts = np.concatenate([[False], space[1:] & solid[:-1]])
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(starts)
        bounds = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        words = words.dictionary_encode()
        index = words.indices.to_numpy()
        flat, first, length = self._encode_words(words.dictionary)
        lengths = length[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return gather(flat, first[index], lengths), ends[np.searchsorted(starts, offsets)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and each word's first place and number of ids."""
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int32)[: len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[: bounds[-1]]
        sizes, last = np.diff(bounds), data[bounds[1:] - 1]
        # Words that may follow one another in one text: led by a space, without odd characters.
        joined = (SPACE[data[bounds[:-1]]] & (last < 128) & ~SPACE[last] & (sizes <= 2 * self.leaf)
                  & (np.maximum.reduceat(data, bounds[:-1]) < SETTLED))
        special = pc.match_substring_regex(words.cast(pa.string()), self.specials.pattern)
        joined &= ~special.to_numpy(zero_copy_only=False)
        text = gather(data, bounds[:-1][joined], sizes[joined]).tobytes().decode()
        ids = self.plain.encode_to_numpy(text, disallowed_special=()).astype("<u4") if text else np.zeros(0, "<u4")
        token_ends = np.cumsum(self.piece_lengths[ids])
        word_ends = np.searchsorted(token_ends, np.cumsum(sizes[joined])) + 1
        first, length = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        length[joined] = np.diff(word_ends, prepend=0)
        first[joined] = word_ends - length[joined]
        others = np.flatnonzero(~joined)
        own = [self.encode_long(w) if len(w) > 2 * self.leaf else None
               for w in (w.decode() for w in words.take(pa.array(others)).to_pylist())]
        short = [w.decode() for w, x in zip(words.take(pa.array(others)).to_pylist(), own, strict=True) if x is None]
        encoded = iter(self.encode_batch(short))
        own = [next(encoded) if x is None else x for x in own]
        length[others] = [len(x) for x in own]
        first[others] = len(ids) + np.cumsum(length[others]) - length[others]
        return np.concatenate([ids, np.fromiter(chain.from_iterable(own), "<u4")]), first, length

    def encode_long(self, word: str) -> list[int]:
        """Token ids of a word of any length."""
        ids: list[int] = []
        for part in filter(None, self.specials.split(word)):
            if self.specials.fullmatch(part):
                ids += self.encode_batch([part])[0]
                continue
            for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                ids += self.encode_run(part[start:end])
        return ids

    def encode_run(self, run: str) -> list[int]:
        """Tree concatenation over one run that the encoder itself doesn't split."""
        level = self.encode_batch([run[i : i + self.leaf] for i in range(0, len(run), self.leaf)])
        while len(level) > 1:
            joined = [self._join(a, b) for a, b in zip(level[::2], level[1::2], strict=False)]
            level = joined + level[2 * len(joined) :]
        return level[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        inside = lambda token: self.pieces[token][0] & 0xC0 == 0x80  # starts inside a character
        width = 4
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a and inside(left[a]):
                a -= 1
            while b < len(right) and inside(right[b]):
                b += 1
            window = b"".join(self.pieces[i] for i in chain(left[a:], right[:b])).decode()
            middle = self.encode_batch([window])[0]
            if (a == 0 or middle[:2] == left[a : a + 2]) and (b == len(right) or middle[-2:] == right[b - 2 : b]):
                return left[:a] + middle + right[b:]
            width *= 2

    def decode_all(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The texts whose ids lie between neighbouring ``bounds``."""
        lengths = self.piece_lengths[ids]
        data = gather(self.piece_bytes, self.piece_starts[ids], lengths)
        offsets = np.concatenate([[0], np.cumsum(lengths)])[bounds].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that end inside a character
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_file: str) -> Encoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file of ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, tokenizer_file: str, decode_back: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, a text's token ids as little-endian unsigned 32-bit integers.

    With ``decode_back`` a column ``decoded`` holds the text read back from the
    ids. One row per row of ``docs``; NULL and empty texts have no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in slices(batches, "text", 8 << 20):
            ids, bounds = own.encode_all(batch.column("text"))
            offsets = pa.py_buffer((4 * bounds).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, pa.py_buffer(ids)])
            columns = {"doc_id": batch.column("doc_id"), "ids": packed}
            if decode_back:
                columns["decoded"] = own.decode_all(ids, bounds)
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + ", decoded string" * decode_back
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def encoding_digests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: number of tokens, digests of its ids and of the text decoded from them."""
    tokens = encode(read_documents(spark, source_dir), tokenizer_path(), decode_back=True)
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
