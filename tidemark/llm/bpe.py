"""Byte-pair encoding and decoding with batched numpy merge rounds.

A text is cut at white space into chunks, and each distinct chunk is encoded once per task.  The
symbols of all new chunks lie in one flat array.  In each merge round, every word merges its
lowest-ranked pair; ranks are found by binary search over the sorted pair keys, and only for pairs
that the last round changed.  Words without a mergeable pair leave the array.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Numbering, map_slices, ragged

WORD_END = "</w>"
NONE = np.int64(1) << 40
# White space as Unicode defines it.  Python's own set also has these four control characters.
CHUNK = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
# A task forgets the chunks it has encoded when it knows this many, which bounds its memory.
MEMO_CHUNKS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where it is
    printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Tokenizer:
    """The vocabulary, merges and word pattern of a tokenizer file, as arrays.

    Only files of the kind this module encodes are taken: BPE with a word-end mark over byte
    symbols; composed, lower-case text; no decoder (tokens are joined by a space).
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or spec["decoder"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is not a lower-case BPE tokenizer with word ends")
        vocab = model["vocab"]
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.final = np.array([vocab[s + WORD_END] for s in symbols], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.base = np.int64(len(self.tokens))
        keys = left * self.base + right
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        # All occurrences of a pair merge in one round, unless the merged symbol belongs to a pair
        # of lower rank, which then has to come before the next occurrence.
        first_use = np.full(len(self.tokens), NONE)
        np.minimum.at(first_use, left, np.arange(len(merges)))
        np.minimum.at(first_use, right, np.arange(len(merges)))
        self.one_by_one = first_use[self.merged] < np.arange(len(merges))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; NONE where it has none."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NONE)


class Encoder:
    """Encodes texts, remembering the chunks it has seen."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = regex.compile(tokenizer.pattern)
        self.specials = re.compile("(" + "|".join(map(re.escape, tokenizer.special)) + ")") if tokenizer.special else None
        self.forget()

    def forget(self) -> None:
        self.numbers, self.flat = Numbering(), np.zeros(0, dtype=np.uint32)
        self.starts = self.lengths = np.zeros(0, dtype=np.int64)

    def parts(self, chunk: str) -> list[str | int]:
        """The words and special token ids of a chunk."""
        if self.specials and "<" in chunk and len(pieces := self.specials.split(chunk)) > 1:
            return [x for k, piece in enumerate(pieces) for x in ([self.tokenizer.special[piece]] if k % 2 else self.parts(piece))]
        if not chunk.isascii():
            # Each character is lower-cased by itself: no final form of sigma.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        return [chunk] if chunk.isalpha() else self.words.findall(chunk)

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks and append them to the memo."""
        parts = [self.parts(chunk) for chunk in chunks]
        numbers = Numbering()
        order = np.array([numbers[x] for p in parts for x in p], dtype=np.int64)
        distinct = numbers.take_new()
        ids, sizes = merge(self.tokenizer, [x if isinstance(x, str) else "" for x in distinct])
        begins = np.cumsum(sizes) - sizes
        if special := [(k, x) for k, x in enumerate(distinct) if not isinstance(x, str)]:
            at, values = np.array(special, dtype=np.int64).T
            begins[at], sizes[at] = len(ids) + np.arange(len(at)), 1
            ids = np.concatenate([ids, values])
        ids = ids[ragged(begins[order], sizes[order])]
        ends = np.concatenate([[0], np.cumsum(sizes[order])]).astype(np.int64)[np.cumsum([0, *map(len, parts)])]
        starts, lengths = len(self.flat) + ends[:-1], np.diff(ends)
        self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if len(self.numbers) > MEMO_CHUNKS:
            self.forget()
        number, found = self.numbers.__getitem__, []
        for text in texts:
            chunks = CHUNK.findall(text) if any(c in text for c in NOT_SPACE) else text.split()
            found.append(np.fromiter(map(number, chunks), dtype=np.int64, count=len(chunks)))
        if new := self.numbers.take_new():
            self.learn(new)
        chunks = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        lengths = self.lengths[chunks]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)]
        return self.flat[ragged(self.starts[chunks], lengths)], np.diff(ends)


def merge(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode words by merge rounds: the ids of all words in order, and how many each word has."""
    encoded = [word.encode() for word in words]
    lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.int64), lengths
    symbol, word = tokenizer.inner[data], np.repeat(np.arange(len(words)), lengths)
    last = np.cumsum(lengths)[lengths > 0] - 1
    symbol[last] = tokenizer.final[data[last]]
    rank = np.full(len(symbol), NONE)
    rank[:-1] = tokenizer.rank(symbol[:-1], symbol[1:])
    rank[last] = NONE
    done = []
    while len(symbol):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        going = best < NONE
        if not going.all():
            done.append((word[~going], symbol[~going]))
            symbol, word, rank, best = symbol[going], word[going], rank[going], best[going]
            if not len(symbol):
                break
        hits = np.flatnonzero(rank == best)
        # Of overlapping pairs (a run of one repeated symbol) every other one merges, from the left.
        new_run = np.diff(hits, prepend=-2) != 1
        run_start = hits[new_run][np.cumsum(new_run) - 1]
        first = np.diff(word[hits], prepend=-1) != 0
        hits = hits[((hits - run_start) % 2 == 0) & (first | ~tokenizer.one_by_one[rank[hits]])]
        symbol[hits] = tokenizer.merged[rank[hits]]
        keep = np.ones(len(symbol), dtype=bool)
        keep[hits + 1] = False
        symbol, word, rank = symbol[keep], word[keep], rank[keep]
        hits -= np.arange(len(hits))
        near = np.zeros(len(word) + 1, dtype=bool)  # the last place stands for the one before the first
        near[hits] = near[hits - 1] = True
        changed = np.flatnonzero(near[:-1])
        rank[changed] = NONE
        changed = changed[changed < len(word) - 1]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = tokenizer.rank(symbol[changed], symbol[changed + 1])
    word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
    return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def encode(df: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``key``, and ``ids``, the token ids as little-endian unsigned
    32-bit integers in one binary value.

    A null or empty text has no ids.  Strings of special tokens in a text become those tokens.
    Repeated rows are encoded alike, extra columns are left out, and an empty table gives none.
    """
    shared = df.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path))

    def make_worker():
        encoder = Encoder(shared.value)

        def work(batch: pa.RecordBatch) -> list:
            ids, counts = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32)
            data = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            return [batch.column(0), data]

        return work

    kind = df.schema[key].dataType.simpleString()
    return map_slices(df.select(F.col(key).alias("key"), F.col(text).alias("text")), f"key {kind}, ids binary", make_worker).withColumnRenamed("key", key)


def decode(df: DataFrame, tokenizer_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Turn packed ids back into text: ``key``, ``ids`` and ``decoded``, the tokens joined by a
    space.  Null or empty ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path).tokens)

    def make_worker():
        token = shared.value.__getitem__

        def work(batch: pa.RecordBatch) -> list:
            packed = batch.column(1).to_pylist()
            return [*batch.columns, pa.array([" ".join(map(token, np.frombuffer(x or b"", dtype="<u4").tolist())) for x in packed], pa.string())]

        return work

    kind = df.schema[key].dataType.simpleString()
    return map_slices(df.select(F.col(key).alias("key"), F.col(ids).alias("ids")), f"key {kind}, ids binary, decoded string", make_worker).withColumnsRenamed({"key": key, "ids": ids})


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the number of its tokens and digests of its ids and of the decoded text,
    by which two tokenizer versions or two machines can be compared without moving the tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return decode(encoded, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
