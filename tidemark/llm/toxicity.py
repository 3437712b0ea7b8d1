"""Toxicity scores from a small bidirectional gated recurrent network, trained and run in numpy.

Each word enters by two channels: how much more often the word itself occurs in toxic documents, and
the same for the byte sequences that it is spelled with, so inflected and unseen forms count too.
The network reads windows of words in both directions and pools its states by attention.  Every text
is scored in full, in windows that overlap by half; its score is that of its worst window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Numbering, map_slices, ragged

WINDOW, STRIDE, HIDDEN = 24, 12, 8
GRAM_BITS = 17
PUNCTUATION = b".,;:!?\"'()"
# The most labelled documents that the network is fitted on, and the longest ones taken (characters).
SAMPLE = {1: 2000, 0: 3000}
SAMPLE_CHARS = 20_000
MEMO_WORDS = 300_000


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed four-byte sequences of all words, marked at both ends, and where each word's start."""
    data = b"".join(b"\x02" + w + b"\x03\x03" for w in words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 3
    starts = np.cumsum(lengths) - lengths
    codes = np.ndarray(len(data), dtype="<u4", buffer=data + bytes(4), strides=(1,))
    hashed = ((codes * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)
    sizes = np.maximum(lengths - 3, 1)
    return hashed[ragged(starts, sizes)], np.cumsum(sizes) - sizes


def normal(chunk: str) -> bytes:
    return chunk.lower().encode().strip(PUNCTUATION)


class Inputs:
    """The two channels' tables: log-odds of words and of byte sequences, by the labelled documents
    that hold them."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        documents = [list({*map(normal, t.split())}) for t in texts]
        ones, all_words = Numbering(), []
        seen = [np.array([ones[w] for w in d], dtype=np.int64) for d in documents]
        all_words = ones.take_new()
        self.gram_odds = np.zeros(1 << GRAM_BITS, dtype=np.float32)
        self.word_odds: dict[bytes, float] = {}
        if not all_words:
            return
        hashed, starts = grams(all_words)
        sizes = np.diff(np.append(starts, len(hashed)))
        total = np.array([(labels == k).sum() + 1.0 for k in (0, 1)])
        words, parts = np.full((2, len(all_words)), 0.5), np.full((2, 1 << GRAM_BITS), 0.5)
        for which, label in zip(seen, labels, strict=True):
            words[label, which] += 1
            parts[label, np.unique(hashed[ragged(starts[which], sizes[which])])] += 1
        odds = lambda counts: np.log(counts[1] / total[1]) - np.log(counts[0] / total[0])
        self.gram_odds = odds(parts).astype(np.float32)
        common = np.flatnonzero(words.sum(axis=0) >= 3)
        self.word_odds = dict(zip([all_words[i] for i in common], odds(words)[common].tolist(), strict=True))

    def features(self, chunks: list[str]) -> np.ndarray:
        """The network's input for each chunk of text."""
        words = [normal(c) for c in chunks]
        hashed, starts = grams(words)
        odds = self.gram_odds[hashed]
        sizes = np.diff(np.append(starts, len(hashed)))
        out = np.ones((len(words), 4), dtype=np.float32)
        out[:, 0] = [self.word_odds.get(w, 0.0) for w in words]
        out[:, 1] = np.maximum.reduceat(odds, starts)
        out[:, 2] = np.add.reduceat(odds, starts) / sizes
        return out


def windows(word: np.ndarray, pad: int) -> np.ndarray:
    """All windows of a text's word numbers; ``pad`` fills up the last one."""
    count = max(0, -(-(len(word) - WINDOW) // STRIDE)) + 1
    padded = np.full(WINDOW + (count - 1) * STRIDE, pad, dtype=np.int64)
    padded[: len(word)] = word
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one for each direction, with attention pooling."""

    def __init__(self, inputs: int, seed: int = 0):
        random = np.random.default_rng(seed)
        shape = {"wx": (2, inputs, 3 * HIDDEN), "wh": (2, HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        self.weights = {k: (random.standard_normal(s) * 0.3).astype(np.float32) for k, s in shape.items()}

    def gates(self, x: np.ndarray) -> np.ndarray:
        """What each input row adds to the gates of both directions."""
        return np.matmul(x, self.weights["wx"])

    def forward(self, gates: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows, from gate inputs (direction, time, window, gate).  ``keep`` collects what
        the backward pass needs."""
        w, h = self.weights, np.zeros((2, gates.shape[2], HIDDEN), dtype=np.float32)
        states = np.empty((WINDOW, gates.shape[2], 2 * HIDDEN), dtype=np.float32)
        for t in range(WINDOW):
            inner = np.matmul(h, w["wh"])
            now = np.stack([gates[0, t], gates[1, WINDOW - 1 - t]])
            zr = sigmoid(now[..., : 2 * HIDDEN] + inner[..., : 2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            n = np.tanh(now[..., 2 * HIDDEN :] + r * inner[..., 2 * HIDDEN :])
            if keep is not None:
                keep.append((h, z, r, n, inner[..., 2 * HIDDEN :]))
            h = n + z * (h - n)
            states[t, :, :HIDDEN], states[WINDOW - 1 - t, :, HIDDEN:] = h
        score = states @ w["attend"]
        score = np.exp(score - score.max(axis=0))
        share = score / score.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep.append((states, share, pooled))
        return pooled @ w["out"] + w["bias"]

    def gradients(self, x: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over windows of inputs (time, window, input)."""
        w, keep = self.weights, []
        logit = self.forward(np.matmul(x, w["wx"][:, None]), keep)
        states, share, pooled = keep.pop()
        error = (sigmoid(logit) - target) / len(target)
        d_pooled = error[:, None] * w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        d_states = share[..., None] * d_pooled + d_score[..., None] * w["attend"]
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["out"], grad["bias"] = error @ pooled, error.sum(keepdims=True)
        grad["attend"] = np.einsum("tb,tbh->h", d_score, states)
        dh = np.zeros_like(keep[0][0])
        for t in reversed(range(WINDOW)):
            h, z, r, n, inner = keep[t]
            dh = dh + np.stack([d_states[t, :, :HIDDEN], d_states[WINDOW - 1 - t, :, HIDDEN:]])
            dn = dh * (1 - z) * (1 - n * n)
            dz, dr = dh * (h - n) * z * (1 - z), dn * inner * r * (1 - r)
            d_now, d_inner = np.concatenate([dz, dr, dn], axis=2), np.concatenate([dz, dr, dn * r], axis=2)
            grad["wx"] += np.matmul(np.stack([x[t], x[WINDOW - 1 - t]]).transpose(0, 2, 1), d_now)
            grad["wh"] += np.matmul(h.transpose(0, 2, 1), d_inner)
            dh = dh * z + np.matmul(d_inner, w["wh"].transpose(0, 2, 1))
        return grad

    def train(self, x: np.ndarray, target: np.ndarray, steps: int, seed: int, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over random batches; x is (window, time, input)."""
        random = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.integers(0, len(x), batch)
            for k, g in self.gradients(x[rows].transpose(1, 0, 2), target[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


class Scorer:
    """Scores texts with a fitted network, remembering the words it has seen."""

    def __init__(self, inputs: Inputs, network: Network):
        self.inputs, self.network = inputs, network
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbering()
        self.gates = self.network.gates(np.zeros((1, 4), dtype=np.float32))  # number 0 is padding
        self.numbers[""]
        self.numbers.take_new()

    def windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The windows of all texts, and each text's first one."""
        if len(self.numbers) > MEMO_WORDS:
            self.forget()
        found = []
        for text in texts:
            chunks = text.split()
            found.append(windows(np.fromiter(map(self.numbers.__getitem__, chunks), dtype=np.int64, count=len(chunks)), 0))
        if new := self.numbers.take_new():
            self.gates = np.concatenate([self.gates, self.network.gates(self.inputs.features(new))], axis=1)
        return np.concatenate(found), np.cumsum([0, *map(len, found)])[:-1]

    def logits(self, word: np.ndarray) -> np.ndarray:
        """The logit of each window of word numbers."""
        return np.concatenate([self.network.forward(np.take(self.gates, word[i : i + 2048].T, axis=1)) for i in range(0, len(word), 2048)])

    def score(self, texts: list[str]) -> np.ndarray:
        """The score of each text: the chance that its worst window is toxic."""
        word, first = self.windows(texts)
        return sigmoid(np.maximum.reduceat(self.logits(word), first).astype(np.float64))


def fit(texts: list[str], labels: np.ndarray, rounds: int = 3, steps: int = 250) -> tuple[Inputs, Network]:
    """Fit a network on labelled texts.

    Only texts are labelled, not windows.  So each round trains on the window of each text that looks
    worst so far, and on a random one of each clean text.  The network sees each half of the texts
    through tables made from the other half, as it will see new texts.
    """
    labels, network, random = np.asarray(labels, dtype=np.int64), Network(4), np.random.default_rng(1)
    halves = [np.arange(len(texts)) % 2 == k for k in (0, 1)]
    rows = []
    for half in halves:
        inputs = Inputs([t for t, other in zip(texts, ~half, strict=True) if other], labels[~half])
        numbers = Numbering()
        numbers[""]
        word = [windows(np.array([numbers[c] for c in texts[i].split()], dtype=np.int64), 0) for i in np.flatnonzero(half)]
        table = inputs.features(numbers.take_new())
        table[0] = 0
        rows.append((table, word, labels[half]))
    for number in range(rounds):
        x, y = [], []
        for table, word, label in rows:
            every = np.concatenate(word)
            first = np.cumsum([0, *map(len, word)])
            if number:
                gates = network.gates(table)
                worth = np.concatenate([network.forward(np.take(gates, every[i : i + 2048].T, axis=1)) for i in range(0, len(every), 2048)])
            else:
                worth = table[:, :2].sum(axis=1)[every].max(axis=1)
            worst = np.array([a + np.argmax(worth[a:b]) for a, b in zip(first, first[1:], strict=False)])
            clean = np.flatnonzero(label == 0)
            chance = random.integers(first[clean], first[clean + 1])
            x += [table[every[worst]], table[every[chance]]]
            y += [label, np.zeros(len(clean))]
        network.train(np.concatenate(x), np.concatenate(y).astype(np.float32), steps, number)
    return Inputs(texts, labels), network


def fit_documents(documents: DataFrame, labels: DataFrame, usable: Column) -> tuple[Inputs, Network] | None:
    """Fit on a bounded sample of labelled documents: at most SAMPLE of each label, each of at most
    SAMPLE_CHARS characters.  None unless both labels occur."""
    known = labels.where(usable).where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in SAMPLE.items()]
    # The sample's size is fixed, so it can be sent to every task.
    chosen = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = chosen.where(F.length("text") <= SAMPLE_CHARS).orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "toxic").collect()
    target = np.array([r["toxic"] for r in rows], dtype=np.int64)
    if min(np.bincount(target, minlength=2)) < 2:
        return None
    return fit([r["text"] for r in rows], target)


def score(df: DataFrame, model: tuple[Inputs, Network] | None, columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Score every whole text: ``columns`` of each row and ``score``, from 0 to 1.

    Null, empty and blank texts are scored as a window of padding.  Repeated rows are scored alike.
    Without a model, nothing is known of toxicity and all scores are 0.
    """
    if model is None:
        return df.select(*columns, F.lit(0.0).alias("score"))
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make_worker():
        scorer = Scorer(*shared.value)
        return lambda batch: [batch.column(0), pa.array(scorer.score([t or "" for t in batch.column(1).to_pylist()]))]

    rows = df.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    return map_slices(rows, f"row {rows.schema['row'].dataType.simpleString()}, score double", make_worker).select("row.*", "score")


def held_out() -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document, by a network fitted on labelled ones."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score(documents, fit_documents(documents, labels, ~held_out()))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
