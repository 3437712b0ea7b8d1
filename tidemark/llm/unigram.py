"""Token counts under a unigram model, with one dynamic programme per shared word prefix.

The best segmentation of a word's prefix does not depend on what follows, so the distinct new words
of a slice go into a trie and each trie node is scored once.  The trie is walked level by level:
every node keeps the pieces that are still open on its path, and all of a level's nodes take their
next character together.  The token count stored at a word's last node is the word's count.
"""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Numbering, map_slices, ragged

WORD_START = "▁"
# A word with the space before it, the other spaces of a run, or any other white space character.
UNITS = re.compile(r" ?\S+| +(?= \S)| +|\s")
CHARACTERS = 1 << 21
# A character that no piece covers is spelled in bytes, each far less likely than any piece.
BYTE_SCORE = -25.0
MEMO_WORDS = 400_000


class Pieces:
    """A unigram vocabulary as a trie: sorted (state, character) keys and the states they lead to."""

    def __init__(self, scores: dict[str, float]):
        states, edges, ends = 1, {}, {}
        for piece, score in scores.items():
            state = 0
            for character in piece:
                key = state * CHARACTERS + ord(character)
                if key not in edges:
                    edges[key], states = states, states + 1
                state = edges[key]
            ends[state] = max(score, ends.get(state, -math.inf))
        self.keys = np.array(sorted(edges), dtype=np.int64)
        self.targets = np.array([edges[k] for k in self.keys.tolist()], dtype=np.int64)
        self.scores = np.full(states, -np.inf)
        self.scores[list(ends)] = list(ends.values())

    def step(self, state: np.ndarray, character: np.ndarray) -> np.ndarray:
        """The states after one more character; -1 where no piece goes on."""
        if not len(self.keys):
            return np.full(len(state), -1)
        wanted = state * CHARACTERS + character
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.targets[at], -1)


def count_words(pieces: Pieces, words: list[str]) -> np.ndarray:
    """The number of tokens in the best segmentation of each word; the shortest one on equal scores."""
    characters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    counts = np.zeros(len(words), dtype=np.int64)
    # Of the current level: each word's node, the nodes' best score and count, and the open pieces
    # (node, trie state, score and count before the piece), in node order.
    going = np.flatnonzero(lengths)
    node = np.zeros(len(going), dtype=np.int64)
    score, count = np.zeros(1), np.zeros(1, dtype=np.int64)
    piece_node, state, before, used = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), score, count
    depth = 0
    while len(going):
        keys, node = np.unique(node * CHARACTERS + characters[starts[going] + depth], return_inverse=True)
        parent, character = keys // CHARACTERS, keys % CHARACTERS
        open_pieces = np.bincount(piece_node, minlength=len(score))
        first = np.cumsum(open_pieces) - open_pieces
        from_parent = ragged(first[parent], open_pieces[parent])
        piece_node = np.repeat(np.arange(len(keys)), open_pieces[parent])
        state = pieces.step(state[from_parent], character[piece_node])
        alive = state >= 0
        piece_node, state, from_parent = piece_node[alive], state[alive], from_parent[alive]
        before, used = before[from_parent], used[from_parent]
        size = 1 + (character > 0x7F) + (character > 0x7FF) + (character > 0xFFFF)
        score, count = score[parent] + BYTE_SCORE * size, count[parent] + size
        ended = before + pieces.scores[state]
        best = score.copy()
        np.maximum.at(best, piece_node, ended)
        count = np.where(best > score, np.iinfo(np.int64).max, count)
        top = ended == best[piece_node]
        np.minimum.at(count, piece_node[top], used[top] + 1)
        score = best
        # A piece may start after each node.
        piece_node, state = np.concatenate([piece_node, np.arange(len(keys))]), np.concatenate([state, np.zeros(len(keys), dtype=np.int64)])
        before, used = np.concatenate([before, score]), np.concatenate([used, count])
        order = np.argsort(piece_node, kind="stable")
        piece_node, state, before, used = piece_node[order], state[order], before[order], used[order]
        depth += 1
        last = lengths[going] == depth
        counts[going[last]] = count[node[last]]
        going, node = going[~last], node[~last]
    return counts


def count_tokens(df: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of every whole text: ``key``, ``n_words`` and ``n_tokens``.

    ``scores`` gives each piece's log-probability; a word is a run without white space.  The word mark
    stands for a space, and for the start of a text.  Line breaks, tabs and further spaces are tokens
    of their own.  Null and empty texts have no tokens.  Repeated
    rows are counted alike, extra columns are left out, and an empty table gives none.
    """
    shared = df.sparkSession.sparkContext.broadcast(Pieces(scores))

    def make_worker():
        numbers, known = Numbering(), np.zeros(0, dtype=np.int64)

        def work(batch: pa.RecordBatch) -> list:
            nonlocal numbers, known
            if len(numbers) > MEMO_WORDS:
                numbers, known = Numbering(), np.zeros(0, dtype=np.int64)
            words, found = [], []
            for text in batch.column(1).to_pylist():
                units = UNITS.findall(" " + text) if text else []
                words.append(len((text or "").split()))
                found.append(np.fromiter(map(numbers.__getitem__, units), dtype=np.int64, count=len(units)))
            if new := numbers.take_new():
                known = np.concatenate([known, count_words(shared.value, [w.replace(" ", WORD_START) for w in new])])
            tokens = [int(known[x].sum()) for x in found]
            return [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]

        return work

    kind = df.schema[key].dataType.simpleString()
    return map_slices(df.select(F.col(key).alias("key"), F.col(text).alias("text")), f"key {kind}, n_words bigint, n_tokens bigint", make_worker).withColumnRenamed("key", key)


def ranked_scores(model_path: str) -> dict[str, float]:
    """Unigram scores for a piece file that only ranks its pieces: log-probabilities by Zipf's law,
    in which the piece of rank r has a probability in proportion to 1 / r."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ranked = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ranked, 1)}


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of words and tokens of each document, for sizing training runs and for packing."""
    scores = ranked_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), scores)
