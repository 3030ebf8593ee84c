"""Word vectors for vocabularies of any size: skip-gram with negative sampling, spread over tasks.

Each task trains on its share of the sentences and holds the vectors of a bounded number of
words. A word starts from the same small vector in every task, so the tasks' vectors fit
together; their mean, weighted by the word's occurrences, is the result. No machine ever
holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numbers that a task keeps for its words, in each of two tables.
TASK_VALUES = 16_000_000
# Tokens that are looked up together, and those whose vectors move in one step.
TOKENS_LOOKED_UP = 200_000
TOKENS_IN_STEP = 1_000
# Words drawn per step as unlikely neighbours, and their weight against one true neighbour.
DRAWN = 64
DRAWN_WEIGHT = 5.0
# A word that occurs more often in one step moves as if it occurred this often.
MOST_MOVES = 4
# The farthest that a vector moves in one step, as many pulls at once could overshoot.
LONGEST_MOVE = 0.25


def first_vectors(words: list[str], dim: int, seed: int) -> np.ndarray:
    """Small pseudo-random vectors that depend on the word and the seed only."""
    keys = pd.util.hash_array(np.array(words, dtype=object), hash_key=f"{seed % 10**16:016d}", categorize=False)
    mixed = keys[:, None] + np.arange(1, dim + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((mixed >> np.uint64(40)) / 2.0**24 - 0.5) / dim).astype(np.float32)


def _likely(dots: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(dots, -30, 30)))


def _move(table: np.ndarray, at: np.ndarray, steps: np.ndarray, most: int) -> None:
    """Add to each row of ``table`` its steps, as if there were at most ``most`` of them."""
    order = np.argsort(at, kind="stable")
    rows, first, n = np.unique(at[order], return_index=True, return_counts=True)
    moves = np.add.reduceat(steps[order], first) * np.minimum(1.0, most / n).astype(np.float32)[:, None]
    lengths = np.sqrt(np.einsum("ij,ij->i", moves, moves))
    table[rows] += moves * np.minimum(1.0, LONGEST_MOVE / np.maximum(lengths, 1e-9)).astype(np.float32)[:, None]


class WordTrainer:
    """The words of one task: their vectors, their vectors as neighbours, and how often they occurred."""

    def __init__(self, dim: int, window: int, seed: int):
        self.dim, self.window, self.seed = dim, window, seed
        self.random = np.random.default_rng(seed)
        self.place: dict[str, int] = {}
        self.vectors = np.zeros((0, dim), np.float32)
        self.contexts = np.zeros((0, dim), np.float32)
        self.seen = np.zeros(0, np.int64)

    def learn(self, tokens: pa.Array, sentence: np.ndarray, rate: float) -> None:
        """Train on tokens in text order; ``sentence`` tells which of them stand together."""
        coded = tokens.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.vectors = np.concatenate([self.vectors, first_vectors(new, self.dim, self.seed)])
            self.contexts = np.concatenate([self.contexts, np.zeros((len(new), self.dim), np.float32)])
            self.seen = np.concatenate([self.seen, np.zeros(len(new), np.int64)])
        places = np.array([self.place[w] for w in words], np.int64)
        at = places[coded.indices.to_numpy()]
        counts = np.bincount(coded.indices.to_numpy(), minlength=len(words))
        self.seen[places] += counts
        share = counts**0.75 / (counts**0.75).sum()
        steps = -(-len(at) // TOKENS_IN_STEP)
        drawn = places[self.random.choice(len(words), (steps, DRAWN), p=share)]
        reach = self.random.integers(1, self.window + 1, len(at))
        for k in range(steps):
            # The neighbours of the last tokens of a step lie behind it.
            part = slice(k * TOKENS_IN_STEP, (k + 1) * TOKENS_IN_STEP + self.window)
            self._step(at[part], sentence[part], reach[part], drawn[k], np.float32(rate))

    def _step(self, at: np.ndarray, sentence: np.ndarray, reach: np.ndarray, drawn: np.ndarray, rate: np.float32) -> None:
        mine, theirs = self.vectors[at], self.contexts[at]
        to_mine, to_theirs = np.zeros_like(mine), np.zeros_like(theirs)
        pairs = np.zeros(len(at), np.float32)
        for far in range(1, self.window + 1):
            n = min(TOKENS_IN_STEP, len(at) - far)
            if n <= 0:
                break
            left, right = slice(0, n), slice(far, far + n)
            together = sentence[left] == sentence[right]
            for word, other in ((left, right), (right, left)):
                near = (together & (reach[word] >= far)).astype(np.float32)
                pull = rate * near * (1 - _likely(np.einsum("ij,ij->i", mine[word], theirs[other])))
                to_mine[word] += pull[:, None] * theirs[other]
                to_theirs[other] += pull[:, None] * mine[word]
                pairs[word] += near
        away = self.contexts[drawn]
        push = _likely(mine @ away.T) * (pairs * (-rate * np.float32(DRAWN_WEIGHT / len(drawn))))[:, None]
        to_mine += push @ away
        _move(self.vectors, at, to_mine, MOST_MOVES)
        _move(self.contexts, at, to_theirs, MOST_MOVES)
        _move(self.contexts, drawn, push.T @ mine, 1)

    def hand_over(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Give out all words but the ``keep`` most frequent ones, and forget them."""
        order = np.argsort(-self.seen, kind="stable")
        words = np.array(list(self.place), dtype=object)
        for first in range(keep, len(order), 20_000):
            part = order[first : first + 20_000]
            ends = np.arange(len(part) + 1, dtype=np.int32) * self.dim
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[part], pa.string()), pa.array(self.seen[part]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(self.vectors[part].ravel()))],
                names=["word", "seen", "vector"],
            )
        kept = order[:keep]
        self.place = {w: k for k, w in enumerate(words[kept])}
        self.vectors, self.contexts, self.seen = self.vectors[kept], self.contexts[kept], self.seen[kept]


def train_word_vectors(
    sentences: DataFrame,
    id_col: str,
    tokens_col: str = "tokens",
    *,
    vector_size: int = 100,
    min_count: int = 0,
    seed: int = 1,
    window_size: int = 5,
    step_size: float = 0.025,
    max_sentence_length: int = 1000,
    num_partitions: int = 16,
) -> DataFrame:
    """``(word, vector array<double>)`` of every word that occurs ``min_count`` times or more.

    One pass over all sentences, in ``num_partitions`` tasks. Steps get smaller towards the
    end of each task's share. Rarer words than ``min_count`` still count as neighbours.
    A task that meets more words than it may hold hands over the less frequent half; a word
    that comes back then starts anew, and both its vectors go into its mean.
    """
    tokens = F.filter(F.coalesce(F.col(tokens_col), F.array().cast("array<string>")), lambda t: t.isNotNull())
    given = sentences.select(F.col(id_col).alias("id"), tokens.alias("tokens"))
    expected = max(1, (given.agg(F.sum(F.size("tokens"))).first()[0] or 0) / num_partitions)
    most_words = max(2, TASK_VALUES // vector_size)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, done, sentence_no = WordTrainer(vector_size, window_size, seed), 0, 0
        for batch in batches:
            lists = batch.column("tokens")
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            words = lists.flatten()
            if not len(words):
                continue
            # Where a sentence starts or is cut for its length, a new one begins.
            within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            sentence = np.cumsum(within % max_sentence_length == 0) + sentence_no
            sentence_no = sentence[-1]
            for at in range(0, len(words), TOKENS_LOOKED_UP):
                part = slice(at, at + TOKENS_LOOKED_UP)
                trainer.learn(words[part], sentence[part], step_size * max(1 - done / expected, 1e-4))
                done += len(sentence[part])
                if len(trainer.place) > most_words:
                    yield from trainer.hand_over(most_words // 2)
        yield from trainer.hand_over(0)

    shares = given.repartition(num_partitions, "id").sortWithinPartitions("id", "tokens").select("tokens")
    trained = shares.mapInArrow(train, "word string, seen long, vector array<float>")
    # In a fixed order, so that a rerun adds up to the same numbers.
    found = trained.groupBy("word").agg(
        F.sum("seen").alias("_n"), F.array_sort(F.collect_list(F.struct("seen", "vector"))).alias("_found")
    )
    mean = F.aggregate(
        "_found", F.array_repeat(F.lit(0.0), vector_size),
        lambda total, own: F.zip_with(total, own["vector"], lambda a, b: a + b * own["seen"]),
        lambda total: F.transform(total, lambda x: x / F.col("_n")),
    )
    return found.where(F.col("_n") >= min_count).select("word", mean.alias("vector"))
