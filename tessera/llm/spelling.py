"""Spelling variants: words one letter apart, grouped under the form that is used far more often.

Near words are found with an index of variable-length grams. A gram grows from each place
of a word until it is rare enough, so common letter groups make long grams and rare ones
short. One edit can only touch the grams that hold the edited letter; their greatest number
is the word's own bound. Two near words share all grams beyond it, so it is enough to merge
the lists of each word's rarest grams, one more than the bound, and to verify what meets there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ascii_lower
from tessera.llm.tables import pair_tasks, stored, whole_tasks

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
# No more than this many grams of each length are frequent, whatever the vocabulary's size.
FREQUENT_GRAMS = 50_000


def word_runs(text: Column) -> Column:
    """Runs of Latin letters, with A-Z in lower case; none for null."""
    letters = F.regexp_extract_all(ascii_lower(text), F.lit(r"[A-Za-zÀ-ÿ]+"), 0)
    return F.coalesce(letters, F.array().cast("array<string>"))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that occur too often in ``words`` for short lists, with their counts.

    A gram is frequent if it fills more than one in ``FREQUENT_GRAMS`` of all places, so the
    result is small at every size. ``^`` and ``$`` mark a word's ends.
    """
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("w"))
    places = marked.agg(F.sum(F.length("w"))).first()[0] or 0
    sizes = range(SHORTEST_GRAM, longest + 1)
    grams = F.array(*[F.when(F.col("at") + q <= F.length("w") + 1, F.substring("w", F.col("at"), F.lit(q))) for q in sizes])
    counts = (
        marked.select("w", F.explode(F.sequence(F.lit(1), F.length("w") - 1)).alias("at"))
        .select(F.explode(grams).alias("gram"))
        .where("gram is not null")
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > places / FREQUENT_GRAMS)
    )
    return {r["gram"]: r["n"] for r in counts.toLocalIterator()}


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> set[str]:
    """The grams by which ``word`` is listed: every near word is listed by one of them too."""
    marked = f"^{word}$"
    grams, touched = [], [0] * len(marked)
    for start in range(len(marked) - 1):
        end = start + SHORTEST_GRAM
        while end < len(marked) and end - start < longest and marked[start:end] in frequent:
            end += 1
        gram = marked[start:end]
        grams.append((frequent.get(gram, 0), gram))
        for k in range(start, end):
            touched[k] += 1
    grams.sort()
    return {gram for _, gram in grams[: max(touched[1:-1]) + 1]}


def one_edit_apart(a: str, b: str) -> bool:
    """Whether two different words differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


class WordPairs:
    """Checks many pairs of Latin ``words`` at once by the letters they share at both ends."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.size = np.array([len(w) for w in words])
        self.start = self._packed([w[:8] for w in words])
        self.end = self._packed([w[:-9:-1] for w in words])

    def _packed(self, parts: list[str]) -> np.ndarray:
        """Eight letters in the eight bytes of one integer, the first in the lowest."""
        return np.array(parts, dtype="U8").view("<u4").astype("u1").view("<u8")

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The pairs of places that one edit separates, of pairs of different words given.

        The second word is as long as the first or one letter longer.
        """
        shared = []
        for letters in (self.start, self.end):
            differ = letters[a] ^ letters[b]
            # The zero bits below the lowest one that differs, in whole bytes.
            shared.append(np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3)
        near = shared[0] + shared[1] + 1 >= self.size[b]
        # Where all eight letters agree, more may follow.
        for k in np.flatnonzero((shared[0] == 8) | (shared[1] == 8)):
            near[k] = one_edit_apart(self.words[a[k]], self.words[b[k]])
        return np.stack([a[near], b[near]])


def _listing(frequent: dict[str, int], longest: int) -> Callable:
    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = [list(rarest_grams(w, frequent, longest)) for w in frame["word"]]
            yield frame.assign(gram=grams).explode("gram")[["gram", "id", "word", "n"]]

    return rows


def _near_in_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verified pairs of each list: every row is held against those after it, one step at a time."""
    for frame, ends in whole_tasks(frames):
        frame = frame.iloc[np.lexsort((frame["word"].str.len(), frame["task"]))]
        ids, n, part, alone = (frame[c].to_numpy() for c in ("id", "n", "part", "alone"))
        words = WordPairs(frame["word"].to_numpy())
        first, step = np.arange(len(frame)), 1
        while len(first := first[first + step < ends[first]]):
            # Lists go by length, so a row is done once the words are too long for it.
            first = first[words.size[first + step] - words.size[first] <= 1]
            met = first[alone[first] | (part[first] != part[first + step])]
            a, b = words.one_edit_apart(met, met + step)
            if len(a):
                low, high = np.where(ids[a] < ids[b], [a, b], [b, a])
                yield pd.DataFrame({"a": ids[low], "b": ids[high], "n_a": n[low], "n_b": n[high]})
            step += 1


def near_words(words: DataFrame, min_length: int, list_rows: int = 8192) -> DataFrame:
    """All pairs of ``words`` (``id``, ``word``, ``n``) one edit apart: ``(a, b, n_a, n_b)``, a < b.

    Words have at least ``min_length`` letters. Lists longer than ``list_rows`` are compared
    in several tasks.
    """
    longest = min(LONGEST_GRAM, min_length)
    listed = words.mapInPandas(
        _listing(frequent_grams(words, longest), longest), "gram string, id long, word string, n long"
    )
    return (
        pair_tasks(stored(listed, "gram-lists"), "gram", "id", list_rows)
        .mapInPandas(_near_in_lists, "a long, b long, n_a long, n_b long")
        .distinct()
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(id, root)``: where the chain of ``forms`` (``id``, ``form``) ends that starts at ``id``.

    Each round doubles the steps taken, so chains of any length need few rounds.
    """
    reached = forms.select("id", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = stored(reached.join(further, "root", "left"), "form-chains")
        reached = joined.select("id", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of Latin letters of at least ``min_length`` letters that occur at least
    ``min_count`` times (``n``). ``n_near`` counts the words one inserted, deleted or replaced
    letter away. The most frequent of them (ties: the first in code-point order) is the word's
    ``form`` if it occurs at least ``ratio`` times as often, with ``form_n``; else both are
    null. ``root`` follows the forms to the last and is the word itself if it has none.

    Null and empty texts have no words, an empty table gives an empty one, repeated rows
    count again, and other columns aren't read. ``min_length`` is 2 or more, ``ratio`` above 1.
    """
    if min_length < 2 or ratio <= 1:
        raise ValueError("min_length must be at least 2 and ratio above 1")
    counts = (
        docs.select(F.explode(word_runs(F.col(text_col))).alias("word"))
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )
    # Ids follow the order of the words, so that ties can be settled by id.
    words = stored(stored(counts, "word-counts").orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    pairs = stored(near_words(words, min_length), "near-words")
    both = pairs.select(F.col("a").alias("id"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(
        pairs.select("b", "a", "n_a")
    )
    best = stored(
        both.groupBy("id").agg(
            F.count(F.lit(1)).alias("n_near"), F.max(F.struct("near_n", (-F.col("near")).alias("near"))).alias("best")
        ),
        "best-forms",
    )
    fits = F.col("best.near_n") >= ratio * F.col("n")
    known = words.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("best.near")).alias("form_id"), F.when(fits, F.col("best.near_n")).alias("form_n"),
    )
    known = stored(known, "word-forms")
    roots = _last_forms(known.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    return (
        known.join(roots.withColumnRenamed("root", "root_id"), "id", "left")
        .join(words.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
        .join(words.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
