"""Hard negatives by Kronecker-packed integer products.

Vectors are compared as integers. The components of several candidates are made non-negative
by a bias and laid side by side in separated fields of one wide integer, so that one
multiplication per component of an anchor scores all of them; the fields of the sum, less
the bias, are the exact inner products.

Candidates are dealt into shards once. The anchors, a stated and much smaller set, pass
through every shard in batches, so no task holds more than one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.session import spread_count

# Doubles hold integers of this many bits exactly, and their matrix products are the fast ones.
DOUBLE_BITS = 53


class PackedRows:
    """Integer rows packed into fields of wide integers, ready to be multiplied with anchors."""

    def __init__(self, rows: np.ndarray, anchor_low: float, anchor_high: float):
        """``anchor_low`` and ``anchor_high`` bound the components of all anchors to come."""
        self.count, self.size = rows.shape
        self.row_bias = min(rows.min(initial=0), 0)
        self.anchor_bias = min(anchor_low, 0)
        biased = rows - self.row_bias
        largest = self.size * int(biased.max(initial=0)) * int(anchor_high - self.anchor_bias)
        self.bits = max(largest.bit_length(), 1)
        # Components too large for doubles go into Python's integers, which have any width.
        self.number = np.float64 if self.bits <= DOUBLE_BITS else object
        self.fields = max(DOUBLE_BITS // self.bits, 1)
        biased = np.pad(biased, ((0, -self.count % self.fields), (0, 0)))
        biased = self._whole(biased).reshape(-1, self.fields, self.size)
        self.packed = sum(biased[:, k] * 2 ** (self.bits * k) for k in range(self.fields)).T
        self.sums = self._whole(rows).sum(axis=1)

    def _whole(self, values: np.ndarray) -> np.ndarray:
        if self.number is np.float64:
            return values
        return np.array([[int(v) for v in row] for row in values], dtype=object).reshape(values.shape)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products, one row per anchor and one column per packed row."""
        anchors = self._whole(anchors)
        wide = (anchors - int(self.anchor_bias)) @ self.packed
        if self.number is np.float64:
            wide = wide.astype(np.int64)
        fields = [(wide >> self.bits * k) & (2**self.bits - 1) for k in range(self.fields)]
        found = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, : self.count]
        bias = int(self.row_bias) * anchors.sum(axis=1)[:, None] + int(self.anchor_bias) * self.sums
        shift = self.size * int(self.row_bias) * int(self.anchor_bias)
        return (found + bias - shift).astype(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The ``places`` of the ``count`` highest scores, ties by smaller id."""
    if len(places) > count:
        values = scores[places]
        places = places[values >= np.partition(values, -count)[-count]]
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def _integers(vectors: pd.Series, size: int, scale: float) -> np.ndarray:
    """Rows of ``floor(scale * x)``; vectors shorter than ``size`` end in zeros."""
    rows = np.zeros((len(vectors), size))
    for k, vector in enumerate(vectors):
        rows[k, : len(vector)] = vector
    return np.floor(rows * scale)


def _through_shards(
    rows: DataFrame, anchors: DataFrame, scale: float, shard_rows: int, pick: Callable, schema: str
) -> DataFrame:
    """Pass all ``anchors`` through every shard of ``rows``; ``pick`` chooses from the scores.

    Both have ``row``, ``id``, ``label`` and ``vector``, anchors also ``due``. ``pick`` gets an
    anchor, its scores and the numbers, ids and labels of the shard's rows, and yields tuples
    of ``schema``.
    """
    count, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    low, high = anchors.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    bounds = [np.floor((x or 0.0) * scale) for x in (low, high)]
    spread = spread_count(rows.sparkSession)
    shards = max(-(-count // shard_rows), spread)
    columns = ["row", "id", "label", "vector"]
    dealt = rows.select(
        F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("anchor"),
        *columns, F.lit(None).cast("array<long>").alias("due"),
    ).union(anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), F.lit(True), *columns, "due"))
    names = [field.split()[0] for field in schema.split(", ")]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, waiting, packed, known = None, [], None, []
        for frame in frames:
            for (number, anchor), part in frame.groupby(["shard", "anchor"]):
                if number != shard:
                    shard, waiting, packed = number, [], None
                if not anchor:
                    waiting.append(part)
                    continue
                if waiting:
                    there, waiting = pd.concat(waiting, ignore_index=True), []
                    packed = PackedRows(_integers(there["vector"], size, scale), *bounds)
                    known = [there[c].to_numpy() for c in ("row", "id", "label")]
                if packed is None:
                    continue
                step = max(4_000_000 // packed.count, 1)
                for start in range(0, len(part), step):
                    block = part.iloc[start : start + step]
                    scores = packed.products(_integers(block["vector"], size, scale))
                    asked = zip(block.itertuples(index=False), scores, strict=True)
                    yield pd.DataFrame([r for a, s in asked for r in pick(a, s, *known)], columns=names)

    return (
        dealt.repartition(min(shards, 8 * spread), "shard")
        .sortWithinPartitions("shard", "anchor")
        .mapInPandas(score, schema)
    )


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    floor_percent: int = 80,
    scale: float = 256.0,
    shard_rows: int = 100_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The rows of another label that score just below an anchor's positives.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``.
    An anchor's positives are its best ``positives`` other rows of the same label. For each of
    them, the result holds the best ``negatives`` rows of another label whose score is at most
    the positive's and at least ``floor_percent`` percent of it. Ties go to the smaller id.
    One row per negative: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor or positive without any gives no row.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Vectors may differ in length; missing components count as zero. A repeated row is a row of
    its own, as anchor and as partner. Scores must stay below 2^56. Other columns aren't read.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
            F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), is_anchor.alias("asked"),
        ),
        "labelled-vectors",
    )
    anchors = rows.where("asked").drop("asked")

    def same_label(anchor, scores, row, ids, labels):
        places = _first(scores, ids, np.flatnonzero((labels == anchor.label) & (row != anchor.row)), positives)
        return zip([anchor.row] * len(places), ids[places], scores[places], strict=True)

    found = _through_shards(
        rows, anchors.withColumn("due", F.lit(None).cast("array<long>")), scale, shard_rows, same_label,
        "row long, positive_id long, positive_score long",
    )
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(
        found.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < positives), "positives"
    )
    due = pairs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "positive_score"))).alias("due"))

    def other_label(anchor, scores, row, ids, labels):
        other = labels != anchor.label
        for place, due in enumerate(anchor.due):
            fits = other & (scores <= due) & (100 * scores >= floor_percent * due)
            for k in _first(scores, ids, np.flatnonzero(fits), negatives):
                yield anchor.row, place, ids[k], scores[k]

    found = _through_shards(
        rows, anchors.join(due.withColumn("due", F.col("due.positive_score")), "row"), scale, shard_rows,
        other_label, "row long, place int, negative_id long, negative_score long",
    )
    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .join(pairs, ["row", "place"])
        .join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
