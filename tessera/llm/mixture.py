"""Mixing sources to target weights: how many words of every document a training mix takes.

Capped water-filling on Spark tables. Every source gets words in proportion to its weight,
but no more than ``max_epochs`` times what it has; what a clamped source can't take is shared
again among the others by weight, until none is above its cap. A source is then repeated as
often as its target holds it whole, and the rest is taken from its documents in a seeded
order, the last of them in part, so that every source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.session import broadcast_if_small

# The seeded order is cut into this many parts a source; only the part in which the
# target is met has to be sorted.
ORDER_PARTS = 1 << 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_to_weights(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with a ``source_size`` and a ``weight``: their share of ``words``.

    No target is above ``max_epochs`` times the source's size. If even that is less than
    ``words``, every source is at its cap. Sources of null, zero or negative weight get nothing.
    Each round clamps all sources above their cap; two sums reach the driver per round.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level, clamped = 0.0, -1
    while True:
        above = weight * F.lit(level) > cap
        left, shared, now = sources.agg(
            F.lit(float(words)) - F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, weight)), F.lit(0.0)),
            F.count_if(above),
        ).first()
        if now == clamped or shared <= 0:
            return sources.withColumn("target", F.when(above, cap).otherwise(weight * F.lit(level)))
        level, clamped = left / shared, now


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: its id, ``size``, ``source_size``, ``target`` and ``taken``, in words.

    ``weights`` has one row per source, ``(source, weight)``; a null source is one of its own,
    and sources without a row get nothing. The mix holds ``share`` times the words of all
    documents, as far as ``max_epochs`` allows. ``taken`` counts repeats and is at most
    ``max_epochs`` times ``size``, rounded up. Null and empty texts have size 0. The same rows and seed
    give the same result; rows that agree in id and text are interchangeable. An empty
    table gives an empty one, and other columns aren't read.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            order.alias("order"), F.pmod(order, F.lit(ORDER_PARTS)).cast("int").alias("part"),
        ),
        "document-sizes",
    )
    parts = stored(sizes.groupBy("source", "part").agg(F.sum("size").alias("words")), "order-parts")
    totals = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    given = weights.select(F.col("source").alias("of"), "weight")
    sources = stored(
        totals.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "source-sizes"
    )
    words = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = (
        fill_to_weights(sources, words, max_epochs)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
        .drop("weight")
    )

    # Where in the seeded order the rest of a source ends: the part, and the words before it.
    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    ends = parts.withColumn("before", F.sum("words").over(running) - F.col("words")).select(
        F.col("source").alias("of"), F.col("part").alias("end"), "before"
    )
    plan = targets.join(
        ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") < F.col("rest")), "left"
    ).groupBy("source", "source_size", "target", "whole", "rest").agg(
        F.max("end").alias("end"), F.max("before").alias("before")
    )
    plan = broadcast_if_small(stored(plan.withColumnRenamed("source", "of"), "source-plan"))
    placed = sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))

    def result(rows: DataFrame, extra: Column) -> DataFrame:
        return rows.select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            (F.col("whole") * F.col("size") + extra).cast("long").alias("taken"),
        )

    at_end = F.coalesce(F.col("part") == F.col("end"), F.lit(False))
    earlier = F.coalesce(F.col("part") < F.col("end"), F.lit(False))
    within = Window.partitionBy("source").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    still_due = F.col("rest") - F.col("before") - (F.sum("size").over(within) - F.col("size"))
    last = placed.where(at_end).withColumn("due", F.greatest(F.lit(0), F.least("size", still_due)))
    return result(placed.where(~at_end), F.when(earlier, F.col("size")).otherwise(0)).union(
        result(last, F.col("due"))
    )
