"""Frequent item sequences: items that many users take up in the same order.

Patterns grow by one item per level. For every user and frequent pattern, a group holds the
items that follow the pattern, with their times, as far as pattern and item together are
frequent. Two items of a group, the second strictly later, make a pattern one longer; a
partial count before the shuffle finds the frequent ones. The groups are stored, not the pairs
of their items, and each makes the next level's groups where it lies. No user is compared with
another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.mining import BASKET_PART_ITEMS, check_support, min_count
from tessera.session import broadcast_if_small, materialize, spread_by


def frequent_sequences(
    events: DataFrame, min_support: float, user_col: str = "user_id", item_col: str = "item_id", time_col: str = "ts"
) -> DataFrame:
    """Sequences of distinct items that at least ``ceil(N * min_support)`` of N users follow.

    ``events`` has one row per user and item. A user follows a sequence if each of its items
    is strictly later than the one before; others may lie between, and items of one time have
    no order. Output ``(items, freq, size)``, with sequences of every length, single items
    included. Rows with a null user, item or time are left out. A user with many frequent items
    is shared between tasks by the first item of the patterns, and every level is stored.
    """
    check_support(min_support)
    events = materialize(
        events.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"), F.col(time_col).alias("ts"))
        .dropna(),
        "events",
    )
    threshold = min_count(events.select("user").distinct().count(), min_support)
    found = events.groupBy("item").agg(F.count("*").alias("freq")).where(F.col("freq") >= threshold)
    found = materialize(found.select(F.array("item").alias("items"), "freq"), "sequences")
    levels = found

    follower = F.struct("ts", "item")
    parts = F.ceil(F.size("later") / BASKET_PART_ITEMS).cast("int")
    users = (
        events.join(broadcast_if_small(found.select(F.col("items")[0].alias("item"))), "item", "left_semi")
        .groupBy("user")
        .agg(F.array_sort(F.collect_list(follower)).alias("later"))
        .select("user", "later", parts.alias("_parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    )
    own = F.filter("later", lambda e: F.pmod(F.hash(e["item"]), F.col("_parts")) == F.col("part"))
    groups = spread_by(users, "user", "part").select(
        F.slice(F.transform("later", lambda e: e["item"]), 1, 0).alias("prefix"), own.alias("next"), "later"
    )
    while not found.isEmpty():
        groups = materialize(groups, "followed-sequences")
        longer = groups.select("prefix", "later", F.explode("next").alias("_next")).select(
            F.array_append("prefix", F.col("_next.item")).alias("prefix"), "_next", "later"
        )
        found = (
            longer.select("prefix", F.explode(F.filter("later", lambda e: e["ts"] > F.col("_next.ts"))).alias("_last"))
            .groupBy("prefix", F.col("_last.item").alias("item"))
            .agg(F.count("*").alias("freq"))
            .where(F.col("freq") >= threshold)
        )
        found = materialize(found, "sequences")
        levels = levels.unionByName(found.select(F.array_append("prefix", F.col("item")).alias("items"), "freq"))
        going_on = found.groupBy("prefix").agg(F.collect_list("item").alias("_frequent"))
        follows = lambda e: (e["ts"] > F.col("_next.ts")) & F.array_contains("_frequent", e["item"])
        # Only two items or more can make a pattern longer by two.
        groups = (
            longer.join(broadcast_if_small(going_on), "prefix")
            .select("prefix", F.filter("later", follows).alias("later"))
            .where(F.size("later") > 1)
            .withColumn("next", F.col("later"))
        )
    return levels.select("items", "freq", F.size("items").alias("size"))
