"""Recommendations from association rules over user baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, materialize, spread_by


def pair_rules(rules: DataFrame) -> DataFrame:
    """Single-item rules as scalar columns ``(x, y, support, confidence, lift)``."""
    return rules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1)).select(
        F.element_at("antecedent", 1).alias("x"),
        F.element_at("consequent", 1).alias("y"),
        "support",
        "confidence",
        "lift",
    )


def item_recommendations(rules: DataFrame, k: int = 5) -> DataFrame:
    """Per antecedent item, its ``k`` best consequents by confidence, then lift, then item.

    Output ``(item_id, rank, recommended, confidence, lift)``. Each window
    partition holds one item's rules, bounded by the number of frequent items.
    """
    w = Window.partitionBy("x").orderBy(F.desc("confidence"), F.desc("lift"), F.asc("y"))
    return (
        pair_rules(rules)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("x").alias("item_id"), "rank", F.col("y").alias("recommended"), "confidence", "lift")
    )


def user_recommendations(
    user_items: DataFrame, rules: DataFrame, min_confidence: float = 0.3, k: int = 10
) -> DataFrame:
    """Up to ``k`` unrated items per user, scored by the best rule leading to them.

    ``user_items`` holds distinct ``(user_id, item_id)`` pairs. A rule
    ``[x] => [y]`` applies when the user rated ``x`` and not ``y``; the score
    of ``y`` is the highest applying confidence. Output
    ``(user_id, rank, item_id, score)``, ties by item ascending. Only items of the rules
    move, once, to the task that scores and ranks their user.
    """
    applicable = pair_rules(rules).where(F.col("confidence") >= float(min_confidence)).select("x", "y", "confidence")
    # Every item that can be recommended leads to itself too, which tells who rated it.
    itself = applicable.select(F.col("y").alias("x"), "y", F.lit(None).cast("double").alias("confidence")).distinct()
    leads = materialize(applicable.unionByName(itself), "applicable-rules")
    known = user_items.select("user_id", F.col("item_id").alias("x")).join(
        broadcast_if_small(leads.select("x").distinct()), "x", "left_semi"
    )
    # A missing user matches no rated item.
    rated = F.col("confidence").isNull() & F.col("user_id").isNotNull()
    unrated = (
        spread_by(known, "user_id")
        .join(broadcast_if_small(leads), "x")
        .groupBy("user_id", "y")
        .agg(F.max("confidence").alias("score"), F.bool_or(rated).alias("rated"))
        .where("score is not null and not rated")
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("y"))
    return (
        unrated.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", F.col("y").alias("item_id"), "score")
    )


def rules_with_titles(rules: DataFrame, catalog: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Pair rules at or above ``min_confidence`` with both items' catalog titles (null if unlisted)."""
    titles = broadcast_if_small(catalog.select(F.col("item_id").alias("_id"), F.col("title").alias("_title")))
    kept = pair_rules(rules).where(F.col("confidence") >= float(min_confidence))
    a = kept.join(titles, kept["x"] == titles["_id"], "left").select(
        "x", "y", "support", "confidence", "lift", F.col("_title").alias("antecedent_title")
    )
    b = a.join(titles, a["y"] == titles["_id"], "left").select(
        F.col("x").alias("antecedent_item"),
        "antecedent_title",
        F.col("y").alias("consequent_item"),
        F.col("_title").alias("consequent_title"),
        "support",
        "confidence",
        "lift",
    )
    return b


def backtest(pairs: DataFrame, recommended: DataFrame) -> DataFrame:
    """How many recommendations came true: ``(user_id, past, later, recommended, hits)``.

    ``pairs`` has one row per user and item with a boolean ``late``; ``recommended`` holds
    ``(user_id, item_id)`` that follow from the other pairs. Users with late pairs only are left out.
    """
    users = (
        pairs.groupBy("user_id")
        .agg(F.count_if(~F.col("late")).alias("past"), F.count_if("late").alias("later"))
        .where("past > 0")
    )
    later = pairs.where("late").select("user_id", "item_id", "late")
    scored = (
        recommended.select("user_id", "item_id").join(later, ["user_id", "item_id"], "left")
        .groupBy("user_id")
        .agg(F.count("*").cast("int").alias("recommended"), F.count("late").cast("int").alias("hits"))
    )
    return users.join(scored, "user_id", "left").fillna(0, ["recommended", "hits"])
