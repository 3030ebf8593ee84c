"""Basket sources: raw basket lines and rating logs turned into item baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import basket_items, trim_blank


def parse_basket_lines(
    lines: DataFrame,
    line_col: str = "line",
    id_col: str = "line_id",
    keep_empty: bool = False,
) -> DataFrame:
    """One basket per line: ``(basket_id, items)``, items in written order, repeats kept.

    Both ends of the line lose U+0000-U+0020; the rest is split at every single
    space. Blank lines give empty baskets, which still count as baskets.
    """
    return lines.select(
        F.col(id_col).alias("basket_id"), basket_items(line_col, keep_empty).alias("items")
    )


def read_basket_text(spark, path: str, keep_empty: bool = False) -> DataFrame:
    """Read basket text files (one basket per line) into ``(basket_id, items)``.

    The id is Spark's monotonically increasing row id, unique but not dense.
    """
    lines = spark.read.text(path).withColumn("line_id", F.monotonically_increasing_id())
    return parse_basket_lines(lines, "value", "line_id", keep_empty)


def clean_user_items(ratings: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Trimmed ``(user_id, item_id)`` pairs; rows with an empty user or item are dropped."""
    return (
        ratings.select(trim_blank(user_col).alias("user_id"), trim_blank(item_col).alias("item_id"))
        .where((F.col("user_id") != "") & (F.col("item_id") != ""))
    )


def build_baskets(ratings: DataFrame) -> DataFrame:
    """One basket per user: every trimmed item of every row, sorted, repeats kept.

    Output ``(user_id, items, n_rows)``. Rows are first counted per (user,
    item) with map-side partial counts, so the shuffle and the per-user group
    carry one entry per distinct item even for a user holding a large share of
    all rows; repeats are expanded only in the final row.
    """
    counted = clean_user_items(ratings).groupBy("user_id", "item_id").agg(F.count("*").alias("_n"))
    per_user = counted.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "_n"))).alias("_c"), F.sum("_n").alias("n_rows")
    )
    return per_user.select(
        "user_id",
        F.flatten(F.transform("_c", lambda e: F.array_repeat(e["item_id"], e["_n"].cast("int")))).alias("items"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def user_item_sets(ratings: DataFrame) -> DataFrame:
    """One basket per user holding its distinct trimmed items: ``(basket_id, items)``.

    Distinct (user, item) pairs are found first, so repeated rows and
    re-ratings collapse before the per-user grouping.
    """
    pairs = clean_user_items(ratings).distinct()
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")).select(
        F.col("user_id").alias("basket_id"), "items"
    )
