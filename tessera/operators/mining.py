"""Frequent itemsets and association rules over basket tables.

Baskets are DataFrames ``(basket_id, items array<T>)``. Two miners are offered:

* level-wise counting (Apriori): every level is a distributed count of the
  itemsets made of two frequent itemsets of the level below that lie in one
  basket and differ in their last item only;
* FP-Growth: every frequent pattern grows within its own conditional baskets, equal
  ones merged.

Both use the same support rule: an itemset is frequent when the number of
baskets holding all of its items reaches ``ceil(N * min_support)`` computed in
doubles, where ``N`` counts every basket, empty ones included.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, cut_lineage, materialize, spread_by, spread_count

RULE_COLUMNS = [
    "antecedent",
    "consequent",
    "support",
    "confidence",
    "lift",
    "confidence_over_support",
]

# A basket with more frequent items than this is extended in several tasks.
BASKET_PART_ITEMS = 64


class EmptyLevelError(ValueError):
    """Raised in strict mode when a requested level has no frequent itemset."""


def check_support(min_support: float) -> None:
    if not (0.0 < float(min_support) <= 1.0):
        raise ValueError(f"min_support must be in (0, 1], got {min_support}")


def min_count(n_baskets: int, min_support: float) -> int:
    """Smallest basket count that makes an itemset frequent (inclusive)."""
    return int(math.ceil(float(n_baskets) * float(min_support)))


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """Baskets with null items removed and repeats collapsed, sorted ascending.

    A null basket becomes empty: it still counts in ``N`` and supports nothing.
    """
    items = F.coalesce(F.col("items"), F.array().cast(baskets.schema["items"].dataType))
    cleaned = F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))
    return baskets.select("basket_id", cleaned.alias("items"))


# ---------------------------------------------------------------------------
# Single items, ranks and encoding
# ---------------------------------------------------------------------------


def frequent_items(baskets: DataFrame, min_support: float, n_baskets: int | None = None) -> DataFrame:
    """Items whose number of occurrences reaches the minimum count.

    Occurrences count repeats inside a basket. Output ``(item, freq)`` ordered
    by ``freq`` descending, then item ascending.
    """
    check_support(min_support)
    n = baskets.count() if n_baskets is None else n_baskets
    threshold = min_count(n, min_support)
    return (
        baskets.select(F.explode("items").alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
        .where(F.col("freq") >= threshold)
        .orderBy(F.desc("freq"), F.asc("item"))
    )


def rank_items(freq_items: DataFrame) -> DataFrame:
    """Zero-based rank by ``freq`` descending, then item ascending.

    The input holds frequent items only, whose number is bounded by the mean
    basket size divided by the minimum support, so a single ordered window
    over it is small.
    """
    w = Window.orderBy(F.desc("freq"), F.asc("item"))
    return freq_items.select("item", "freq", (F.row_number().over(w) - 1).cast("int").alias("rank"))


def encode_baskets(baskets: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace items by their rank, drop unranked items, sort; repeats keep their rank.

    Output ``(basket_id, ranks array<int>)``; a basket left empty gives ``[]``.
    """
    lookup = broadcast_if_small(ranks.select("item", "rank"))
    exploded = baskets.select("basket_id", F.explode_outer("items").alias("item"))
    return (
        exploded.join(lookup, "item", "left")
        .groupBy("basket_id")
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
    )


# ---------------------------------------------------------------------------
# Combinations, pruning and level-wise counting
# ---------------------------------------------------------------------------


def basket_combinations(baskets: DataFrame, k: int) -> DataFrame:
    """Every k-item subset of each basket's distinct items, sorted: ``(basket_id, items)``.

    Subsets are produced by ``k`` chained explodes over item positions, so no
    row ever holds the whole list of a wide basket's combinations.
    """
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    df = distinct_baskets(baskets).withColumn("_m", F.size("items"))
    df = df.withColumn("_pick", F.array().cast("array<int>")).withColumn("_last", F.lit(-1))
    for step in range(k):
        remaining = k - step - 1
        choices = F.filter(
            F.sequence(F.lit(0), F.greatest(F.col("_m") - 1, F.lit(0))),
            lambda j: (j > F.col("_last")) & (j < F.col("_m") - remaining),
        )
        df = (
            df.select("basket_id", "items", "_m", "_pick", F.explode(choices).alias("_j"))
            .withColumn("_pick", F.concat("_pick", F.array("_j")))
            .withColumnRenamed("_j", "_last")
        )
    return df.select(
        "basket_id", F.transform("_pick", lambda j: F.element_at("items", j + 1)).alias("items")
    )


def prune_baskets(baskets: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Keep in each basket only distinct items that occur in some itemset of ``previous_level``.

    Output ``(basket_id, items)`` sorted; a basket left without items gives ``[]``.
    """
    kept = broadcast_if_small(previous_level.select(F.explode("items").alias("item")).distinct())
    exploded = distinct_baskets(baskets).select("basket_id", F.explode_outer("items").alias("item"))
    marked = exploded.join(kept.withColumn("_keep", F.lit(True)), "item", "left")
    return marked.groupBy("basket_id").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("_keep"), F.col("item")))
        ).alias("items")
    )


def filter_baskets_by_size(baskets: DataFrame, k: int) -> DataFrame:
    """Baskets listing at least ``k`` items, repeats counted."""
    return baskets.where(F.size("items") >= k)


def apriori_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_size: int,
    strict: bool = False,
) -> DataFrame:
    """Frequent itemsets of 1..``max_size`` items by level-wise counting.

    Output ``(items, freq, size)``, items sorted ascending. Each level keeps a
    table of (basket, frequent itemset) containments; the next level joins those
    of a basket that share all but the last item and counts the results with a
    partial (map-side) aggregation. Every row is a basket of its own, whatever its
    ``basket_id``. Every level is written to the checkpoint folder, so a lost
    executor never reruns earlier levels.
    A level with no itemsets ends the result there, or raises under ``strict``.
    """
    return apriori_levels(baskets, min_support, max_size, strict)[0]


def apriori_levels(
    baskets: DataFrame, min_support: float, max_size: int, strict: bool = False
) -> tuple[DataFrame, int]:
    """``apriori_itemsets`` plus the basket count ``N`` it used.

    The cleaned baskets are written to the checkpoint folder once, so the
    count and every level read them from there instead of recomputing them.
    """
    check_support(min_support)
    if max_size < 1:
        raise ValueError(f"max_size must be >= 1, got {max_size}")
    clean = cut_lineage(distinct_baskets(baskets).withColumn("basket_id", F.monotonically_increasing_id()))
    n = clean.count()
    return _level_wise(clean, n, min_support, max_size, strict), n


def _level_wise(clean: DataFrame, n: int, min_support: float, max_size: int, strict: bool) -> DataFrame:
    threshold = min_count(n, min_support)

    singles = (
        clean.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("freq"))
        .where(F.col("freq") >= threshold)
    )
    singles = cut_lineage(singles)
    levels = [singles.select(F.array("item").alias("items"), "freq", F.lit(1).alias("size"))]
    no_singles = singles.isEmpty()
    if no_singles and strict:
        raise EmptyLevelError("no frequent item")
    if max_size == 1 or no_singles:
        return _union_levels(levels)

    # Baskets reduced to frequent items. A wide basket goes to several parts, each of which
    # makes the itemsets that start with its share of the items; all levels keep the parts.
    frequent = broadcast_if_small(singles.select("item"))
    parts = F.ceil(F.size("items") / BASKET_PART_ITEMS).cast("int")
    baskets = (
        clean.select("basket_id", F.explode("items").alias("item"))
        .join(frequent, "item", "left_semi")
        .groupBy("basket_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .where(F.size("items") >= 2)
        .select("basket_id", "items", parts.alias("_parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    )
    own = F.filter("items", lambda x: F.pmod(F.hash(x), F.col("_parts")) == F.col("part"))
    groups = spread_by(baskets, "basket_id", "part").select(
        "basket_id", "part", F.slice("items", 1, 0).alias("prefix"), own.alias("heads"), "items"
    )

    for size in range(2, max_size + 1):
        extended = _extend(groups)
        if size < max_size:
            # Read twice (counted, then kept as the next level's containments).
            extended = cut_lineage(extended)
        counted = (
            extended.groupBy("itemset")
            .agg(F.count("*").alias("freq"))
            .where(F.col("freq") >= threshold)
        )
        counted = cut_lineage(counted)
        if counted.isEmpty():
            if strict:
                raise EmptyLevelError(f"no frequent itemset of size {size}")
            break
        levels.append(counted.select(F.col("itemset").alias("items"), "freq", F.lit(size).alias("size")))
        if size == max_size:
            break
        keys = broadcast_if_small(counted.select("itemset"))
        last = F.array_sort(F.collect_list(F.element_at("itemset", -1)))
        groups = (
            extended.join(keys, "itemset", "left_semi")
            .groupBy("basket_id", "part", F.slice("itemset", 1, size - 1).alias("prefix"))
            .agg(last.alias("items"))
            .withColumn("heads", F.col("items"))
        )
    return _union_levels(levels)


def _extend(groups: DataFrame) -> DataFrame:
    """Itemsets of a group's prefix, one of its heads and one larger item: ``(basket_id, part, itemset)``."""
    return (
        groups.select("basket_id", "part", "prefix", "items", F.explode("heads").alias("_head"))
        .select(
            "basket_id", "part", "prefix", "_head",
            F.explode(F.filter("items", lambda x: x > F.col("_head"))).alias("_last"),
        )
        .select("basket_id", "part", F.concat("prefix", F.array("_head", "_last")).alias("itemset"))
    )


def _union_levels(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("items", F.col("freq").cast("long"), F.col("size").cast("int"))


# ---------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------


def score_rules(
    itemsets_k: DataFrame,
    itemsets_below: DataFrame,
    singles: DataFrame,
    n_baskets: int,
) -> DataFrame:
    """One-consequent rules of each k-itemset, scored from the counts below.

    ``itemsets_k`` and ``itemsets_below`` are ``(items, freq)`` of sizes k and
    k-1, ``singles`` those of size 1. For itemset S and item C of S with
    A = S minus C: support = n(S)/N, confidence = n(S)/n(A), lift =
    confidence/(n(C)/N), confidence_over_support = confidence/support.
    Antecedent lookups are equi-joins on the sorted item array.
    """
    n = float(n_baskets)
    rules = itemsets_k.select(
        F.col("items").alias("_s"), F.col("freq").alias("_n_s"), F.explode("items").alias("_c")
    ).select(
        F.filter("_s", lambda x: x != F.col("_c")).alias("antecedent"),
        F.array("_c").alias("consequent"),
        "_n_s",
    )
    below = broadcast_if_small(itemsets_below.select(F.col("items").alias("antecedent"), F.col("freq").alias("_n_a")))
    ones = broadcast_if_small(singles.select(F.col("items").alias("consequent"), F.col("freq").alias("_n_c")))
    joined = rules.join(below, "antecedent").join(ones, "consequent")
    return rule_metrics(joined, n)


def rule_metrics(df: DataFrame, n: float) -> DataFrame:
    """Rule columns from counts ``_n_s`` (whole set), ``_n_a`` (antecedent), ``_n_c`` (consequent)."""
    support = F.col("_n_s") / F.lit(n)
    confidence = F.col("_n_s") / F.col("_n_a")
    return df.select(
        "antecedent",
        "consequent",
        support.alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("_n_c") / F.lit(n))).alias("lift"),
        (confidence / support).alias("confidence_over_support"),
    )


def apriori_rules(
    baskets: DataFrame,
    min_support: float,
    num_items: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Baskets to one-consequent rules of exactly ``num_items`` items by level-wise counting."""
    if num_items < 2:
        raise ValueError(f"num_items must be >= 2, got {num_items}")
    check_support(min_support)
    itemsets, n = apriori_levels(baskets, min_support, num_items, strict=strict)
    top = itemsets.where(F.col("size") == num_items)
    below = itemsets.where(F.col("size") == num_items - 1)
    singles = itemsets.where(F.col("size") == 1)
    return score_rules(top, below, singles, n)


def filter_rules_by_confidence(rules: DataFrame, min_confidence: float) -> DataFrame:
    """Rules whose confidence reaches ``min_confidence`` (inclusive)."""
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def filter_itemsets_by_size(itemsets: DataFrame, k: int) -> DataFrame:
    return itemsets.where(F.size("items") == k)


# ---------------------------------------------------------------------------
# FP-Growth
# ---------------------------------------------------------------------------


def fpgrowth_mined(
    baskets: DataFrame, min_support: float, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    """``fpgrowth_itemsets``, stored, plus the basket count ``N`` it used.

    A frequent pattern comes with its conditional baskets: what the baskets that hold it list
    before its first item. Equal ones are merged into one row with their number ``n``. Items
    frequent there make the pattern one longer. Patterns of one length grow together, spread
    over ``num_partitions`` tasks, and no task holds all conditional baskets of a pattern.
    """
    check_support(min_support)
    clean = distinct_baskets(baskets).select(F.monotonically_increasing_id().alias("_row"), "items")
    clean = materialize(clean, "baskets")
    n = clean.count()
    threshold = min_count(n, min_support)
    tasks = num_partitions or spread_count(baskets.sparkSession)

    def frequent(items: DataFrame, name: str) -> DataFrame:
        counted = items.groupBy("pattern", "item").agg(F.sum("n").alias("freq")).where(F.col("freq") >= threshold)
        return materialize(counted, name)

    def merged(conditional: DataFrame) -> DataFrame:
        # Only two items or more can make a pattern longer by two.
        equal = conditional.where(F.size("items") > 1).groupBy("pattern", "items").agg(F.sum("n").alias("n"))
        return materialize(equal.repartition(tasks), "conditional-baskets")

    nothing = F.slice("items", 1, 0).alias("pattern")
    found = frequent(clean.select(nothing, F.explode("items").alias("item"), F.lit(1).alias("n")), "itemsets")
    levels = [found]
    kept = (
        clean.select("_row", F.explode("items").alias("item"))
        .join(broadcast_if_small(found.select("item")), "item", "left_semi")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    conditional = merged(kept.select(nothing, "items", F.lit(1).alias("n")))
    while not conditional.isEmpty():
        longer = (
            conditional.select("pattern", "items", "n", F.posexplode("items").alias("_at", "_item"))
            .where(F.col("_at") > 0)
            .select(F.array_prepend("pattern", F.col("_item")).alias("pattern"), F.slice("items", F.lit(1), F.col("_at")).alias("items"), "n")
        )
        found = frequent(longer.select("pattern", F.explode("items").alias("item"), "n"), "itemsets")
        levels.append(found)
        going_on = found.groupBy("pattern").agg(F.collect_list("item").alias("_frequent"))
        conditional = merged(
            longer.join(broadcast_if_small(going_on), "pattern")
            .select("pattern", F.array_intersect("items", "_frequent").alias("items"), "n")
        )
    itemsets = [
        level.select(F.array_prepend("pattern", F.col("item")).alias("items"), "freq", F.lit(size).alias("size"))
        for size, level in enumerate(levels, 1)
    ]
    return _union_levels(itemsets), n


def fpgrowth_itemsets(baskets: DataFrame, min_support: float, num_partitions: int | None = None) -> DataFrame:
    """Frequent itemsets of every size by FP-Growth: ``(items, freq, size)``, items sorted."""
    return fpgrowth_mined(baskets, min_support, num_partitions)[0]


def fpgrowth_rules(
    baskets: DataFrame,
    min_support: float,
    min_confidence: float = 0.0,
    num_partitions: int | None = None,
    mined: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """One-consequent rules of every size from FP-Growth itemsets, confidence inclusive.

    ``mined`` is the result of ``fpgrowth_mined`` for these baskets, if there is one already.
    """
    itemsets, n = mined or fpgrowth_mined(baskets, min_support, num_partitions)
    rules = score_rules(itemsets.where(F.col("size") > 1), itemsets, itemsets.where(F.col("size") == 1), n)
    return filter_rules_by_confidence(rules, min_confidence)


# ---------------------------------------------------------------------------
# Text rendering
# ---------------------------------------------------------------------------


def _fixed6(c) -> F.Column:
    return F.format_string("%.6f", c)


def format_rules(rules: DataFrame, confidence_only: bool = False) -> DataFrame:
    """One text line per rule.

    Full form: ``[A] => [C] :<TAB> support :S<TAB> confidence :C<TAB> lift :L`` with
    six decimals, half away from zero, and L the confidence-over-support ratio.
    Short form: ``[A] => [C] <confidence>``.
    """
    a = F.array_join("antecedent", ",")
    c = F.array_join("consequent", ",")
    head = F.concat(F.lit("["), a, F.lit("] => ["), c, F.lit("]"))
    if confidence_only:
        line = F.concat(head, F.lit(" "), F.col("confidence").cast("string"))
    else:
        line = F.concat(
            head,
            F.lit(" :\t support :"),
            _fixed6("support"),
            F.lit("\t confidence :"),
            _fixed6("confidence"),
            F.lit("\t lift :"),
            _fixed6("confidence_over_support"),
        )
    return rules.select("antecedent", "consequent", line.alias("line"))


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """``[a,b], freq`` per itemset."""
    line = F.concat(F.lit("["), F.array_join("items", ","), F.lit("], "), F.col("freq").cast("string"))
    return itemsets.select("items", line.alias("line"))
