"""Basket-mining jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir, ...)``: ``tables_dir`` holds
``basket_lines.parquet`` (one raw basket line per row) and/or
``ratings.parquet`` (a raw rating log). Jobs that the flow asks to write
side outputs put them under ``out_dir`` (a fresh folder below the shared
checkpoint folder when not given) and return the main result.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import mining
from tessera.plans.outputs import output_dir, write_lines, write_parquet
from tessera.session import read_table
from tessera.sources.baskets import build_baskets, parse_basket_lines, user_item_sets


def line_baskets(spark: SparkSession, tables_dir: str, keep_empty: bool = False) -> DataFrame:
    """``(basket_id, items)`` parsed from ``basket_lines``; the id is ``line_id``."""
    return parse_basket_lines(read_table(spark, tables_dir, "basket_lines"), keep_empty=keep_empty)


def _as_lines(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("basket_id", "line_id")


def scan_baskets(spark: SparkSession, tables_dir: str, keep_empty: bool = False) -> DataFrame:
    """Raw basket lines to ``(line_id, items)`` in written order, repeats kept."""
    return _as_lines(line_baskets(spark, tables_dir, keep_empty))


def filter_baskets_by_size(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Baskets listing at least ``k`` items (repeats counted): ``(line_id, items)``."""
    return _as_lines(mining.filter_baskets_by_size(line_baskets(spark, tables_dir), k))


def frequent_items(spark: SparkSession, tables_dir: str, min_support: float = 0.003) -> DataFrame:
    """Items reaching the minimum occurrence count: ``(item, freq)``, most frequent first."""
    return mining.frequent_items(line_baskets(spark, tables_dir), min_support)


def rank_items(spark: SparkSession, tables_dir: str, min_support: float = 0.003) -> DataFrame:
    """Frequent items with a zero-based frequency rank: ``(item, freq, rank)``."""
    return mining.rank_items(mining.frequent_items(line_baskets(spark, tables_dir), min_support))


def encode_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.003) -> DataFrame:
    """Baskets as sorted frequency ranks: ``(line_id, ranks)``."""
    baskets = line_baskets(spark, tables_dir)
    ranks = mining.rank_items(mining.frequent_items(baskets, min_support))
    return _as_lines(mining.encode_baskets(baskets, ranks))


def basket_combinations(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Every k-subset of each basket's distinct items: ``(line_id, items)``."""
    return _as_lines(mining.basket_combinations(line_baskets(spark, tables_dir), k))


def prune_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.003, k: int = 2) -> DataFrame:
    """Each basket's distinct items that occur in a frequent (k-1)-itemset: ``(line_id, items)``."""
    if k < 2:
        raise ValueError(f"k must be >= 2, got {k}")
    baskets = line_baskets(spark, tables_dir)
    previous = mining.apriori_itemsets(baskets, min_support, k - 1).where(F.col("size") == k - 1)
    return _as_lines(mining.prune_baskets(baskets, previous))


def apriori_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = 0.003, k: int = 3, strict: bool = False
) -> DataFrame:
    """Frequent itemsets of 1..k items by level-wise counting: ``(items, freq, size)``."""
    return mining.apriori_itemsets(line_baskets(spark, tables_dir), min_support, k, strict=strict)


def score_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.003, k: int = 2) -> DataFrame:
    """Rules of the counted k-itemsets, scored from the level below and single items."""
    itemsets, n = mining.apriori_levels(line_baskets(spark, tables_dir), min_support, k)
    return mining.score_rules(
        itemsets.where(F.col("size") == k),
        itemsets.where(F.col("size") == k - 1),
        itemsets.where(F.col("size") == 1),
        n,
    )


def apriori_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.003, k: int = 2, strict: bool = False
) -> DataFrame:
    """One-consequent rules of exactly k items by level-wise counting."""
    return mining.apriori_rules(line_baskets(spark, tables_dir), min_support, k, strict=strict)


def filter_rules_by_confidence(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.003,
    num_items: int = 2,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Level-wise rules kept when their confidence reaches the threshold (inclusive)."""
    rules = mining.apriori_rules(line_baskets(spark, tables_dir), min_support, num_items)
    return mining.filter_rules_by_confidence(rules, min_confidence)


def fpgrowth_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.003) -> DataFrame:
    """Frequent itemsets of every size by FP-Growth: ``(items, freq, size)``."""
    return mining.fpgrowth_itemsets(line_baskets(spark, tables_dir), min_support)


def fpgrowth_rules(
    spark: SparkSession, tables_dir: str, min_support: float = 0.003, min_confidence: float = 0.0
) -> DataFrame:
    """One-consequent rules of every size from FP-Growth itemsets."""
    return mining.fpgrowth_rules(line_baskets(spark, tables_dir), min_support, min_confidence)


def filter_itemsets_by_size(spark: SparkSession, tables_dir: str, min_support: float = 0.003, k: int = 1) -> DataFrame:
    """FP-Growth itemsets of exactly k items: ``(items, freq)``."""
    itemsets = mining.fpgrowth_itemsets(line_baskets(spark, tables_dir), min_support)
    return mining.filter_itemsets_by_size(itemsets, k).select("items", "freq")


def format_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.003,
    num_items: int = 2,
    confidence_only: bool = False,
) -> DataFrame:
    """Level-wise rules rendered as text lines: ``(antecedent, consequent, line)``."""
    rules = mining.apriori_rules(line_baskets(spark, tables_dir), min_support, num_items)
    return mining.format_rules(rules, confidence_only)


def format_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.003) -> DataFrame:
    """FP-Growth itemsets rendered as ``[a,b], freq``: ``(items, line)``."""
    itemsets = mining.fpgrowth_itemsets(line_baskets(spark, tables_dir), min_support)
    return mining.format_itemsets(itemsets)


# ---------------------------------------------------------------------------
# End-to-end flows
# ---------------------------------------------------------------------------


def _write_rule_outputs(rules: DataFrame, min_confidence: float, out: str) -> None:
    write_lines(mining.format_rules(rules), "line", f"{out}/rules_text")
    confident = mining.filter_rules_by_confidence(rules, min_confidence)
    write_lines(mining.format_rules(confident), "line", f"{out}/confident_rules_text")
    write_parquet(confident, f"{out}/confident_rules")


def basket_file_apriori_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.2,
    num_items: int = 2,
    min_confidence: float = 0.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Basket file to rules of exactly ``num_items`` items.

    Writes every rule as a text line and the rules with confidence at least
    ``min_confidence`` (text and Parquet); returns all rules.
    """
    if num_items < 2:
        raise ValueError(f"num_items must be >= 2, got {num_items}")
    mining.check_support(min_support)
    rules = mining.apriori_rules(line_baskets(spark, tables_dir), min_support, num_items)
    out = output_dir(spark, out_dir, "basket-apriori")
    write_parquet(rules, f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules")
    _write_rule_outputs(rules, min_confidence, out)
    return rules


def basket_file_fpgrowth(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.2,
    min_confidence: float = 0.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Basket file to FP-Growth itemsets and rules.

    Writes all frequent itemsets with counts, the single-item ones on their
    own, and the rules; returns the rules with confidence >= ``min_confidence``.
    """
    baskets = line_baskets(spark, tables_dir)
    mined = mining.fpgrowth_mined(baskets, min_support)
    out = output_dir(spark, out_dir, "basket-fpgrowth")
    write_parquet(mined[0].select("items", "freq"), f"{out}/itemsets")
    itemsets = spark.read.parquet(f"{out}/itemsets")
    write_lines(mining.format_itemsets(itemsets), "line", f"{out}/itemsets_text")
    write_parquet(itemsets.where(F.size("items") == 1), f"{out}/single_itemsets")
    rules = mining.fpgrowth_rules(baskets, min_support, min_confidence, mined=mined)
    write_parquet(rules, f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")


def build_rating_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of every rated item per user, sorted, repeats kept: ``(user_id, items, n_rows)``."""
    return build_baskets(read_table(spark, tables_dir, "ratings"))


def rating_item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One basket of distinct trimmed items per user: ``(basket_id, items)``."""
    return user_item_sets(read_table(spark, tables_dir, "ratings"))


def rating_baskets_apriori_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.2,
    num_items: int = 2,
    min_confidence: float = 0.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Rating log to per-user baskets to rules of exactly ``num_items`` items.

    Writes all rules and the confident ones; returns all rules.
    """
    if num_items < 2:
        raise ValueError(f"num_items must be >= 2, got {num_items}")
    mining.check_support(min_support)
    baskets = rating_item_sets(spark, tables_dir)
    rules = mining.apriori_rules(baskets, min_support, num_items)
    out = output_dir(spark, out_dir, "rating-apriori")
    write_parquet(rules, f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules")
    _write_rule_outputs(rules, min_confidence, out)
    return rules


def rating_baskets_fpgrowth(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.2,
    out_dir: str | None = None,
) -> DataFrame:
    """Rating log to per-user baskets to FP-Growth itemsets; rules at confidence 0 are written."""
    baskets = rating_item_sets(spark, tables_dir)
    mined = mining.fpgrowth_mined(baskets, min_support)
    out = output_dir(spark, out_dir, "rating-fpgrowth")
    write_parquet(mined[0], f"{out}/itemsets")
    write_parquet(mining.fpgrowth_rules(baskets, min_support, 0.0, mined=mined), f"{out}/rules")
    return spark.read.parquet(f"{out}/itemsets")


def rating_baskets_apriori_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = 0.2, k: int | None = None
) -> DataFrame:
    """Frequent itemsets of the users' rating baskets, level by level up to ``k`` items."""
    baskets = rating_item_sets(spark, tables_dir)
    return mining.apriori_itemsets(baskets, min_support, k or sys.maxsize)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters, used by the tests.
# ---------------------------------------------------------------------------

# Basket lines parsed into items, the basket count and the distinct
# (basket, item) pairs, shared by the statements below.
BASKET_LINES_CTE = r"""
baskets AS (
    SELECT line_id,
           list_filter(string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' '),
                       lambda x: x <> '') AS items
    FROM basket_lines
),
n AS (SELECT count(*)::DOUBLE AS n FROM basket_lines),
pairs AS (SELECT DISTINCT line_id AS basket, unnest(items) AS item FROM baskets)
"""


def _itemsets_to_size_2(min_support: str) -> str:
    return f"""
t AS (SELECT ceil(n * {min_support}::DOUBLE) AS t FROM n),
f1 AS (SELECT item, count(*) AS freq FROM pairs GROUP BY item HAVING count(*) >= (SELECT t FROM t)),
fp AS (SELECT basket, item FROM pairs WHERE item IN (SELECT item FROM f1)),
f2 AS (
    SELECT a.item AS i1, b.item AS i2, count(*) AS freq
    FROM fp a JOIN fp b ON a.basket = b.basket AND a.item < b.item
    GROUP BY a.item, b.item HAVING count(*) >= (SELECT t FROM t)
)"""


_PAIR_RULES_SELECT = """
rules AS (
    SELECT [f2.i1] AS antecedent, [f2.i2] AS consequent, f2.freq AS n_s, a.freq AS n_a, c.freq AS n_c
    FROM f2 JOIN f1 a ON a.item = f2.i1 JOIN f1 c ON c.item = f2.i2
    UNION ALL
    SELECT [f2.i2], [f2.i1], f2.freq, a.freq, c.freq
    FROM f2 JOIN f1 a ON a.item = f2.i2 JOIN f1 c ON c.item = f2.i1
)
SELECT antecedent, consequent,
       n_s / (SELECT n FROM n) AS support,
       n_s::DOUBLE / n_a AS confidence,
       (n_s::DOUBLE / n_a) / (n_c / (SELECT n FROM n)) AS lift,
       (n_s::DOUBLE / n_a) / (n_s / (SELECT n FROM n)) AS confidence_over_support
FROM rules"""

SCAN_BASKETS_SQL = f"WITH {BASKET_LINES_CTE} SELECT line_id, items FROM baskets"

FILTER_BASKETS_BY_SIZE_SQL = f"WITH {BASKET_LINES_CTE} SELECT line_id, items FROM baskets WHERE len(items) >= 2"

FREQUENT_ITEMS_SQL = f"""WITH {BASKET_LINES_CTE},
occ AS (SELECT unnest(items) AS item FROM baskets)
SELECT item, count(*) AS freq FROM occ GROUP BY item
HAVING count(*) >= (SELECT ceil(n * 0.003::DOUBLE) FROM n)"""

RANK_ITEMS_SQL = f"""WITH {BASKET_LINES_CTE},
occ AS (SELECT unnest(items) AS item FROM baskets),
f AS (SELECT item, count(*) AS freq FROM occ GROUP BY item
      HAVING count(*) >= (SELECT ceil(n * 0.003::DOUBLE) FROM n))
SELECT item, freq, (row_number() OVER (ORDER BY freq DESC, item) - 1)::INTEGER AS rank FROM f"""

ENCODE_BASKETS_SQL = f"""WITH {BASKET_LINES_CTE},
occ AS (SELECT unnest(items) AS item FROM baskets),
f AS (SELECT item, count(*) AS freq FROM occ GROUP BY item
      HAVING count(*) >= (SELECT ceil(n * 0.003::DOUBLE) FROM n)),
r AS (SELECT item, (row_number() OVER (ORDER BY freq DESC, item) - 1)::INTEGER AS rank FROM f),
e AS (SELECT line_id, unnest(items) AS item FROM baskets),
er AS (SELECT e.line_id, list(r.rank ORDER BY r.rank) FILTER (WHERE r.rank IS NOT NULL) AS ranks
       FROM e LEFT JOIN r USING (item) GROUP BY e.line_id)
SELECT b.line_id, coalesce(er.ranks, []::INTEGER[]) AS ranks FROM baskets b LEFT JOIN er USING (line_id)"""

BASKET_COMBINATIONS_SQL = f"""WITH {BASKET_LINES_CTE}
SELECT a.basket AS line_id, [a.item, b.item] AS items
FROM pairs a JOIN pairs b ON a.basket = b.basket AND a.item < b.item"""

PRUNE_BASKETS_SQL = f"""WITH {BASKET_LINES_CTE},
t AS (SELECT ceil(n * 0.003::DOUBLE) AS t FROM n),
f1 AS (SELECT item FROM pairs GROUP BY item HAVING count(*) >= (SELECT t FROM t)),
kept AS (SELECT basket, list(item ORDER BY item) AS items FROM pairs WHERE item IN (SELECT item FROM f1) GROUP BY basket)
SELECT b.line_id, coalesce(kept.items, []::VARCHAR[]) AS items FROM baskets b LEFT JOIN kept ON kept.basket = b.line_id"""

APRIORI_ITEMSETS_SQL = f"""WITH {BASKET_LINES_CTE}, {_itemsets_to_size_2('0.003')},
fp2 AS (SELECT basket, item FROM fp WHERE item IN (SELECT i1 FROM f2 UNION SELECT i2 FROM f2)),
f3 AS (
    SELECT a.item AS i1, b.item AS i2, c.item AS i3, count(*) AS freq
    FROM fp2 a JOIN fp2 b ON a.basket = b.basket AND a.item < b.item
               JOIN fp2 c ON c.basket = a.basket AND b.item < c.item
    GROUP BY a.item, b.item, c.item HAVING count(*) >= (SELECT t FROM t)
)
SELECT [item] AS items, freq, 1 AS size FROM f1
UNION ALL SELECT [i1, i2], freq, 2 FROM f2
UNION ALL SELECT [i1, i2, i3], freq, 3 FROM f3"""

APRIORI_RULES_SQL = f"WITH {BASKET_LINES_CTE}, {_itemsets_to_size_2('0.003')}, {_PAIR_RULES_SELECT}"

SCORE_RULES_SQL = APRIORI_RULES_SQL

FILTER_RULES_BY_CONFIDENCE_SQL = f"SELECT * FROM ({APRIORI_RULES_SQL}) WHERE confidence >= 0.5"

BASKET_FILE_APRIORI_RULES_SQL = f"WITH {BASKET_LINES_CTE}, {_itemsets_to_size_2('0.2')}, {_PAIR_RULES_SELECT}"

FILTER_ITEMSETS_BY_SIZE_SQL = f"""WITH {BASKET_LINES_CTE}
SELECT [item] AS items, count(*) AS freq FROM pairs GROUP BY item
HAVING count(*) >= (SELECT ceil(n * 0.003::DOUBLE) FROM n)"""

# Rating rows trimmed of spaces, tabs, CR and LF; empty users or items dropped.
RATING_PAIRS_CTE = r"""
trimmed AS (
    SELECT regexp_replace(user_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS user_id,
           regexp_replace(item_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS item_id
    FROM ratings
),
kept AS (SELECT user_id, item_id FROM trimmed WHERE user_id <> '' AND item_id <> ''),
pairs AS (SELECT DISTINCT user_id AS basket, item_id AS item FROM kept),
n AS (SELECT count(DISTINCT basket)::DOUBLE AS n FROM pairs)
"""

BUILD_BASKETS_SQL = f"""WITH {RATING_PAIRS_CTE}
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS n_rows FROM kept GROUP BY user_id"""

RATING_BASKETS_APRIORI_RULES_SQL = f"WITH {RATING_PAIRS_CTE}, {_itemsets_to_size_2('0.2')}, {_PAIR_RULES_SELECT}"

RATING_PAIR_RULES_SQL = f"WITH {RATING_PAIRS_CTE}, {_itemsets_to_size_2('0.05')}, {_PAIR_RULES_SELECT}"

FORMAT_RULES_SQL = f"""
WITH r AS ({APRIORI_RULES_SQL})
SELECT antecedent, consequent,
       '[' || array_to_string(antecedent, ',') || '] => [' || array_to_string(consequent, ',') || '] :'
       || chr(9) || ' support :' || printf('%.6f', round(support, 6))
       || chr(9) || ' confidence :' || printf('%.6f', round(confidence, 6))
       || chr(9) || ' lift :' || printf('%.6f', round(confidence_over_support, 6)) AS line
FROM r"""


def _all_itemsets_ctes(min_support: str) -> str:
    """Frequent itemsets of every size from ``pairs(basket, item)`` and ``n``: CTE ``lvl``.

    Each recursive step extends a frequent itemset by a larger item of a
    basket that holds all of it and keeps the extensions that reach the count.
    """
    return f"""
t AS (SELECT ceil(n * {min_support}::DOUBLE) AS t FROM n),
bl AS (SELECT basket, list_sort(list(item)) AS items FROM pairs GROUP BY basket),
lvl(items, last_item, freq) AS (
    SELECT [item], item, count(*) FROM pairs GROUP BY item HAVING count(*) >= (SELECT t FROM t)
    UNION ALL
    SELECT list_append(l.items, x.item), x.item, count(*)
    FROM lvl l JOIN bl ON list_has_all(bl.items, l.items), unnest(bl.items) AS x(item)
    WHERE x.item > l.last_item
    GROUP BY l.items, x.item HAVING count(*) >= (SELECT t FROM t)
)"""


_ALL_RULES_SELECT = """
rules AS (
    SELECT list_filter(s.items, lambda x: x <> c.item) AS antecedent, [c.item] AS consequent, s.freq AS n_s
    FROM lvl s, unnest(s.items) AS c(item) WHERE len(s.items) >= 2
)
SELECT r.antecedent, r.consequent,
       r.n_s / (SELECT n FROM n) AS support,
       r.n_s::DOUBLE / a.freq AS confidence,
       (r.n_s::DOUBLE / a.freq) / (cc.freq / (SELECT n FROM n)) AS lift,
       (r.n_s::DOUBLE / a.freq) / (r.n_s / (SELECT n FROM n)) AS confidence_over_support
FROM rules r JOIN lvl a ON a.items = r.antecedent JOIN lvl cc ON cc.items = r.consequent"""

FPGROWTH_ITEMSETS_SQL = (
    f"WITH RECURSIVE {BASKET_LINES_CTE}, {_all_itemsets_ctes('0.003')} "
    "SELECT items, freq, len(items)::INTEGER AS size FROM lvl"
)

FPGROWTH_RULES_SQL = f"WITH RECURSIVE {BASKET_LINES_CTE}, {_all_itemsets_ctes('0.003')}, {_ALL_RULES_SELECT}"

FORMAT_ITEMSETS_SQL = (
    f"WITH RECURSIVE {BASKET_LINES_CTE}, {_all_itemsets_ctes('0.003')} "
    "SELECT items, '[' || array_to_string(items, ',') || '], ' || freq::VARCHAR AS line FROM lvl"
)

BASKET_FILE_FPGROWTH_SQL = f"WITH RECURSIVE {BASKET_LINES_CTE}, {_all_itemsets_ctes('0.2')}, {_ALL_RULES_SELECT}"

RATING_BASKETS_FPGROWTH_SQL = (
    f"WITH RECURSIVE {RATING_PAIRS_CTE}, {_all_itemsets_ctes('0.2')} "
    "SELECT items, freq, len(items)::INTEGER AS size FROM lvl"
)
