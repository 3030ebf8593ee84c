"""Streaming jobs over the line corpus and the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import english_tokens, trim_blank
from tessera.plans.outputs import output_dir
from tessera.streaming.running import latest_rows, run_updates, stream_table

TOKEN_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("lines", T.LongType()),
    ]
)

USER_BASKET_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("n_items", T.IntegerType()),
    ]
)


def running_token_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Streaming ``(token, occurrences, lines)`` over English tokens.

    Tokens are sorted within each line so the first of equal tokens marks the
    line once; a single stateful aggregation then keeps both counts.
    """
    sorted_tokens = lines.select(F.array_sort(english_tokens(text_col)).alias("_s"))
    marked = F.transform(
        "_s",
        lambda t, i: F.struct(
            t.alias("token"),
            F.when((i == 0) | (F.element_at(F.col("_s"), F.greatest(i, F.lit(1))) != t), 1).otherwise(0).alias("first"),
        ),
    )
    return (
        sorted_tokens.select(F.explode(marked).alias("_t"))
        .groupBy(F.col("_t.token").alias("token"))
        .agg(F.count("*").alias("occurrences"), F.sum("_t.first").cast("long").alias("lines"))
    )


def running_user_baskets(ratings: DataFrame) -> DataFrame:
    """Streaming per-user set of distinct trimmed items: ``(user_id, items, n_items)``."""
    pairs = ratings.select(trim_blank("user_id").alias("user_id"), trim_blank("item_id").alias("item_id")).where(
        (F.col("user_id") != "") & (F.col("item_id") != "")
    )
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")).select(
        "user_id", "items", F.size("items").cast("int").alias("n_items")
    )


def streaming_token_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running token counts over ``corpus_lines`` read as a stream.

    Progress is checkpointed; the job runs the stream over all available
    input, stops, and restarts from the checkpoint (which finds nothing new),
    then returns the count table ``(token, occurrences, lines)``.
    """
    out = output_dir(spark, out_dir, "stream-tokens")
    source = f"{tables_dir.rstrip('/')}/corpus_lines.parquet"
    schema = spark.read.parquet(source).schema
    for _ in range(2):
        lines = stream_table(spark, source, schema, max_files_per_trigger)
        run_updates(running_token_counts(lines), f"{out}/sink", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/sink", ["token"], TOKEN_COUNT_SCHEMA)


def streaming_user_baskets(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-user item sets over the rating log read as a stream, restartable from its checkpoint."""
    out = output_dir(spark, out_dir, "stream-baskets")
    source = f"{tables_dir.rstrip('/')}/ratings.parquet"
    schema = spark.read.parquet(source).schema
    for _ in range(2):
        ratings = stream_table(spark, source, schema, max_files_per_trigger)
        run_updates(running_user_baskets(ratings), f"{out}/sink", f"{out}/checkpoint")
    return latest_rows(spark, f"{out}/sink", ["user_id"], USER_BASKET_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests: the streams' final tables.
# ---------------------------------------------------------------------------

STREAMING_TOKEN_COUNTS_SQL = """
WITH t AS (
    SELECT line_id,
           unnest(list_transform(regexp_extract_all(coalesce(value, ''), '[A-Za-z0-9]+'), lambda x: lower(x))) AS token
    FROM corpus_lines
)
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM t GROUP BY token"""

STREAMING_USER_BASKETS_SQL = """
WITH t AS (
    SELECT regexp_replace(user_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS user_id,
           regexp_replace(item_id, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS item_id
    FROM ratings
)
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id)::INTEGER AS n_items
FROM t WHERE user_id <> '' AND item_id <> '' GROUP BY user_id"""
