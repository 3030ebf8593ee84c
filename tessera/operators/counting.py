"""Counting the values of an array column inside each row.

All of a document's tokens sit in one row, so per-(document, value) counts can
be taken where the row is: sort the array, find where runs of equal values
start, and emit one ``(value, n)`` per run. No shuffle is needed, and a long
document costs ``n log n`` in its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_in_row(
    df: DataFrame, id_cols: Sequence[str], array_col: str, value_name: str = "value", count_name: str = "n"
) -> DataFrame:
    """``(id_cols..., value, n)``: one row per distinct value of each row's array and its count.

    Rows with an empty or null array give no output rows.
    """
    ids = list(id_cols)
    ordered = df.select(*ids, F.array_sort(F.col(array_col)).alias("_s")).select(
        *ids, "_s", F.size("_s").alias("_m")
    )
    run_starts = F.filter(
        F.sequence(F.lit(1), F.col("_m")),
        lambda i: (i == 1) | (F.element_at("_s", i) != F.element_at("_s", F.greatest(i - 1, F.lit(1)))),
    )
    with_starts = ordered.where(F.col("_m") > 0).select(*ids, "_s", "_m", run_starts.alias("_st"))
    runs = F.transform(
        "_st",
        lambda start, j: F.struct(
            F.element_at("_s", start).alias("v"),
            (F.coalesce(F.try_element_at("_st", j + 2), F.col("_m") + 1) - start).alias("n"),
        ),
    )
    return with_starts.select(*ids, F.explode(runs).alias("_r")).select(
        *ids, F.col("_r.v").alias(value_name), F.col("_r.n").cast("long").alias(count_name)
    )
