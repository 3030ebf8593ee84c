"""Where jobs write their side outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_dir


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else a fresh folder under the shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def write_lines(df: DataFrame, column: str, path: str) -> str:
    """Write one text line per row from a string column."""
    df.select(column).write.mode("errorifexists").text(path)
    return path
