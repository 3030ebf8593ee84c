"""Text file sources: lines with their numbers, and whole files with their paths.

Both readers take a folder (read recursively) and return paths relative to it.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small


def _normal_uri(uri: str) -> str:
    """``scheme:///path`` and ``scheme:/path`` name the same file; use the short form."""
    return re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*):///", r"\1:/", uri)


def _relative(path_col: F.Column, root_uri: str) -> F.Column:
    """Path relative to ``root_uri`` with '/' separators."""
    prefix = _normal_uri(root_uri).rstrip("/") + "/"
    # Spark gives paths in URI form; a plus sign is an ordinary character there.
    decoded = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    normal = F.regexp_replace(decoded, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")
    return F.when(normal.startswith(prefix), F.substring(normal, len(prefix) + 1, 1 << 30)).otherwise(normal)


def _qualified(spark: SparkSession, root: str) -> str:
    """Fully qualified URI of ``root`` as Spark writes file paths in ``_metadata``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString()


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: ``(path, text)`` with the exact content.

    ``path`` is relative to ``root``. Zero-byte files, which Spark's readers skip, are the
    listed files that no reader returns; they are added with empty text, so the document
    count of a corpus includes them.
    """
    path = _relative(F.col("_uri"), _qualified(spark, root)).alias("path")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    listed = spark.createDataFrame(pd.DataFrame({"_uri": files.inputFiles()}, dtype=str), "_uri string").select(path)
    read = files.select(F.col("_metadata.file_path").alias("_uri"), F.col("content").cast("string").alias("text"))
    read = read.select(path, "text")
    # Without its content column, the reader does not open the files.
    empty = listed.join(read.select("path"), "path", "left_anti").withColumn("text", F.lit(""))
    return read.unionByName(empty)


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every file under ``root``: ``(file, line_no, value)``.

    Lines end at LF or CR LF (the CR is dropped); every other character is
    kept and empty lines give empty strings. A large file is read in several
    tasks. Its lines are counted per block first, so that each block knows the
    number of its first line.
    """
    lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("_uri"), F.col("_metadata.file_block_start").alias("_block"),
        # Rising within a block, as its lines are read in order.
        F.monotonically_increasing_id().alias("_at"), "value",
    )
    blocks = lines.groupBy("_uri", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("_uri").orderBy("_block")) - F.col("_lines")
    shift = blocks.select("_uri", "_block", (earlier - F.col("_first") + 1).alias("_shift"))
    return lines.join(broadcast_if_small(shift), ["_uri", "_block"]).select(
        _relative(F.col("_uri"), _qualified(spark, root)).alias("file"),
        (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"),
        F.regexp_replace("value", "\r\\z", "").alias("value"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain line reader: ``(value)``, one row per line, split across tasks."""
    return spark.read.text(path)


def doc_ids_from_paths(files: DataFrame, path_col: str = "path") -> tuple[DataFrame, DataFrame]:
    """Integer document id from the last path segment; non-numeric names are quarantined.

    Returns ``(accepted, quarantine)``; ``accepted`` adds ``doc_id bigint``
    (leading zeros allowed), ``quarantine`` adds ``reason``.
    """
    name = F.substring_index(F.col(path_col), "/", -1)
    numeric = name.rlike("^[0-9]+\\z")
    doc_id = F.when(numeric, name.try_cast("bigint"))
    tagged = files.withColumn("doc_id", doc_id)
    accepted = tagged.where(F.col("doc_id").isNotNull())
    quarantine = tagged.where(F.col("doc_id").isNull()).drop("doc_id").withColumn(
        "reason", F.lit("file name is not a decimal number")
    )
    return accepted, quarantine
