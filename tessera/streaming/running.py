"""Restartable running aggregations with Structured Streaming.

A stateful ``groupBy`` keeps its state in the query's checkpoint folder, so a
stopped query restarts where it left off without losing or recounting input.
Updated rows of each micro-batch are written by ``foreachBatch`` to a folder
named after the batch id; a batch replayed after a failure overwrites its own
folder, so the sink is idempotent. The current table is, per key, the row
from the newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream with a fixed schema.

    A table stored as a folder is streamed as that folder; a table stored as
    one file is streamed from its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(hadoop_path.getParent().toString())


def run_updates(aggregated: DataFrame, sink_dir: str, checkpoint_dir: str, query_name: str | None = None) -> None:
    """Run an aggregating stream over all available input, then stop.

    Uses update output mode; each batch's changed rows land in
    ``<sink_dir>/batch=<id>``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def latest_rows(spark: SparkSession, sink_dir: str, key_cols: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per key, the row written by the newest batch."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        written = spark.read.schema(with_batch).parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*key_cols).orderBy(F.desc("batch"))
    return written.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
