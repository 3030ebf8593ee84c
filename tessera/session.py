"""Session helpers: building a session, shared work folders, size-checked broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a lookup table is shipped to every task instead of
# being shuffled. The count is taken before broadcasting, so the bound holds.
DEFAULT_BROADCAST_ROWS = 2_000_000


def build_session(
    master: str = "local[*]",
    app_name: str = "tessera",
    shuffle_partitions: int = 8,
    driver_memory: str = "8g",
    extra: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write intermediate tables and side outputs below it, so every executor
    sees them and a lost executor does not lose them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) before running jobs that write."
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used between iterative levels so a lost executor recomputes from the saved
    table rather than from the start of the job.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Like ``cut_lineage``, but the plan runs once only and later steps read just the columns
    they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its counted row number is within ``max_rows``.

    Above the bound the frame is returned as is, and the join that uses it
    shuffles both sides (adaptive execution splits skewed keys).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``, spread over the cluster.

    A table stored as a single row group scans as one partition; the per-row
    text and array work that follows would then run in one task, so such a
    scan is spread round-robin (see ``ensure_parallel``).
    """
    return ensure_parallel(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def ensure_parallel(df: DataFrame) -> DataFrame:
    """Round-robin repartition ``df`` when it has fewer partitions than the cluster's cores.

    Large inputs already scan as many partitions and pass through unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def spread_count(spark: SparkSession) -> int:
    """Partitions for data that grows after a shuffle (explodes, per-row array work).

    The larger of the shuffle-partition setting and the cluster's default
    parallelism; given explicitly, adaptive execution does not merge these
    partitions by their (small) shuffled size.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` into ``spread_count`` partitions."""
    return df.repartition(spread_count(df.sparkSession), *cols)
