"""Shared steps: stored intermediate tables, splitting of large groups, group streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import spread_count, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    A lost executor then costs a re-read of the table, not the steps before it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pair_tasks(rows: DataFrame, key: str, spread: str, limit: int) -> DataFrame:
    """Deal the rows of each ``key`` into tasks in which all pairs of the key meet.

    A key with up to ``limit`` rows is one task. A larger one is cut into parts by
    a hash of ``spread``, and every two parts share a task, so no task holds more
    than about twice ``limit`` rows and no pair is lost. Adds ``task`` (a hash),
    ``part`` and ``alone`` (the task compares one part with itself; otherwise only
    pairs of different parts are new there). Rows come sorted by ``task``.
    """
    large = (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > limit)
        .select(key, F.ceil(F.col("_rows") / limit).cast("int").alias("_parts"))
    )
    parts = F.coalesce("_parts", F.lit(1))
    return (
        rows.join(large, key, "left")
        .withColumn("part", F.pmod(F.xxhash64(spread), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("alone", F.col("part") == F.col("_other"))
        .withColumn(
            "task", F.xxhash64(key, F.least("part", "_other"), F.greatest("part", "_other"))
        )
        .drop(key, "_parts", "_other")
        .repartition(spread_count(rows.sparkSession), "task")
        .sortWithinPartitions("task")
    )


def whole_tasks(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup frames sorted by ``task`` so that no task is cut.

    Yields a frame and, per row, the index after the last row of the row's task.
    Tasks of one row are left out, as they hold no pair.
    """
    held: list[pd.DataFrame] = []

    def grouped(frame: pd.DataFrame):
        task = frame["task"].to_numpy()
        starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
        sizes = np.diff(np.r_[starts, len(task)])
        kept = np.repeat(sizes > 1, sizes)
        sizes = sizes[sizes > 1]
        if len(sizes):
            yield frame[kept].reset_index(drop=True), np.repeat(np.cumsum(sizes), sizes)

    for frame in frames:
        if not len(frame):
            continue
        task = frame["task"].to_numpy()
        cut = int(np.searchsorted(task, task[-1], side="left"))
        if cut:
            yield from grouped(pd.concat([*held, frame.iloc[:cut]], ignore_index=True))
            held = []
        elif held and held[-1]["task"].iloc[-1] != task[0]:
            yield from grouped(pd.concat(held, ignore_index=True))
            held = []
        held.append(frame.iloc[cut:])
    if held:
        yield from grouped(pd.concat(held, ignore_index=True))


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the classes of ``left[i]`` and ``right[i]``; a class is named by its smallest row."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
