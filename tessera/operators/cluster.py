"""Clusters of vectors around their means (k-means)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _nearest(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``cluster``, the number of the nearest centre (ties: the first), and the ``distance``."""

    def assign(column: pd.Series) -> pd.DataFrame:
        rows = np.stack(column.to_numpy())
        distances = np.stack([np.linalg.norm(rows - c, axis=1) for c in centres], axis=1)
        return pd.DataFrame({"cluster": distances.argmin(axis=1).astype("int32"), "distance": distances.min(axis=1)})

    found = F.pandas_udf(assign, "cluster int, distance double")
    return vectors.withColumn("_found", found("vector")).select("*", "_found.*").drop("_found")


def cluster_vectors(vectors: DataFrame, k: int, seed: int = 1, settled: float = 0.001, max_rounds: int = 200) -> DataFrame:
    """Add ``cluster`` (0..k-1) and ``distance``, to the mean of the cluster, to rows with a ``vector``.

    Exactly ``k`` clusters have rows, or one per distinct vector if there are fewer. Equal
    vectors share a cluster. Centres start from parallel k-means and move to the means of
    their rows until at most a share of ``settled`` of the rows is nearer to another mean; an
    empty cluster starts anew at the row farthest from its centre. Only the ``k`` centres
    reach the driver. Vectors are arrays of one length without nulls.
    """
    vectors = materialize(vectors, "vectors-to-cluster")
    few = [r["vector"] for r in vectors.select("vector").distinct().limit(k).collect()]
    if len(few) < k:
        return _nearest(vectors, np.array(few)) if few else vectors.selectExpr("*", "0 as cluster", "0D as distance")
    start = KMeans(k=k, seed=seed, featuresCol="_v").fit(vectors.select(array_to_vector("vector").alias("_v")))
    centres = np.array(start.clusterCenters())
    centres = np.concatenate([centres, np.array(few)[: k - len(centres)]])
    rows = vectors.count()
    for _ in range(max_rounds):
        placed = materialize(_nearest(vectors, centres), "clustered-vectors")
        found = placed.groupBy("cluster").agg(
            vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("mean"),
            F.max(F.struct("distance", "vector")).alias("farthest"),
        ).collect()
        used = {r["cluster"]: np.array(r["mean"]) for r in found}
        if len(used) < k:
            lone = iter(sorted((r["farthest"] for r in found), reverse=True))
            centres = np.array([used[c] if c in used else next(lone)["vector"] for c in range(k)])
            continue
        centres = np.array([used[c] for c in range(k)])
        moved = _nearest(placed.select("vector", F.col("cluster").alias("was")), centres).where("cluster <> was")
        if moved.count() <= settled * rows:
            break
    means = F.array(*[F.array(*map(F.lit, map(float, c))) for c in centres])
    squares = F.zip_with("vector", F.element_at(means, F.col("cluster") + 1), lambda x, y: (x - y) * (x - y))
    return placed.withColumn("distance", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)))
