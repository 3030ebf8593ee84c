"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.llm.vectors import matrix, usable
from tessera.session import spread_count


def beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: int, beam: int
) -> np.ndarray:
    """For every query, the ``beam`` nearest points (squared distance) that a greedy walk meets.

    All queries walk together: each step opens the nearest unopened point of each beam and
    merges its neighbours in, until every beam is opened. ``links`` holds -1 for no link.
    The result is sorted by distance and holds -1 where fewer points were met.
    """
    n, norms = len(queries), (points**2).sum(axis=1)
    best = np.full((n, beam), -1, dtype=np.int64)
    far = np.full((n, beam), np.inf, dtype=np.float32)
    best[:, 0], far[:, 0] = entry, norms[entry] - 2 * queries @ points[entry]
    opened = np.ones((n, beam), dtype=bool)
    opened[:, 0] = False
    seen = np.zeros((n, len(points)), dtype=bool)
    seen[:, entry] = True
    walking = np.arange(n)
    while len(walking):
        slot = np.argmin(opened[walking], axis=1)
        opened[walking, slot] = True
        near = links[best[walking, slot]]
        new = (near >= 0) & ~seen[walking[:, None], near]
        seen[np.repeat(walking, near.shape[1])[new.ravel()], near[new]] = True
        away = norms[near] - 2 * np.einsum("qrd,qd->qr", points[near], queries[walking])
        away[~new] = np.inf
        everyone = np.concatenate([far[walking], away], axis=1)
        order = np.argsort(everyone, axis=1, kind="stable")[:, :beam]
        far[walking] = np.take_along_axis(everyone, order, axis=1)
        near = np.concatenate([best[walking], near], axis=1)
        done = np.concatenate([opened[walking], np.zeros_like(new)], axis=1)
        best[walking] = np.take_along_axis(near, order, axis=1)
        opened[walking] = np.take_along_axis(done, order, axis=1) | np.isinf(far[walking])
        walking = walking[~opened[walking].all(axis=1)]
    best[np.isinf(far)] = -1
    return best


def robust_prune(
    points: np.ndarray, at: np.ndarray, candidates: np.ndarray, degree: int, relax: float
) -> np.ndarray:
    """Diverse neighbours of the points ``at``, at most ``degree`` each.

    The nearest candidate is kept and drops those that are nearer to it, by the factor
    ``relax``, than to the point itself; and so on with the rest.
    """
    rows = np.arange(len(at))
    candidates = np.sort(candidates, axis=1)
    twice = np.c_[np.zeros(len(at), bool), candidates[:, 1:] == candidates[:, :-1]]
    own = ((points[candidates] - points[at][:, None]) ** 2).sum(axis=2)
    own[(candidates < 0) | (candidates == at[:, None]) | twice] = np.inf
    kept = np.full((len(at), degree), -1, dtype=np.int64)
    for k in range(degree):
        pick = np.argmin(own, axis=1)
        left = np.isfinite(own[rows, pick])
        if not left.any():
            break
        chosen = candidates[rows, pick]
        kept[left, k] = chosen[left]
        between = ((points[candidates] - points[chosen][:, None]) ** 2).sum(axis=2)
        own[left[:, None] & (relax**2 * between <= own)] = np.inf
        own[rows, pick] = np.inf
    return kept


def build_graph(
    points: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2, batch: int = 256
) -> tuple[np.ndarray, int]:
    """Links of every point, and the entry point, for searches by squared distance.

    Starts from random links. Twice, greedy searches for batches of points propose
    neighbours, pruning keeps diverse ones, and each is offered the link back.
    """
    n = len(points)
    random = np.random.default_rng(n)
    links = random.integers(0, n, (n, degree))
    entry = int(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    for alpha in (1.0, relax):
        order = random.permutation(n)
        for start in range(0, n, batch):
            at = order[start : start + batch]
            met = beam_search(points, links, points[at], entry, beam)
            links[at] = robust_prune(points, at, np.c_[met, links[at]], degree, alpha)
            source, target = np.repeat(at, degree), links[at].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            owner, first, count = np.unique(target, return_index=True, return_counts=True)
            offered = np.full((len(owner), int(count.max(initial=1))), -1, dtype=np.int64)
            column = np.arange(len(target)) - np.repeat(first, count)
            offered[np.repeat(np.arange(len(owner)), count), column] = source
            for k in range(0, len(owner), batch):
                some = owner[k : k + batch]
                links[some] = robust_prune(
                    points, some, np.c_[offered[k : k + batch], links[some]], degree, alpha
                )
    return links, entry


def nearest_by_product(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    shard_rows: int = 8192,
    beam: int = 96,
    query_rows: int = 1024,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for every query row the ``k`` vectors of largest inner product.

    The query's own id is left out; ties go to the smaller id; ``score`` is the inner
    product in double precision. Vectors that are null, zero or hold a null or non-finite
    component take no part; nor do vectors whose length differs from the query's. Repeated
    rows are candidates of their own. Other columns are not read.

    Vectors are dealt at random into shards of about ``shard_rows``, each with its own
    graph. One more component gives all vectors of a shard the same norm, so that the
    nearest are those of largest product. Each block of ``query_rows`` queries walks each
    shard's graph with a beam, and the best of all shards are ranked. Equal vectors are one
    point, as links between them would lead nowhere else; the point stands for as many of
    their rows as one query can return.
    """

    def tidy(df: DataFrame) -> DataFrame:
        rows = df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")
        )
        return rows.where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("dims", F.size("v"))

    def distinct(df: DataFrame) -> DataFrame:
        """Each vector once; ``id`` holds its ids in order, each as often as it has rows."""
        rows = df.withColumn("key", F.xxhash64("v"))
        # One more id than asked for, as a query leaves out its own.
        place = F.row_number().over(Window.partitionBy("key").orderBy("id"))
        ids = (
            rows.groupBy("key", "id")
            .agg(F.least(F.count(F.lit(1)), F.lit(k)).cast("int").alias("times"))
            .withColumn("place", place)
            .where(F.col("place") <= k + 1)
            .groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("id", "times"))).alias("ids"))
            .select("key", F.flatten(F.transform("ids", lambda x: F.array_repeat(x["id"], x["times"]))).alias("id"))
        )
        once = rows.groupBy("key").agg(F.any_value("v").alias("v"), F.any_value("dims").alias("dims"))
        return once.join(ids, "key").select("id", "v", "dims")

    def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
        """Blocks of about ``rows`` vectors of one length, a row each."""
        sizes = {r["dims"]: -(-r["count"] // rows) for r in df.groupBy("dims").count().collect()}
        if not sizes:
            return df.select("dims", F.lit(0).alias(name), F.lit(0).alias("blocks"),
                             F.array("id").alias("ids"), F.array("v").alias("vs"))
        blocks = F.element_at(F.create_map(*(F.lit(x) for s in sizes.items() for x in s)), F.col("dims"))
        return (
            df.withColumn(name, F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .groupBy("dims", name)
            .agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
            .select("dims", name, blocks.cast("int").alias("blocks"), F.col("rows.id").alias("ids"),
                    F.col("rows.v").alias("vs"))
        )

    def graphs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                points = np.stack(row.vs).astype(np.float64)
                size = np.abs(points).max()
                norms = ((points / size) ** 2).sum(axis=1)
                lifted = np.c_[points / size, np.sqrt(np.maximum(norms.max() - norms, 0))]
                links, entry = build_graph(lifted.astype(np.float32))
                ends = np.cumsum([len(own) for own in row.ids])
                yield pd.DataFrame(
                    {"dims": [row.dims], "shard": [row.shard], "entry": [entry],
                     "ids": [np.concatenate(row.ids).astype("<i8").tobytes()],
                     "ends": [ends.astype("<i8").tobytes()], "vectors": [points.tobytes()],
                     "lifted": [lifted.astype("<f4").tobytes()], "links": [links.astype("<i4").tobytes()]}
                )

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids, ends = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.ends, "<i8")
                copies = np.diff(ends, prepend=0)
                points = np.frombuffer(row.vectors).reshape(len(ends), -1)
                lifted = np.frombuffer(row.lifted, "<f4").reshape(len(ends), -1)
                links = np.frombuffer(row.links, "<i4").reshape(len(ends), -1).astype(np.int64)
                asked = np.stack(row.vs).astype(np.float64)
                turned = np.c_[asked / np.abs(asked).max(axis=1, keepdims=True), np.zeros(len(asked))]
                met = beam_search(lifted, links, turned.astype(np.float32), row.entry, beam)
                score = np.einsum("qbd,qd->qb", points[met], asked)[met >= 0]
                query, point = np.nonzero(met >= 0)[0], met[met >= 0]
                # Every row of every point met, as a candidate of its own.
                each = np.repeat(np.arange(len(point)), copies[point])
                last = np.cumsum(copies[point])[each]
                found = ids[ends[point[each]] - last + np.arange(len(each))]
                query, score = query[each], score[each]
                names = np.asarray(row.asked)[query]
                order = np.lexsort((found, -score, query))
                order = order[found[order] != names[order]]
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                kept = order[place < k]
                yield pd.DataFrame({"query_id": names[kept], "id": found[kept], "score": score[kept]})

    tasks = spread_count(vectors.sparkSession)
    once = stored(distinct(tidy(vectors)), "distinct-vectors")
    built = stored(
        packed(once, shard_rows, "shard").repartition(tasks, "dims", "shard").mapInPandas(
            graphs,
            "dims int, shard int, entry int, ids binary, ends binary, vectors binary, lifted binary, links binary",
        ),
        "neighbour-graphs",
    )
    shards = built.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    asked = (
        packed(tidy(queries), query_rows, "part")
        .join(shards, "dims")
        .select("dims", "part", F.col("ids").alias("asked"), "vs", F.explode("shards").alias("shard"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.join(built, ["dims", "shard"])
        .repartition(tasks, "shard", "part")
        .select("asked", "vs", "entry", "ids", "ends", "vectors", "lifted", "links")
        .mapInPandas(search, "query_id long, id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
