"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import join_labels, pair_tasks, stored, whole_tasks
from tessera.llm.vectors import matrix, unit_rows, usable

# (level, threshold, lower side, upper side), or None for a leaf.
Node = tuple[int, float, "Node", "Node"] | None


def directions(tree: int, levels: int, dims: int) -> np.ndarray:
    """The random unit directions along which a tree splits, one a level."""
    drawn = np.random.default_rng([tree, dims]).standard_normal((levels, dims))
    return drawn / np.linalg.norm(drawn, axis=1, keepdims=True)


def grow(points: np.ndarray, lines: np.ndarray, leaf_points: int, level: int = 0) -> Node:
    """Split at the median of each projection until ``leaf_points`` sample points are left."""
    if len(points) <= leaf_points or level == len(lines):
        return None
    along = points @ lines[level]
    cut = float(np.median(along))
    low, high = points[along <= cut], points[along > cut]
    if not len(low) or not len(high):
        return None
    return (
        level, cut, grow(low, lines, leaf_points, level + 1), grow(high, lines, leaf_points, level + 1)
    )


def leaves(points: np.ndarray, node: Node, lines: np.ndarray, overlap: float) -> Iterator[tuple[str, np.ndarray]]:
    """The path of every leaf and its points; points within ``overlap`` of a cut go both ways."""
    waiting = [("", node, np.arange(len(points)))]
    while waiting:
        path, node, rows = waiting.pop()
        if not len(rows):
            continue
        if node is None:
            yield path, rows
            continue
        level, cut, low, high = node
        along = points[rows] @ lines[level]
        waiting.append((path + "0", low, rows[along <= cut + overlap]))
        waiting.append((path + "1", high, rows[along >= cut - overlap]))


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    trees: int = 4,
    overlap: float = 0.02,
    leaf_rows: int = 512,
    sample_rows: int = 20_000,
    limit: int = 4096,
) -> DataFrame:
    """One row per vector: its id, ``n_links`` and ``component_id``.

    Vectors are linked when their labels are equal and their cosine, in double precision,
    is at least ``min_cosine``. ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest id that links reach, the own id included. A vector
    that is null, zero or holds a null or non-finite component, or has no label, has no
    links; so have vectors of different lengths with each other. Repeated rows count as
    vectors of their own. Other columns are not read. An empty table gives an empty one.

    Each tree splits the vectors of a label by random directions at medians taken from
    about ``sample_rows`` vectors; all vectors then go down the trees, to both sides when
    close to a cut. Vectors are compared within leaves, in blocks, and a pair that shares
    several leaves counts in the one with the smallest name. Equal vectors are compared
    once. A leaf beyond ``limit`` rows is dealt over several tasks.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    rows = stored(
        rows.withColumn(
            "key", F.when(usable(F.col("vector")) & F.col("label").isNotNull(), F.xxhash64("label", "vector"))
        ),
        "vectors",
    )
    distinct = stored(
        rows.where("key is not null").groupBy("key").agg(
            F.min("id").alias("member"), F.count(F.lit(1)).alias("copies"),
            F.any_value("vector").alias("vector"), F.any_value("label").cast("string").alias("label"),
        ),
        "distinct-vectors",
    )
    total = distinct.count()
    share = min(1.0, sample_rows / max(1, total))
    sample = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    sample = sample.select("label", "vector").toPandas()
    sample["dims"] = sample["vector"].map(len)
    forest: dict[tuple[str, int, int], Node] = {}
    for (label, dims), group in sample.groupby(["label", "dims"]):
        points = unit_rows(matrix(group["vector"]))
        for tree in range(trees):
            lines = directions(tree, 48, dims)
            forest[label, dims, tree] = grow(points, lines, max(16, int(leaf_rows * share)))

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: list[list[int]] = [[] for _ in range(len(frame))]
            groups = frame.groupby(["label", frame["vector"].map(len)]).indices
            for (label, dims), at in groups.items():
                points = unit_rows(matrix(frame["vector"].iloc[at]))
                for tree in range(trees):
                    lines = directions(tree, 48, dims)
                    for path, own in leaves(points, forest.get((label, dims, tree)), lines, overlap):
                        name = xxhash.xxh64_intdigest(f"{tree}/{dims}/{path}/{label}") >> 1
                        for k in at[own]:
                            found[k].append(name)
            yield frame[["key", "member", "copies", "vector"]].assign(leaves=found)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, ends in whole_tasks(frames):
            for start in np.unique(np.r_[0, ends])[:-1]:
                yield within(frame.iloc[start : ends[start]])

    def within(frame: pd.DataFrame) -> pd.DataFrame:
        points, copies = unit_rows(matrix(frame["vector"])), frame["copies"].to_numpy()
        part, alone, leaf = frame["part"].to_numpy(), frame["alone"].iloc[0], frame["leaf"].iloc[0]
        width = max(map(len, frame["leaves"]))
        # Leaves with a smaller name: a pair that shares one of them counts there.
        earlier = np.full((len(frame), width), -1, dtype=np.int64)
        for k, names in enumerate(frame["leaves"]):
            earlier[k, : len(names)] = np.where(names < leaf, names, -1)
        labels, links = np.arange(len(frame)), np.zeros(len(frame), dtype=np.int64)
        for start in range(0, len(frame), 256):
            i, j = np.nonzero(points[start : start + 256] @ points[start:].T >= min_cosine)
            i, j = i + start, j + start
            new = (i < j) & (alone | (part[i] != part[j]))
            i, j = i[new], j[new]
            shared = np.zeros(len(i), dtype=bool)
            for k in range(width):
                name = earlier[i, k]
                shared |= (name >= 0) & (earlier[j] == name[:, None]).any(axis=1)
            i, j = i[~shared], j[~shared]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            labels = join_labels(labels, i, j)
        member = frame["member"].to_numpy()
        return pd.DataFrame({"key": frame["key"], "a": member, "b": member[labels], "links": links})

    routed = distinct.mapInPandas(
        route, "key long, member long, copies long, vector array<double>, leaves array<long>"
    )
    placed = stored(routed.withColumn("leaf", F.explode("leaves")), "leaves")
    tasks = pair_tasks(placed.withColumn("bucket", F.col("leaf")), "bucket", "key", limit)
    compared = stored(tasks.mapInPandas(compare, "key long, a long, b long, links long"), "links")
    linked = compared.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (
        distinct.select("key", "member", "copies")
        .join(linked, "key", "left")
        .join(connected_components(compared.select("a", "b")), F.col("member") == F.col("node"), "left")
        .select(
            "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "member").alias("component_id"),
        )
    )
    return rows.select("id", "key").join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
