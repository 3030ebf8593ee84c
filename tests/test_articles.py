"""Classified lines, the search index, clusters and saved word models, on made-up rows and the small tables."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from brute import murmur3_spark
from tessera.operators.classify import classify, fit_classifier
from tessera.operators.cluster import cluster_vectors
from tessera.operators.search import look_up, term_positions, write_index
from tessera.plans import features, text


def hash_bucket(word, n):
    return murmur3_spark(word.encode()) % n


def best_group(trained, tokens, n):
    """The classifier's formula, written out for one text."""
    groups = sorted({g for g, _ in trained})
    best = None
    for group in groups:
        texts = [t for g, t in trained if g == group]
        counts = Counter(hash_bucket(w, n) for t in texts for w in t)
        score = math.log((len(texts) + 1) / (len(trained) + len(groups)))
        score += sum(math.log((counts[hash_bucket(w, n)] + 1) / (sum(counts.values()) + n)) for w in tokens)
        if best is None or round(score, 6) > round(best[1], 6):
            best = group, score
    return best


def test_classifier_follows_its_formula(spark, tmp_path):
    rnd = random.Random(6)
    words = ["apple", "pear", "人人", "c++", "r&d", "x", "yy"]
    trained = [(g, rnd.choices(words, weights=range(k + 1, k + 8), k=rnd.randint(0, 9))) for k, g in enumerate("bca") for _ in range(6)]
    trained += [("tie", []), ("tie2", [])]
    docs = spark.createDataFrame(trained, "group string, tokens array<string>")
    fit_classifier(docs, "tokens", "group", 50).write().save(str(tmp_path / "model"))
    lines = [rnd.choices([*words, "unseen"], k=k % 7) for k in range(40)]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, tokens array<string>")
    found = classify(rows, "tokens", PipelineModel.load(str(tmp_path / "model"))).collect()
    assert len(found) == len(lines) and len({r["group"] for r in found}) > 2
    for r in found:
        group, score = best_group(trained, r["tokens"], 50)
        assert r["group"] == group and math.isclose(r["score"], score, abs_tol=1e-9)


def test_lines_of_the_small_tables_are_classified(spark, sf0001, tmp_path):
    found = features.classify_lines_by_group(spark, sf0001, out_dir=str(tmp_path / "out"))
    lines = spark.read.parquet(f"{sf0001}/corpus_lines.parquet")
    rows = found.collect()
    assert found.columns == ["line_id", "group", "score"]
    assert sorted(r["line_id"] for r in rows) == sorted(r["line_id"] for r in lines.collect())
    articles = spark.read.parquet(f"{sf0001}/articles.parquet")
    trained = [
        (r["path"].split("/")[1], r["tokens"])
        for r in text.tokens_without_stopwords(spark, sf0001, articles, "path", "content").collect()
    ]
    some = lines.where("line_id % 40 = 0")
    tokens = {r["line_id"]: r["tokens"] for r in text.tokens_without_stopwords(spark, sf0001, some, "line_id", "value").collect()}
    for r in rows:
        if r["line_id"] in tokens:
            group, score = best_group(trained, tokens[r["line_id"]], 10_000)
            assert r["group"] == group and math.isclose(r["score"], score, rel_tol=1e-9)


def test_index_positions_and_lookup(spark, tmp_path):
    rnd = random.Random(8)
    notes = {k: rnd.choices("abcdefgh词", k=rnd.randint(0, 12)) for k in range(80)} | {900: ["rare"] * 3, 901: [], 902: None}
    docs = spark.createDataFrame(list(notes.items()), "note_id long, tokens array<string>")
    path = write_index(term_positions(docs, "note_id", "tokens", "notes"), str(tmp_path / "index"), parts=8)
    want = {
        (t, k): ([i for i, x in enumerate(tokens) if x == t], sum(t in (v or []) for v in notes.values()))
        for k, tokens in notes.items() for t in set(tokens or [])
    }
    found = spark.read.parquet(path).collect()
    assert {(r["term"], r["note_id"]): (r["positions"], r["notes"]) for r in found} == want and len(found) == len(want)
    for term in ("rare", "词", "absent"):
        rows = look_up(spark, path, term, parts=8)
        assert {r["note_id"] for r in rows.collect()} == {k for t, k in want if t == term}
        # The folder is chosen before anything is read.
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*\(part#\d+ = \d\)", plan), plan


def test_index_of_the_small_notes(spark, sf0001, tmp_path):
    index = text.notes_search_index(spark, sf0001, out_dir=str(tmp_path))
    tokens = text.segment_without_stopwords(spark, sf0001).where(F.size("tokens") > 0)
    want = {r["note_id"]: list(range(len(r["tokens"]))) for r in tokens.collect()}
    flat = index.groupBy("note_id").agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias("all"))
    assert {r["note_id"]: r["all"] for r in flat.collect()} == want
    assert index.groupBy("term", "notes").count().where("notes <> count").isEmpty()


def clusters_hold(rows, k):
    points = np.array([r["vector"] for r in rows])
    cluster = np.array([r["cluster"] for r in rows])
    assert set(cluster) == set(range(k))
    centres = np.array([points[cluster == c].mean(axis=0) for c in range(k)])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    own = distances[np.arange(len(points)), cluster]
    assert np.allclose(own, [r["distance"] for r in rows], atol=1e-9)
    assert (distances.min(axis=1) < own - 1e-9).mean() <= 0.01


def test_clusters_are_full_and_near(spark):
    rng = np.random.default_rng(4)
    points = [list(map(float, rng.normal(c, 0.4, 3))) for c in range(6) for _ in range(40)]
    points += [[9.0, 9.0, 9.0]] * 50
    df = spark.createDataFrame([(k, p) for k, p in enumerate(points)], "id long, vector array<double>")
    rows = cluster_vectors(df, 7).collect()
    clusters_hold(rows, 7)
    assert len({r["cluster"] for r in rows if r["vector"] == [9.0] * 3}) == 1
    same = df.where("id >= 238")
    clusters_hold(cluster_vectors(same, 7).collect(), 3)
    clusters_hold(cluster_vectors(same, 3).collect(), 3)
    assert cluster_vectors(df.limit(0), 3).count() == 0
