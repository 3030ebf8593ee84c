"""Hashed TF and TF-IDF jobs against a plain-Python computation over the sf0.001 tables."""

import math
from collections import Counter, defaultdict

import pytest

from brute import HAN_RUN, brute_segment, english_tokens, murmur3_spark
from compare import assert_same_rows
from tessera.plans import features as jobs

N_FEATURES = 10000


def bucket(term, n=N_FEATURES):
    return murmur3_spark(term.encode("utf-8")) % n


def tf_rows(docs, n=N_FEATURES):
    """docs: {doc_key: tokens} -> {(doc_key, idx): tf}"""
    out = {}
    for key, tokens in docs.items():
        for idx, c in Counter(bucket(t, n) for t in tokens).items():
            out[(key, idx)] = float(c)
    return out


def idf_of(tf, n_docs):
    df = Counter(idx for (_, idx) in tf)
    return {idx: math.log((n_docs + 1) / (d + 1)) for idx, d in df.items()}


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return {r["line_id"]: r["value"] for r in spark.read.parquet(f"{sf0001}/corpus_lines.parquet").collect()}


@pytest.fixture(scope="module")
def articles(spark, sf0001):
    return {r["path"]: r["content"] for r in spark.read.parquet(f"{sf0001}/articles.parquet").collect()}


def test_hashed_tf_and_tfidf_from_tf(spark, sf0001, lines):
    tf = tf_rows({k: english_tokens(v) for k, v in lines.items()})
    got = [tuple(r) for r in jobs.hashed_tf(spark, sf0001).collect()]
    assert_same_rows(got, [(k, i, v) for (k, i), v in tf.items()])
    idf = idf_of(tf, len(lines))
    got = [tuple(r) for r in jobs.tfidf_from_tf(spark, sf0001).collect()]
    assert_same_rows(got, [(k, i, v, v * idf[i]) for (k, i), v in tf.items()])


def test_idf_weights_cover_every_bucket(spark, sf0001, lines):
    tf = tf_rows({k: english_tokens(v) for k, v in lines.items()})
    df = Counter(idx for (_, idx) in tf)
    n = len(lines)
    want = [(i, df.get(i, 0), math.log((n + 1) / (df.get(i, 0) + 1))) for i in range(N_FEATURES)]
    assert_same_rows([tuple(r) for r in jobs.idf_weights(spark, sf0001).collect()], want)


def test_article_tfidf_and_labels(spark, sf0001, articles):
    tf = tf_rows({k: english_tokens(v) for k, v in articles.items()})
    idf = idf_of(tf, len(articles))
    got = [tuple(r) for r in jobs.tfidf_from_tokens(spark, sf0001).collect()]
    assert_same_rows(got, [(k, i, v, v * idf[i]) for (k, i), v in tf.items()])
    labeled = [tuple(r) for r in jobs.label_vectors(spark, sf0001).collect()]
    assert_same_rows(labeled, [(k, i, v * idf[i], 1.0) for (k, i), v in tf.items()])
    groups = sorted({p.split("/")[1] for p in articles})
    by_group = [tuple(r) for r in jobs.labeled_tfidf_by_group(spark, sf0001).collect()]
    want = [(k, float(groups.index(k.split("/")[1])), i, v * idf[i]) for (k, i), v in tf.items()]
    assert_same_rows(by_group, want)


def test_article_files_quarantine_and_ids(spark, sf0001, articles, tmp_path):
    accepted = {p: c for p, c in articles.items() if p.rsplit("/", 1)[1].isdigit()}
    tf = tf_rows({k: english_tokens(v) for k, v in accepted.items()})
    idf = idf_of(tf, len(accepted))
    got = jobs.article_files_labeled_tfidf(spark, sf0001, out_dir=str(tmp_path / "out"))
    want = [(k, int(k.rsplit("/", 1)[1]), i, v, v * idf[i], 1.0) for (k, i), v in tf.items()]
    assert_same_rows([tuple(r) for r in got.collect()], want)
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {r["path"] for r in quarantine} == set(articles) - set(accepted)


def test_line_corpus_tfidf(spark, sf0001, lines, tmp_path):
    lex = {}
    for r in spark.read.parquet(f"{sf0001}/lexicon.parquet").select("word", "freq").collect():
        if 1 <= len(r["word"]) <= 7:
            lex[r["word"]] = max(lex.get(r["word"], 0), r["freq"])
    docs = {k: [w for _, w in brute_segment(v, lex, "complex")] for k, v in lines.items() if len(v) > 0}
    assert any(HAN_RUN.search(v) for v in lines.values())
    tf = tf_rows(docs)
    idf = idf_of(tf, len(docs))
    got = jobs.line_corpus_tfidf(spark, sf0001, out_dir=str(tmp_path / "lines"))
    assert_same_rows([tuple(r) for r in got.collect()], [(k, i, v, v * idf[i]) for (k, i), v in tf.items()])
    small = spark.read.parquet(str(tmp_path / "lines" / "labeled_tf_1000")).collect()
    want_small = defaultdict(float)
    for k, tokens in docs.items():
        for t in tokens:
            want_small[(k, bucket(t, 1000))] += 1.0
    assert_same_rows([(r["line_id"], r["idx"], r["tf"], r["label"]) for r in small], [(k, i, v, 1.0) for (k, i), v in want_small.items()])
