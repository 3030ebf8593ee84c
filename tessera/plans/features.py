"""Hashed TF and TF-IDF jobs over the line corpus and whole articles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import english_tokens
from tessera.operators import features as FX
from tessera.operators import segment as S
from tessera.operators.classify import classify, fit_classifier
from tessera.plans.outputs import output_dir, write_parquet
from tessera.plans.text import SEGMENT_COMPLEX_SQL, tokens_without_stopwords
from tessera.session import read_table
from tessera.sources.files import doc_ids_from_paths

NUM_FEATURES = 10_000


def _line_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines").select(
        "line_id", english_tokens("value").alias("tokens")
    )


def _article_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles").select(
        "path", english_tokens("content").alias("tokens")
    )


def hashed_tf(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES) -> DataFrame:
    """English tokens of each line counted into ``n`` hashed buckets: ``(line_id, idx, tf)``."""
    return FX.term_frequencies(_line_docs(spark, tables_dir), ["line_id"], "tokens", n)


def idf_weights(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES) -> DataFrame:
    """One IDF weight per bucket ``0..n-1`` over all lines: ``(idx, doc_freq, idf)``."""
    docs = _line_docs(spark, tables_dir)
    n_docs = docs.count()
    return FX.idf_weights(spark, FX.term_frequencies(docs, ["line_id"], "tokens", n), n_docs, n)


def tfidf_from_tf(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES) -> DataFrame:
    """IDF fitted on the line TF rows and applied to them: ``(line_id, idx, tf, tfidf)``."""
    docs = _line_docs(spark, tables_dir)
    n_docs = docs.count()
    tf = FX.term_frequencies(docs, ["line_id"], "tokens", n)
    return FX.tfidf_from_tf(tf, n_docs, n).select("line_id", "idx", "tf", "tfidf")


def tfidf_from_tokens(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES) -> DataFrame:
    """Article tokens to hashed TF-IDF in one step: ``(path, idx, tf, tfidf)``."""
    return FX.tfidf_from_tokens(_article_docs(spark, tables_dir), ["path"], "tokens", n).select(
        "path", "idx", "tf", "tfidf"
    )


def label_vectors(
    spark: SparkSession, tables_dir: str, category: float = 1.0, n: int = NUM_FEATURES, drop_zeros: bool = False
) -> DataFrame:
    """Article TF-IDF entries with one constant label: ``(path, idx, value, label)``."""
    rows = tfidf_from_tokens(spark, tables_dir, n).select("path", "idx", F.col("tfidf").alias("value"))
    rows = FX.with_label(rows, category)
    return FX.drop_zero_values(rows) if drop_zeros else rows


def labeled_tf(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES, category: float = 1.0) -> DataFrame:
    """Article term counts with a constant label: ``(path, idx, tf, label)``."""
    tf = FX.term_frequencies(_article_docs(spark, tables_dir), ["path"], "tokens", n)
    return FX.with_label(tf, category)


def labeled_tfidf(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES, category: float = 1.0) -> DataFrame:
    """IDF fitted on the labeled article TF rows: ``(path, idx, tfidf, label)``."""
    docs = _article_docs(spark, tables_dir)
    n_docs = docs.count()
    tf = FX.term_frequencies(docs, ["path"], "tokens", n)
    return FX.with_label(FX.tfidf_from_tf(tf, n_docs, n), category).select("path", "idx", "tfidf", "label")


def labeled_tfidf_by_group(spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES) -> DataFrame:
    """TF-IDF training rows labeled by the article's group folder: ``(path, label, idx, tfidf)``."""
    docs = _article_docs(spark, tables_dir)
    n_docs = docs.count()
    rows = FX.tfidf_from_tf(FX.term_frequencies(docs, ["path"], "tokens", n), n_docs, n)
    labels = FX.group_labels(read_table(spark, tables_dir, "articles").select("path"))
    return rows.join(labels, "path").select("path", "label", "idx", "tfidf")


def article_files_labeled_tfidf(
    spark: SparkSession,
    tables_dir: str,
    n: int = NUM_FEATURES,
    category: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole files to numeric ids, English tokens, TF, TF-IDF and labeled rows.

    Files whose name is not a number are written to a quarantine table and
    left out. Writes the TF rows, labeled TF and labeled TF-IDF; returns
    ``(path, doc_id, idx, tf, tfidf, label)``. Zero-byte files give no rows but
    count as documents.
    """
    files = read_table(spark, tables_dir, "articles")
    accepted, quarantine = doc_ids_from_paths(files, "path")
    out = output_dir(spark, out_dir, "article-tfidf")
    write_parquet(quarantine.select("path", "reason"), f"{out}/quarantine")
    docs = accepted.select("path", "doc_id", english_tokens("content").alias("tokens"))
    n_docs = docs.count()
    tf = FX.term_frequencies(docs, ["path", "doc_id"], "tokens", n)
    write_parquet(tf, f"{out}/tf")
    tf = spark.read.parquet(f"{out}/tf")
    write_parquet(FX.with_label(tf, category), f"{out}/labeled_tf")
    rows = FX.with_label(FX.tfidf_from_tf(tf, n_docs, n), category)
    write_parquet(rows.select("path", "doc_id", "idx", "tfidf", "label"), f"{out}/labeled_tfidf")
    return spark.read.parquet(f"{out}/labeled_tfidf").join(tf, ["path", "doc_id", "idx"]).select(
        "path", "doc_id", "idx", "tf", "tfidf", "label"
    )


def line_corpus_tfidf(
    spark: SparkSession,
    tables_dir: str,
    n: int = NUM_FEATURES,
    labeled_n: int = 1000,
    category: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Non-empty lines segmented against the lexicon into hashed TF and TF-IDF.

    Writes the TF-IDF rows and a labeled TF side output with ``labeled_n``
    buckets; returns ``(line_id, idx, tf, tfidf)``.
    """
    lines = read_table(spark, tables_dir, "corpus_lines").where(F.length("value") > 0)
    docs = S.segment_tokens(lines, read_table(spark, tables_dir, "lexicon"), "complex")
    out = output_dir(spark, out_dir, "line-tfidf")
    write_parquet(docs, f"{out}/tokens")
    docs = spark.read.parquet(f"{out}/tokens")
    n_docs = docs.count()
    tf = FX.term_frequencies(docs, ["line_id"], "tokens", n)
    write_parquet(FX.tfidf_from_tf(tf, n_docs, n), f"{out}/tfidf")
    small_tf = FX.term_frequencies(docs, ["line_id"], "tokens", labeled_n)
    write_parquet(FX.with_label(small_tf, category), f"{out}/labeled_tf_{labeled_n}")
    return spark.read.parquet(f"{out}/tfidf").select("line_id", "idx", "tf", "tfidf")


def doc_id_from_path(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integer document id from each article's file name: ``(path, doc_id)``.

    Files whose name is not a decimal number are written to ``<out>/quarantine``.
    """
    accepted, quarantine = doc_ids_from_paths(read_table(spark, tables_dir, "articles").select("path"), "path")
    out = output_dir(spark, out_dir, "doc-ids")
    write_parquet(quarantine, f"{out}/quarantine")
    return accepted.select("path", "doc_id")


def classify_lines_by_group(
    spark: SparkSession, tables_dir: str, n: int = NUM_FEATURES, out_dir: str | None = None
) -> DataFrame:
    """Assign every corpus line to the group folder whose articles use its words most.

    The classifier learns from all articles and is saved to ``<out>/model``, a pipeline that
    ``PipelineModel.load`` reads. Returns ``(line_id, group, score)``.
    """
    articles = read_table(spark, tables_dir, "articles")
    tokens = tokens_without_stopwords(spark, tables_dir, articles, "path", "content")
    out = output_dir(spark, out_dir, "group-classifier")
    fit_classifier(tokens.withColumn("group", FX.group_folder()), "tokens", "group", n).write().save(f"{out}/model")
    lines = tokens_without_stopwords(spark, tables_dir, read_table(spark, tables_dir, "corpus_lines"), "line_id", "value")
    return classify(lines, "tokens", PipelineModel.load(f"{out}/model")).select("line_id", "group", "score")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------

DOC_ID_FROM_PATH_SQL = """
SELECT path, split_part(path, '/', -1)::BIGINT AS doc_id FROM articles
WHERE regexp_matches(split_part(path, '/', -1), '^[0-9]+$')"""


# Murmur3 x86 32-bit, seed 42, over each term's UTF-8 bytes, as DuckDB SQL:
# whole 4-byte little-endian blocks, then each remaining byte sign-extended as
# its own block; arithmetic modulo 2^32 in UBIGINT. The statements below hash
# the distinct terms of a ``tok(doc..., term)`` relation into ``hashed(term, h)``
# with ``h`` the signed 32-bit result.
_M32 = "4294967296"


def _mul(a: str, c: int) -> str:
    return f"((({a}) * {c}::UBIGINT) % {_M32})"


def _rotl(a: str, r: int) -> str:
    return f"(((({a}) << {r}) | (({a}) >> {32 - r})) % {_M32})"


_MIX_K = _mul(_rotl(_mul("x", 0xCC9E2D51), 15), 0x1B873593)
_MIX_H = f"(({_mul(_rotl(f'xor(h, {_MIX_K})', 13), 5)} + {0xE6546B64}) % {_M32})"

MURMUR_TERMS_CTE = f"""
terms AS (SELECT DISTINCT term FROM tok),
term_bytes AS (
    SELECT term, list_transform(range(octet_length(encode(term))),
                                lambda i: ('0x' || substr(hex(encode(term)), 2 * i + 1, 2))::INTEGER::UBIGINT) AS b
    FROM terms
),
term_blocks AS (
    SELECT term, len(b)::UBIGINT AS n,
           list_transform(range(len(b) // 4),
                          lambda j: b[4 * j + 1] | (b[4 * j + 2] << 8) | (b[4 * j + 3] << 16) | (b[4 * j + 4] << 24))
           || list_transform(b[(len(b) // 4) * 4 + 1:],
                             lambda x: CASE WHEN x > 127 THEN x | 4294967040::UBIGINT ELSE x END) AS k
    FROM term_bytes
),
h1 AS (SELECT term, xor(list_reduce(k, lambda h, x: {_MIX_H}, 42::UBIGINT), n) AS h FROM term_blocks),
h2 AS (SELECT term, {_mul("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM h1),
h3 AS (SELECT term, {_mul("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM h2),
hashed AS (
    SELECT term, (CASE WHEN xor(h, h >> 16) >= 2147483648 THEN xor(h, h >> 16)::BIGINT - {_M32}
                       ELSE xor(h, h >> 16)::BIGINT END) AS h
    FROM h3
)"""


def _tf_sql(docs_sql: str, id_cols: str, tokens_expr: str, n: int) -> str:
    """``tf(ids..., idx, tf)`` and ``docs`` from a documents relation and a token expression."""
    return f"""
docs AS ({docs_sql}),
tok AS (SELECT {id_cols}, unnest({tokens_expr}) AS term FROM docs),
{MURMUR_TERMS_CTE},
tf AS (
    SELECT {id_cols}, (((hashed.h % {n}) + {n}) % {n})::INTEGER AS idx, count(*)::DOUBLE AS tf
    FROM tok JOIN hashed USING (term) GROUP BY ALL
),
n_docs AS (SELECT count(*)::DOUBLE AS n FROM docs),
idf AS (SELECT idx, ln(((SELECT n FROM n_docs) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY idx)"""


_ENGLISH = "list_transform(regexp_extract_all(coalesce({0}, ''), '[A-Za-z0-9]+'), lambda t: lower(t))"
_LINE_TF = _tf_sql("SELECT line_id, value FROM corpus_lines", "line_id", _ENGLISH.format("value"), 10000)
_ARTICLE_TF = _tf_sql("SELECT path, content FROM articles", "path", _ENGLISH.format("content"), 10000)

HASHED_TF_SQL = f"WITH {_LINE_TF} SELECT line_id, idx, tf FROM tf"

IDF_WEIGHTS_SQL = f"""WITH {_LINE_TF},
df AS (SELECT idx, count(*) AS doc_freq FROM tf GROUP BY idx)
SELECT r.range::INTEGER AS idx, coalesce(df.doc_freq, 0) AS doc_freq,
       ln(((SELECT n FROM n_docs) + 1) / (coalesce(df.doc_freq, 0) + 1)) AS idf
FROM range(10000) r LEFT JOIN df ON df.idx = r.range"""

TFIDF_FROM_TF_SQL = f"WITH {_LINE_TF} SELECT line_id, idx, tf, tf * idf AS tfidf FROM tf JOIN idf USING (idx)"

TFIDF_FROM_TOKENS_SQL = f"WITH {_ARTICLE_TF} SELECT path, idx, tf, tf * idf AS tfidf FROM tf JOIN idf USING (idx)"

LABEL_VECTORS_SQL = f"WITH {_ARTICLE_TF} SELECT path, idx, tf * idf AS value, 1.0::DOUBLE AS label FROM tf JOIN idf USING (idx)"

LABELED_TF_SQL = f"WITH {_ARTICLE_TF} SELECT path, idx, tf, 1.0::DOUBLE AS label FROM tf"

LABELED_TFIDF_SQL = f"WITH {_ARTICLE_TF} SELECT path, idx, tf * idf AS tfidf, 1.0::DOUBLE AS label FROM tf JOIN idf USING (idx)"

LABELED_TFIDF_BY_GROUP_SQL = f"""WITH {_ARTICLE_TF},
groups AS (
    SELECT g, (dense_rank() OVER (ORDER BY g) - 1)::DOUBLE AS label
    FROM (SELECT DISTINCT regexp_extract(path, '^corpus/(.*)/[^/]*$', 1) AS g FROM articles)
)
SELECT tf.path, groups.label, tf.idx, tf.tf * idf.idf AS tfidf
FROM tf JOIN idf USING (idx) JOIN groups ON groups.g = regexp_extract(tf.path, '^corpus/(.*)/[^/]*$', 1)"""

ARTICLE_FILES_LABELED_TFIDF_SQL = "WITH " + _tf_sql(
    "SELECT path, split_part(path, '/', -1)::BIGINT AS doc_id, content FROM articles "
    "WHERE regexp_matches(split_part(path, '/', -1), '^[0-9]+$')",
    "path, doc_id",
    _ENGLISH.format("content"),
    10000,
) + " SELECT path, doc_id, idx, tf, tf * idf AS tfidf, 1.0::DOUBLE AS label FROM tf JOIN idf USING (idx)"

LINE_CORPUS_TFIDF_SQL = f"""
WITH segmented AS ({SEGMENT_COMPLEX_SQL}),
docs AS (SELECT line_id FROM corpus_lines WHERE length(value) > 0),
tok AS (SELECT s.line_id, s.word AS term FROM segmented s JOIN docs USING (line_id)),
{MURMUR_TERMS_CTE},
tf AS (
    SELECT line_id, (((hashed.h % 10000) + 10000) % 10000)::INTEGER AS idx, count(*)::DOUBLE AS tf
    FROM tok JOIN hashed USING (term) GROUP BY ALL
),
n_docs AS (SELECT count(*)::DOUBLE AS n FROM docs),
idf AS (SELECT idx, ln(((SELECT n FROM n_docs) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY idx)
SELECT line_id, idx, tf, tf * idf AS tfidf FROM tf JOIN idf USING (idx)"""
