"""Hashed term frequencies, inverse document frequencies and TF-IDF in long form.

Vectors are kept as rows ``(document ids..., idx, value)`` rather than one
vector object per document: each step is then a plain aggregation or join,
stored zeros survive, and nothing assumes a document fits in one row.

* TF: ``idx = pmod(hash(term), n)``; terms that collide add up.
* IDF: ``ln((N + 1) / (df + 1))`` with ``N`` all documents (token-less ones
  too) and ``df`` the documents with a count at ``idx``; no minimum document
  frequency, so a term in every document keeps a stored zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import bucket_index
from tessera.operators.counting import count_in_row
from tessera.session import broadcast_if_small

# IDF tables have at most ``num_features`` rows, a bound known before the
# job runs; under this many they are broadcast to the TF side.
IDF_BROADCAST_FEATURES = 4_000_000


def term_frequencies(
    docs: DataFrame, id_cols: Sequence[str], tokens_col: str, num_features: int
) -> DataFrame:
    """``(id_cols..., idx int, tf double)``, one row per document and bucket with tokens.

    A document's tokens are hashed and counted inside its own row, so term
    frequencies need no shuffle at all.
    """
    ids = list(id_cols)
    hashed = docs.select(*ids, F.transform(tokens_col, lambda t: bucket_index(t, num_features)).alias("_idx"))
    counted = count_in_row(hashed, ids, "_idx", "idx", "_n")
    return counted.select(*ids, "idx", F.col("_n").cast("double").alias("tf"))


def document_frequencies(tf: DataFrame, n_docs: int) -> DataFrame:
    """``(idx, doc_freq, idf)`` for every bucket that occurs in some document."""
    return (
        tf.where(F.col("tf") > 0)
        .groupBy("idx")
        .agg(F.count("*").alias("doc_freq"))
        .select("idx", "doc_freq", idf_expr("doc_freq", n_docs).alias("idf"))
    )


def idf_expr(doc_freq: str, n_docs: int) -> F.Column:
    return F.ln((F.lit(float(n_docs)) + 1.0) / (F.col(doc_freq) + 1.0))


def idf_weights(spark: SparkSession, tf: DataFrame, n_docs: int, num_features: int) -> DataFrame:
    """``(idx, doc_freq, idf)`` for every bucket ``0..num_features-1``; empty buckets get ``ln(N+1)``."""
    seen = document_frequencies(tf, n_docs).select("idx", "doc_freq")
    every = spark.range(num_features).select(F.col("id").cast("int").alias("idx"))
    return every.join(seen, "idx", "left").select(
        "idx",
        F.coalesce("doc_freq", F.lit(0)).cast("long").alias("doc_freq"),
        idf_expr("doc_freq", n_docs).alias("_idf"),
    ).select("idx", "doc_freq", F.coalesce("_idf", F.ln(F.lit(float(n_docs)) + 1.0)).alias("idf"))


def tfidf_from_tf(tf: DataFrame, n_docs: int, num_features: int) -> DataFrame:
    """Fit IDF on ``tf`` and rescale it: adds ``tfidf = tf * idf`` to every TF row."""
    idf = document_frequencies(tf, n_docs).select("idx", "idf")
    if num_features <= IDF_BROADCAST_FEATURES:
        idf = F.broadcast(idf)
    return tf.join(idf, "idx").withColumn("tfidf", F.col("tf") * F.col("idf")).drop("idf")


def tfidf_from_tokens(
    docs: DataFrame, id_cols: Sequence[str], tokens_col: str, num_features: int
) -> DataFrame:
    """Tokens to ``(id_cols..., idx, tf, tfidf)``; every row of ``docs`` counts in ``N``."""
    n_docs = docs.count()
    tf = term_frequencies(docs, id_cols, tokens_col, num_features)
    return tfidf_from_tf(tf, n_docs, num_features)


def with_label(df: DataFrame, category: float, label_col: str = "label") -> DataFrame:
    """Attach one constant class label (as a double) to every row, ids kept."""
    return df.withColumn(label_col, F.lit(float(category)).cast("double"))


def drop_zero_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Sparse form: remove stored zeros."""
    return df.where(F.col(value_col) != 0.0)


def group_folder(path_col: str = "path", root: str = "corpus/") -> Column:
    """The folders between ``root`` and the file name."""
    return F.regexp_extract(F.col(path_col), f"^{root}(.*)/[^/]*$", 1)


def group_labels(paths: DataFrame, path_col: str = "path", root: str = "corpus/") -> DataFrame:
    """Label per file from its group folder: 0-based position of the group in sorted order.

    The group is the path segment between ``root`` and the file name. The
    distinct groups are few (one per folder), so one ordered window over them
    is small; the labels are joined back by group.
    """
    with_group = paths.withColumn("_group", group_folder(path_col, root))
    groups = with_group.select("_group").distinct()
    ranked = groups.select(
        "_group", (F.dense_rank().over(Window.orderBy("_group")) - 1).cast("double").alias("label")
    )
    return with_group.join(broadcast_if_small(ranked), "_group").drop("_group")
