"""A full-text index of where every term stands, stored so that one term is read alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, materialize, spread_count

# Folders of a stored index; a lookup reads one of them.
INDEX_PARTS = 64


def term_positions(docs: DataFrame, id_col: str, tokens_col: str, count_name: str = "docs") -> DataFrame:
    """One row per term and document: ``(term, id_col, positions, count_name)``.

    ``positions`` are the term's 0-based places among the document's tokens, ascending, and
    ``count_name`` is the number of documents that hold the term. Documents without tokens
    have no rows.
    """
    places = docs.select(id_col, F.posexplode(tokens_col).alias("_at", "term"))
    found = materialize(
        places.groupBy(id_col, "term").agg(F.array_sort(F.collect_list("_at")).alias("positions")), "term-positions"
    )
    counts = found.groupBy("term").agg(F.count("*").alias(count_name))
    return found.join(broadcast_if_small(counts), "term").select("term", id_col, "positions", count_name)


def _part(term: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(parts)).cast("int")


def write_index(index: DataFrame, path: str, parts: int = INDEX_PARTS) -> str:
    """Store an index in folders by a hash of its terms, each sorted by term.

    Rows are dealt by range, so a term that most documents hold fills several files.
    """
    sorted_columns = ["part", "term", *[c for c in index.columns if c not in ("term", "positions")][:1]]
    placed = index.withColumn("part", _part(F.col("term"), parts))
    (
        placed.repartitionByRange(spread_count(index.sparkSession), *sorted_columns)
        .sortWithinPartitions(*sorted_columns)
        .write.partitionBy("part")
        .parquet(path)
    )
    return path


def look_up(spark: SparkSession, path: str, term: str, parts: int = INDEX_PARTS) -> DataFrame:
    """The rows of one term, from an index that ``write_index`` stored with as many ``parts``.

    Only the term's folder is read, and in it the row groups that can hold the term.
    """
    wanted = F.lit(term)
    return spark.read.parquet(path).where((F.col("part") == _part(wanted, parts)) & (F.col("term") == wanted)).drop("part")
