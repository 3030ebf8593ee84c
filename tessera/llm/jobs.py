"""One job per operator over the tables it is meant for, each ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.forest import similar_vectors
from tessera.llm.language import identify_language, learn_dictionaries
from tessera.llm.main_text import main_texts
from tessera.llm.mixture import mix_sources
from tessera.llm.neighbour_graph import nearest_by_product
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import find_personal_data, spans_text
from tessera.llm.segmentation import best_segmentations
from tessera.llm.simhash import near_duplicates
from tessera.llm.toxicity import learn_severity, toxic_severity
from tessera.llm.url_aliases import Rule, judge_urls
from tessera.session import read_table

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which is the one named by ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, from which no language is learned."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by host and path rules, and by what its aliases are."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    known = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        identify_language("text", known).alias("found"),
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.margin",
        "found.rejected",
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and comments."""
    return main_texts(read_table(spark, tables_dir, "pages"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document names addresses, card and phone numbers, as counts and spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", number("email"), number("ip"), number("card"), number("phone"),
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.98."""
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four best segmentations of every document, by score, size and a checksum of the ids."""
    path = tokenizer_file("piece_bpe_32k.model")
    found = best_segmentations(read_table(spark, tables_dir, "documents"), path)
    return found.select(
        "doc_id", "rank", "score", F.size("pieces").cast("long").alias("n_pieces"),
        F.xxhash64("pieces").alias("pieces_hash"), "decoded",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document, learned from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_severity(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", toxic_severity("text", model).alias("found")).select(
        "doc_id", "found.severity", "found.toxic_score", F.col("found.rejected").alias("toxic")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups within three bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that holds one and a half times the corpus.

    Sources weigh 5, 2 and 1 in turn, in the order of their names, and are used twice at most.
    """
    docs = read_table(spark, tables_dir, "documents")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    weights = docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), turn))
    return mix_sources(docs, weights, share=1.5, max_epochs=2.0)
