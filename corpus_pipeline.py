"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the one before it kept:
toxic documents, documents in no known language and near-duplicates go, personal data is
masked, and what is left is packed. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jobs import held_out, tokenizer_file
from tessera.llm.language import identify_language, learn_dictionaries
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import redact_texts
from tessera.llm.simhash import near_duplicates
from tessera.llm.tables import stored
from tessera.llm.toxicity import learn_severity, toxic_severity
from tessera.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the severity model, fitted on the labels table, finds toxic."""
    model = learn_severity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(~toxic_severity("text", model)["rejected"])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit two languages equally well."""
    known = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(~identify_language("text", known)["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by a number of their own, as ids may be repeated or null.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    texts = rows.select("row", "doc.text")
    groups = stored(
        near_duplicates(texts, "row").select("row", "component_id").join(rows.select("row", "doc.doc_id"), "row"),
        "groups",
    )
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("kept")
    kept = groups.groupBy("component_id").agg(first)
    copies = groups.join(kept, "component_id").where("row <> kept").select("row")
    return rows.join(stored(copies, "copies"), "row", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    return redact_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
