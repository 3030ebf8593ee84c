"""News posts and mails: header fields, and the text that the author wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_blank

# Columns of the result and the header fields that they hold.
FIELDS = {"sender": "from", "subject": "subject", "organization": "organization"}
_FIELD_LINE = r"^[A-Za-z0-9-]+:( |\z)"
_QUOTED = r"^\s*\|?>"
_SIGNATURE = "-- "


def _field(fields: Column, name: str) -> Column:
    """The value of the first field of that name, in any case; null without one."""
    found = F.get(F.filter(fields, lambda f: F.lower(F.substring_index(f, ":", 1)) == name), F.lit(0))
    return trim_blank(F.regexp_replace(found, "^[^:]*:", ""))


def split_posts(posts: DataFrame, text_col: str = "content") -> DataFrame:
    """Replace ``text_col`` by ``sender, subject, organization, quoted_lines, text``.

    The header ends at the first empty line, and counts as one only if each of its lines is a
    field or continues the one above; otherwise all lines are body. From the body go the last
    signature mark with all below it, and then the quoted lines, which are counted. A null or
    empty text has null fields and an empty text. Other columns stay as they are, if none has
    the name of a new one.
    """
    others = [c for c in posts.columns if c != text_col]
    # A line ends with its line feed, so none follows the last one.
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"\r?\n\z", "")
    lines = F.split(text, "\r?\n", -1)
    none = F.array().cast("array<string>")
    parted = (
        posts.select(F.struct(*others).alias("post"), lines.alias("lines"))
        .withColumn("gap", F.array_position("lines", F.lit("")).cast("int"))
        .withColumn("head", F.when(F.col("gap") == 0, F.col("lines")).otherwise(F.slice("lines", 1, F.greatest(F.col("gap") - 1, F.lit(0)))))
        .withColumn(
            "headed",
            F.coalesce(F.get("head", F.lit(0)).rlike(_FIELD_LINE), F.lit(False))
            & F.forall("head", lambda line: line.rlike(_FIELD_LINE) | line.rlike("^[ \t]")),
        )
    )
    # A line that begins with white space belongs to the field above.
    unfolded = F.split(F.regexp_replace(F.array_join("head", "\n"), "[ \t]*\n[ \t]+", " "), "\n")
    rest = F.when(F.col("gap") == 0, none).otherwise(F.slice("lines", F.col("gap") + 1, F.size("lines")))
    bodies = parted.select(
        "post",
        F.when(F.col("headed"), unfolded).otherwise(none).alias("fields"),
        F.when(F.col("headed"), rest).otherwise(F.col("lines")).alias("body"),
    )
    mark = F.array_position(F.reverse("body"), F.lit(_SIGNATURE)).cast("int")
    own = F.when(mark > 0, F.slice("body", 1, F.size("body") - mark)).otherwise(F.col("body"))
    written = bodies.select("post", "fields", own.alias("own"))
    return written.select(
        "post.*",
        *(_field(F.col("fields"), name).alias(column) for column, name in FIELDS.items()),
        F.size(F.filter("own", lambda line: line.rlike(_QUOTED))).alias("quoted_lines"),
        F.array_join(F.filter("own", lambda line: ~line.rlike(_QUOTED)), "\n").alias("text"),
    )
