"""Words that a text uses but no lexicon lists, found by how their characters keep together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

HAN = "[一-龥]"
# Thresholds are compared after rounding, as sums differ in the last digits with their order.
DIGITS = 9


def new_words(
    texts: DataFrame,
    lexicon: DataFrame,
    text_col: str = "value",
    max_length: int = 7,
    min_freq: int = 10,
    min_cohesion: float = 3.0,
    min_freedom: float = 1.0,
) -> DataFrame:
    """Strings of 2 to ``max_length`` Han characters that behave like words: ``(word, freq, cohesion, freedom)``.

    ``cohesion`` says how much more often the string occurs than its parts would meet by
    chance, for the cut where that is least. ``freedom`` is the smaller entropy of the
    characters before and after it, each end of a run being a character of its own. Strings in
    the ``word`` column of ``lexicon`` are left out. Null texts hold nothing.

    Texts are read once, into counts of all strings one longer than the longest word; these
    counts also tell how often each character stands next to a string.
    """
    # A look-ahead matches at every character, so this is linear in the length of a run.
    window = f"(?=({HAN}{{1,{max_length + 1}}}))"
    windows = materialize(
        texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(window), F.lit(1))).alias("window"))
        .groupBy("window").agg(F.count("*").alias("n")),
        "windows",
    )
    total = windows.agg(F.sum("n")).first()[0] or 0
    starts = F.transform(F.sequence(F.lit(1), F.length("window")), lambda k: F.left("window", k))
    # A neighbour that occurs once adds nothing to the entropy below, so single strings can go.
    counts = materialize(
        windows.select(F.explode(starts).alias("s"), "n").groupBy("s").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min(2, min_freq)),
        "string-counts",
    )
    frequent = counts.where((F.col("n") >= min_freq) & (F.length("s") <= max_length))
    words = frequent.where(F.length("s") > 1).join(lexicon.select(F.col("word").alias("s")), "s", "left_anti")

    cuts = F.sequence(F.lit(1), F.length("s") - 1)
    parts = words.select("s", "n", F.explode(cuts).alias("cut")).select(
        "s", "n", F.left("s", F.col("cut")).alias("a"), F.right("s", F.length("s") - F.col("cut")).alias("b")
    )
    chance = F.log(F.col("n") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b")))
    cohesive = (
        parts.join(frequent.select(F.col("s").alias("a"), F.col("n").alias("n_a")), "a")
        .join(frequent.select(F.col("s").alias("b"), F.col("n").alias("n_b")), "b")
        .groupBy("s", "n").agg(F.min(chance).alias("cohesion"))
        .where(F.round("cohesion", DIGITS) >= min_cohesion)
    )

    # Entropy is ln(n) less the mean of ln(c), where c counts the neighbour at each place.
    longer = counts.where(F.length("s") > 2)
    known = F.sum(F.col("n") * F.log("n"))
    before = longer.groupBy(F.expr("substring(s, 2)").alias("s")).agg(known.alias("before"))
    after = longer.groupBy(F.expr("left(s, length(s) - 1)").alias("s")).agg(known.alias("after"))
    most = F.greatest(F.coalesce("before", F.lit(0.0)), F.coalesce("after", F.lit(0.0)))
    return (
        cohesive.join(before, "s", "left").join(after, "s", "left")
        .withColumn("freedom", F.log("n") - most / F.col("n"))
        .where(F.round("freedom", DIGITS) >= min_freedom)
        .select(F.col("s").alias("word"), F.col("n").alias("freq"), "cohesion", "freedom")
    )
