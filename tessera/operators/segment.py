"""Dictionary segmentation of Chinese text against a lexicon table.

Text is cut into maximal runs of U+4E00-U+9FA5 characters, and each run in place, without
moving the text:

* ``smart``:   longest lexicon word at the current position, else one character;
* ``complex``: the three-word chunk rules (greatest total length, greatest mean
  word length, least variance of word lengths, greatest summed log frequency
  of one-character words; a final tie takes the longer first word);
* ``fine``:    every lexicon occurrence, overlaps included, plus each character
  that no occurrence covers.

The lexicon is a caller table ``(word, freq, ...)``; when it repeats a word the largest
``freq`` is used. Its words go to every task as a prefix tree. A lexicon above
``LEXICON_TREE_WORDS`` words is joined to the texts first, so that each text comes with
the words it may hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cutting import WordCutter
from tessera.functions.text import (
    HAN_CLASS,
    NUMERAL_WORD,
    chinese_numeral_digits,
    empty_string_array,
    han_only,
    punctuated_tokens,
)
from tessera.session import broadcast_if_small, materialize

MAX_WORD_LENGTH = 7
LEXICON_TREE_WORDS = 500_000
MODES = ("smart", "complex", "fine")
# Characters that a task cuts before it hands the words on.
CUT_CHARACTERS = 500_000
_CUTS = "starts array<array<int>>, words array<array<string>>"


def lexicon_words(lexicon: DataFrame, max_length: int = MAX_WORD_LENGTH) -> DataFrame:
    """Distinct Han words of 1..``max_length`` characters with their largest frequency."""
    pattern = f"^{HAN_CLASS}{{1,{max_length}}}\\z"
    return (
        lexicon.where(F.col("word").rlike(pattern))
        .groupBy("word")
        .agg(F.max("freq").alias("freq"))
    )


def _words_in_text(lines: DataFrame, words: DataFrame, text_col: str) -> DataFrame:
    """``lines`` with ``_known``, the lexicon words that each text may hold, found with a join."""
    lines = materialize(lines.withColumn("_row", F.monotonically_increasing_id()), "lines-to-cut")
    chars = F.split(han_only(text_col), "")
    tails = F.transform(
        F.sequence(F.lit(1), F.size(chars)), lambda i: F.array_join(F.slice(chars, i, MAX_WORD_LENGTH), "")
    )
    parts = lines.select("_row", F.explode(F.array_distinct(tails)).alias("tail")).select(
        "_row", F.explode(F.transform(F.sequence(F.lit(1), F.length("tail")), lambda n: F.left("tail", n))).alias("word")
    )
    known = parts.distinct().join(words, "word").groupBy("_row").agg(F.collect_list(F.struct("word", "freq")).alias("_known"))
    return lines.join(known, "_row", "left").drop("_row")


def _short_parts(texts: pd.Series) -> Iterator[pd.Series]:
    """``texts`` in order, in parts of about ``CUT_CHARACTERS``: words take far more memory than their text."""
    ends = texts.map(lambda t: len(t or "")).cumsum()
    for _, part in texts.groupby(ends // CUT_CHARACTERS):
        yield part


def _cut_texts(texts: Iterable[tuple[WordCutter, str | None]], mode: str) -> pd.DataFrame:
    return pd.DataFrame([cutter.cut_text(t, mode) for cutter, t in texts], columns=["starts", "words"])


def cut_lines(lines: DataFrame, lexicon: DataFrame, mode: str, text_col: str) -> DataFrame:
    """``lines`` with ``_cuts``: per Han run of the text, the ``starts`` of its words and the ``words``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    words = lexicon_words(lexicon)
    listed = words.limit(LEXICON_TREE_WORDS + 1).collect()
    if len(listed) > LEXICON_TREE_WORDS:

        def cut_with(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for texts, known in batches:
                for part in _short_parts(texts):
                    lexicons = (ws if ws is not None else () for ws in known[part.index])
                    cutters = (WordCutter((w["word"], w["freq"]) for w in ws) for ws in lexicons)
                    yield _cut_texts(zip(cutters, part, strict=True), mode)

        cuts = F.pandas_udf(cut_with, _CUTS)(text_col, "_known")
        return _words_in_text(lines, words, text_col).withColumn("_cuts", cuts).drop("_known")
    pairs = [(r["word"], r["freq"]) for r in listed]

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cutter = WordCutter(pairs)
        for texts in batches:
            for part in _short_parts(texts):
                yield _cut_texts(((cutter, t) for t in part), mode)

    return lines.withColumn("_cuts", F.pandas_udf(cut, _CUTS)(text_col))


def segment_words(lines: DataFrame, lexicon: DataFrame, mode: str = "complex", id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """One row per word: ``(id_col, pos, start, word)``, ``pos`` 0-based across the line.

    ``start`` is the word's character offset in the text.
    """
    cut = cut_lines(lines.select(id_col, text_col), lexicon, mode, text_col)
    found = F.arrays_zip(F.flatten("_cuts.starts").alias("start"), F.flatten("_cuts.words").alias("word"))
    return cut.select(id_col, F.posexplode(found).alias("pos", "_x")).select(id_col, "pos", "_x.start", "_x.word")


def segment_tokens(lines: DataFrame, lexicon: DataFrame, mode: str = "complex", id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """Words per line as an array, every input line kept (``[]`` without Han text)."""
    cut = cut_lines(lines.select(id_col, text_col), lexicon, mode, text_col)
    return cut.select(id_col, F.flatten("_cuts.words").alias("tokens"))


def mixed_tokens(
    lines: DataFrame,
    lexicon: DataFrame,
    id_col: str = "line_id",
    text_col: str = "value",
    mode: str = "complex",
) -> DataFrame:
    """Han runs cut into lexicon words and other runs into Latin tokens, in text order.

    Latin tokens keep inner ``@#%.&+`` (see ``punctuated_tokens``). Output
    ``(id_col, tokens)`` with every input line kept.
    """
    cut = cut_lines(lines.select(id_col, text_col), lexicon, mode, text_col)
    between = F.transform(F.split(F.coalesce(text_col, F.lit("")), f"{HAN_CLASS}+", -1), punctuated_tokens)
    # There is one more stretch of other text than there are runs.
    tokens = F.zip_with(between, "_cuts.words", lambda other, run: F.concat(other, F.coalesce(run, empty_string_array())))
    return cut.select(id_col, F.flatten(tokens).alias("tokens"))


# ---------------------------------------------------------------------------
# Lexicon maintenance, stop words and annotation
# ---------------------------------------------------------------------------

_ENTRY = ["freq", "pos", "entity", "synonyms"]


def _one_row_per_word(df: DataFrame) -> DataFrame:
    """Pick one whole row per word: the largest frequency, then the largest
    part of speech, entity and synonym list (as text), so the pick is repeatable."""
    order = F.struct(
        F.col("freq"),
        F.coalesce(F.col("pos"), F.lit("")),
        F.coalesce(F.col("entity"), F.lit("")),
        F.coalesce(F.concat_ws("\u0001", F.col("synonyms")), F.lit("")),
        F.coalesce(F.size(F.col("synonyms")), F.lit(-1)),
    )
    picked = df.groupBy("word").agg(F.max_by(F.struct(*_ENTRY), order).alias("_e"))
    return picked.select("word", *[F.col(f"_e.{c}").alias(c) for c in _ENTRY])


def extend_lexicon(lexicon: DataFrame, user_words: DataFrame) -> DataFrame:
    """Base lexicon plus a user dictionary, one row per word; user entries win.

    Output ``(word, freq, pos, entity, synonyms, source)`` with source
    ``'user'`` or ``'base'``.
    """
    user = _one_row_per_word(user_words.select("word", *_ENTRY)).withColumn("source", F.lit("user"))
    base = (
        lexicon.select("word", *_ENTRY)
        .join(user_words.select("word").distinct(), "word", "left_anti")
    )
    base = _one_row_per_word(base).withColumn("source", F.lit("base"))
    return user.unionByName(base)


def clean_stop_words(stop_words: DataFrame) -> DataFrame:
    """Stop entries trimmed of surrounding whitespace, empty ones dropped, distinct."""
    word = F.regexp_replace("word", r"^\s+|\s+\z", "")
    return stop_words.select(word.alias("word")).where(F.col("word") != "").distinct()


def remove_stopwords(df: DataFrame, tokens_col: str, stop_words: DataFrame) -> DataFrame:
    """Drop tokens equal to a stop entry (exact, case-sensitive), keeping order and repeats.

    The stop words that occur in each distinct token list are found with a join and taken
    out in place, so a stop list of any size works the same and rows need no key.
    """
    lists = df.select(F.xxhash64(tokens_col).alias("_list"), F.explode(F.array_distinct(tokens_col)).alias("word"))
    found = (
        lists.join(clean_stop_words(stop_words), "word")
        .groupBy("_list")
        .agg(F.collect_set("word").alias("_stops"))
    )
    stops = F.coalesce("_stops", empty_string_array())
    return (
        df.join(found, F.xxhash64(tokens_col) == F.col("_list"), "left")
        .withColumn(tokens_col, F.filter(tokens_col, lambda t: ~F.array_contains(stops, t)))
        .drop("_list", "_stops")
    )


def words_and_numbers(lines: DataFrame, lexicon: DataFrame, id_col: str = "line_id", text_col: str = "value") -> DataFrame:
    """Chunk-rule words, with neighbouring numeral characters joined to one number.

    A lexicon seldom lists whole numbers, so a cut leaves them in pieces. ``text`` holds the
    digits of a number and the word itself otherwise; ``pos`` is that of its first piece.
    The round zero 〇, which lies outside the Han block, is read as 零.
    """
    lines = lines.withColumn(text_col, F.translate(text_col, "〇", "零"))
    words = segment_words(lines, lexicon, "complex", id_col, text_col)
    numeral = F.col("word").rlike(NUMERAL_WORD)
    line = Window.partitionBy(id_col).orderBy("pos")
    goes_on = numeral & F.lag(numeral).over(line) & (
        F.lag(F.col("start") + F.length("word")).over(line) == F.col("start")
    )
    first = F.sum(F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).over(line)
    pieces = F.array_sort(F.collect_list(F.struct("pos", "start", "word")))
    return (
        words.withColumn("_number", first)
        .groupBy(id_col, "_number")
        .agg(pieces.alias("_p"))
        .select(
            id_col, F.col("_p")[0]["pos"].alias("pos"), F.col("_p")[0]["start"].alias("start"),
            F.array_join(F.transform("_p", lambda p: p["word"]), "").alias("word"),
        )
        .withColumn("text", F.coalesce(chinese_numeral_digits("word"), F.col("word")))
    )


def mark_words(words: DataFrame, listed: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether each word appears in the ``listed`` words table."""
    marks = broadcast_if_small(listed.select("word").distinct().withColumn(flag, F.lit(True)))
    return words.join(marks, "word", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def annotate_words(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Attach ``pos_tag``, ``entity`` and ``synonyms`` from the lexicon row of each word.

    A word with several lexicon rows takes all three from one of them; words
    not in the lexicon get nulls.
    """
    info = _one_row_per_word(lexicon.select("word", *_ENTRY)).select(
        "word", F.col("pos").alias("pos_tag"), "entity", "synonyms"
    )
    return words.join(broadcast_if_small(info), "word", "left")
