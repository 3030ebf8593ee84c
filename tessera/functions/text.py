"""Column expressions for cleaning and tokenizing text.

Every function takes and returns a ``Column`` and runs as native Spark SQL
expressions (regular expressions and higher-order array functions), so the
work stays in the JVM and inside whole-stage code generation where Spark
supports it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CJK Unified Ideographs block the Chinese presets keep: U+4E00 to U+9FA5.
HAN_CLASS = "[一-龥]"
NON_HAN_CLASS = "[^一-龥]"

# Inner punctuation the punctuation-keeping tokenizer leaves inside a token.
KEPT_PUNCTUATION = "@#%.&+"
# Possessive, so that a token of any length is matched without deep recursion.
PUNCTUATED_TOKEN = "[a-z0-9]++(?:[@#%.&+]++[a-z0-9]++)*+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def ascii_lower(c: Column | str) -> Column:
    """Lowercase ASCII letters only; other characters are left untouched.

    ``lower`` would also fold non-ASCII letters, some of them (the Kelvin sign,
    dotted capital I) into ASCII, which would create tokens from non-Latin text.
    """
    return F.translate(_col(c), _UPPER, _LOWER)


def strip_control(c: Column | str) -> Column:
    """Remove U+0000 to U+0020 from both ends (spaces, tabs, CR, LF, controls)."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def trim_blank(c: Column | str) -> Column:
    """Remove spaces, tabs, CR and LF from both ends."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def split_on_space(c: Column | str, keep_empty: bool = False) -> Column:
    """Split at every single space; empty pieces are dropped unless ``keep_empty``."""
    parts = F.split(_col(c), " ", -1)
    return parts if keep_empty else drop_empty(parts)


def basket_items(line: Column | str, keep_empty: bool = False) -> Column:
    """Items of one basket line: strip U+0000-U+0020 at both ends, split at single spaces.

    A blank line gives an empty basket; a double space gives no empty item
    unless ``keep_empty``; tabs inside the line stay part of an item.
    """
    stripped = strip_control(line)
    items = split_on_space(stripped, keep_empty)
    if keep_empty:
        items = F.when(stripped == "", empty_string_array()).otherwise(items)
    return F.coalesce(items, empty_string_array())


def english_tokens(c: Column | str) -> Column:
    """Lowercase runs of ASCII letters and digits, in order, repeats kept.

    Every other character, accented and Han letters included, separates tokens;
    null text gives an empty array.
    """
    runs = F.regexp_extract_all(_col(c), F.lit("[A-Za-z0-9]+"), 0)
    return F.coalesce(F.transform(runs, lambda t: F.lower(t)), empty_string_array())


def simple_tokens(c: Column | str, keep_empty: bool = False) -> Column:
    """Delete ASCII '.' and ',', split at single spaces, keep case and all else."""
    cleaned = F.regexp_replace(_col(c), "[.,]", "")
    return F.coalesce(split_on_space(cleaned, keep_empty), empty_string_array())


def punctuated_tokens(c: Column | str) -> Column:
    """Lowercase Latin tokens keeping inner ``@#%.&+`` between letters or digits.

    Punctuation at the start or end of a token is dropped: ``a@b.com.`` gives
    ``a@b.com`` and ``3.5%`` gives ``3.5``.
    """
    found = F.regexp_extract_all(ascii_lower(c), F.lit(PUNCTUATED_TOKEN), 0)
    return F.coalesce(found, empty_string_array())


def split_compound(tokens: Column) -> Column:
    """After each letters-and-digits token, add its letter and digit runs of length >= 2."""

    def expand(t: Column) -> Column:
        mixed = t.rlike("^[a-z0-9]*([a-z][0-9]|[0-9][a-z])[a-z0-9]*\\z")
        parts = F.filter(
            F.regexp_extract_all(t, F.lit("[a-z]+|[0-9]+"), 0), lambda p: F.length(p) >= 2
        )
        return F.when(mixed, F.concat(F.array(t), parts)).otherwise(F.array(t))

    return F.flatten(F.transform(tokens, expand))


def blank_patterns(c: Column | str, patterns: Sequence[str]) -> Column:
    """Replace every match of each pattern, in the given order, with one space."""
    out = _col(c)
    for pattern in patterns:
        out = F.regexp_replace(out, pattern, " ")
    return out


def delete_newlines(c: Column | str, newline: str = "") -> Column:
    """Delete (or replace by ``newline``) every LF; CR is left in place."""
    return F.regexp_replace(_col(c), "\n", newline)


def han_only(c: Column | str) -> Column:
    """Turn every character outside U+4E00-U+9FA5 into a space."""
    return F.regexp_replace(_col(c), NON_HAN_CLASS, " ")


def bucket_index(term: Column | str, num_features: int) -> Column:
    """Feature index of a term: non-negative remainder of its 32-bit Murmur3 hash.

    Spark's ``hash`` is Murmur3 x86 32-bit with seed 42 over the UTF-8 bytes,
    taking each trailing byte as its own sign-extended block; this is the index
    of the classic hashing term-frequency transformer.
    """
    return F.pmod(F.hash(_col(term)), F.lit(num_features)).cast("int")


# Chinese numeral characters: digits (零 and 〇 are 0, 二 and 两 are 2), the
# units 十 百 千 (10, 100, 1000) and the section units 万 亿 (10^4, 10^8).
NUMERAL_DIGITS = "零〇一二两三四五六七八九"
NUMERAL_DIGIT_VALUES = [0, 0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9]
NUMERAL_UNITS = "十百千"
NUMERAL_UNIT_VALUES = [10, 100, 1000]
NUMERAL_SECTIONS = "万亿"
NUMERAL_SECTION_VALUES = [10_000, 100_000_000]
NUMERAL_WORD = f"^[{NUMERAL_DIGITS}{NUMERAL_UNITS}{NUMERAL_SECTIONS}]+\\z"


def chinese_numeral_digits(word: Column | str) -> Column:
    """Arabic digits for a word made only of Chinese numeral characters, else null.

    Words without units read digit by digit (二〇一三 is 2013); otherwise units
    multiply the digit before them (三千五百二十 is 3520, 十二 is 12) and
    万 / 亿 close a section (一万零三 is 10003).
    """
    w = _col(word)
    digit_of = F.array(*[F.lit(v) for v in NUMERAL_DIGIT_VALUES]).cast("array<long>")
    unit_of = F.array(*[F.lit(v) for v in NUMERAL_UNIT_VALUES]).cast("array<long>")
    section_of = F.array(*[F.lit(v) for v in NUMERAL_SECTION_VALUES]).cast("array<long>")
    start = F.struct(
        F.lit(0).cast("long").alias("total"),
        F.lit(0).cast("long").alias("section"),
        F.lit(0).cast("long").alias("number"),
        F.lit(False).alias("units"),
        F.lit("").alias("digits"),
    )

    def step(acc: Column, ch: Column) -> Column:
        d = F.instr(F.lit(NUMERAL_DIGITS), ch)
        u = F.instr(F.lit(NUMERAL_UNITS), ch)
        s = F.instr(F.lit(NUMERAL_SECTIONS), ch)
        digit = F.element_at(digit_of, F.greatest(d, F.lit(1)))
        unit = F.element_at(unit_of, F.greatest(u, F.lit(1)))
        section = F.element_at(section_of, F.greatest(s, F.lit(1)))
        # A unit with no digit before it stands for one of it: 十二 is 12, 千 is 1000.
        leading = F.greatest(acc["number"], F.lit(1))
        whole = acc["total"] + acc["section"] + acc["number"]
        part = acc["section"] + acc["number"]
        return (
            F.when(
                d > 0,
                F.struct(acc["total"].alias("total"), acc["section"].alias("section"), digit.alias("number"),
                         acc["units"].alias("units"), F.concat(acc["digits"], digit.cast("string")).alias("digits")),
            )
            .when(
                u > 0,
                F.struct(acc["total"].alias("total"), (acc["section"] + leading * unit).alias("section"),
                         F.lit(0).cast("long").alias("number"), F.lit(True).alias("units"), acc["digits"].alias("digits")),
            )
            .otherwise(
                # 亿 scales everything read so far; 万 scales the current section only.
                F.struct(F.when(s == 2, F.greatest(whole, F.lit(1)) * section)
                         .otherwise(acc["total"] + F.greatest(part, F.lit(1)) * section).alias("total"),
                         F.lit(0).cast("long").alias("section"), F.lit(0).cast("long").alias("number"),
                         F.lit(True).alias("units"), acc["digits"].alias("digits")),
            )
        )

    folded = F.aggregate(F.split(w, ""), start, step)
    value = F.when(
        folded["units"], (folded["total"] + folded["section"] + folded["number"]).cast("string")
    ).otherwise(folded["digits"])
    return F.when(w.rlike(NUMERAL_WORD), value)
