"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_OTHER = re.compile(r"[\W\d_]+")
_RESULT = "lang string, score double, margin double, rejected boolean"


def letters_of(text: str | None) -> str:
    """The lower-case words of a text, joined by spaces; empty when it has no letter."""
    words = " ".join(_OTHER.split((text or "").lower())).strip()
    return words if any(map(str.isalpha, words)) else ""


def learn_dictionaries(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 1000,
    dictionary_bytes: int = 32768,
) -> list[tuple[str, int, bytes]]:
    """``(language, documents, dictionary)`` for each language, most frequent first.

    Languages are counted over all rows. A dictionary is raw content: the words found in
    most texts of about ``sample_docs`` documents of the language, the most frequent ones
    last, where references to them are shortest. Rows without a language are left out.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null"
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_docs / n)))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                (lang, word)
                for lang, text in zip(frame["lang"], frame["text"], strict=True)
                for word in set(letters_of(text).split())
            ]
            yield pd.DataFrame(found, columns=["lang", "word"])

    first = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    used = F.sum(F.octet_length("word") + 1).over(first)
    kept = (
        rows.where(chance < F.element_at(share, F.col("lang")))
        .mapInPandas(words, "lang string, word string")
        .groupBy("lang", "word")
        .count()
        .withColumn("used", used)
        .where(F.col("used") < dictionary_bytes)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("used", "word")), asc=False).alias("words"))
    )
    content = {r["lang"]: " ".join(["", *(w["word"] for w in r["words"]), ""]) for r in kept.collect()}
    ordered = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    return [(lang, sizes[lang], content.get(lang, " ").encode()) for lang in ordered]


def encoders(dictionaries: list[tuple[str, int, bytes]], block: int) -> list:
    """One zstandard compressor for each dictionary, with short matches allowed."""
    made = []
    for _, _, content in dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(
            5,
            source_size=block,
            dict_size=len(content),
            min_match=3,
            write_content_size=0,
            write_checksum=0,
            write_dict_id=0,
        )
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        if len(content) > 8:
            raw.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))
    return made


def identify_language(
    text: Column | str,
    dictionaries: list[tuple[str, int, bytes]],
    min_margin: float = 0.002,
    noise: float = 0.3,
    short: int = 1024,
    block: int = 8192,
) -> Column:
    """The language whose dictionary encodes a text in the fewest bytes, as a struct.

    ``lang`` is that language, or ``und`` for a text that is null or has no letter; ties go
    to the more frequent language. ``score`` (0 to 1) weighs the languages by two to the
    power of minus their bits. ``margin`` is what the second language needs more, as a
    share of the best size. ``rejected`` marks texts without a language and those that fit
    two languages equally: the second needs less than one byte more, than ``min_margin`` of
    the size, or than ``noise`` times its square root, as chance matches add up that way in
    a language that was not learned. The whole text is encoded, in blocks, so that the
    dictionary stays in reach. A text under ``short`` bytes is encoded twice over, because
    the encoder stores small input as it is when little can be saved.
    """
    names = [lang for lang, _, _ in dictionaries]

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = encoders(dictionaries, block)
        for texts in batches:
            rows = []
            for text in texts:
                data = letters_of(text).encode("utf-8", "replace")
                if not data or not names:
                    rows.append((UNKNOWN, 0.0, 0.0, True))
                    continue
                if len(data) < short:
                    data += b" " + data
                blocks = [data[k : k + block] for k in range(0, len(data), block)]
                sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
                best = int(np.argmin(sizes))
                score = 1 / np.exp2(np.maximum(-8.0 * (sizes - sizes[best]), -1000)).sum()
                others = np.delete(sizes, best)
                margin = float(others.min() / sizes[best] - 1) if len(others) else 1.0
                needed = max(1.0, min_margin * sizes[best], noise * sizes[best] ** 0.5)
                narrow = len(others) > 0 and bool(others.min() - sizes[best] < needed)
                rows.append((names[best], float(score), margin, narrow))
            yield pd.DataFrame(rows, columns=["lang", "score", "margin", "rejected"])

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(judge, _RESULT)(text)
