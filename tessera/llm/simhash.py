"""Near-duplicate documents by SimHash fingerprints compared in bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import join_labels, pair_tasks, stored, whole_tasks

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer; zero for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    Every shingle of ``shingle_words`` words counts, repeats included; a shorter text
    is one shingle. A bit is set when more than half the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(
        map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, shingles)), dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def near_pairs(
    prints: np.ndarray, ends: np.ndarray, max_bits: int, block: int = 256
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``i < j < ends[i]`` of fingerprints that differ in at most ``max_bits`` bits.

    The bits lie in 64 planes, one word for 64 fingerprints. Per plane, one XOR finds
    where a block of queries differs from 64 fingerprints a word, and carry-save
    counters add it to all distances at once. A block is given up as soon as every
    distance is beyond the radius.
    """
    n = len(prints)
    bits = np.zeros((-(-n // 64) * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(
        prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little"
    )
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    for start in range(0, n, block):
        stop = min(start + block, n)
        queries = np.where(bits[start:stop, :, None], _ALL, np.uint64(0))
        for first in range(start // 64, -(-int(ends[stop - 1]) // 64), 64):
            words = planes[:, first : min(first + 64, -(-int(ends[stop - 1]) // 64))]
            counters = [np.zeros((stop - start, words.shape[1]), "<u8")] * max_bits.bit_length()
            beyond = np.zeros((stop - start, words.shape[1]), "<u8")
            for plane in range(64):
                carry = queries[:, plane] ^ words[plane]
                for k, counter in enumerate(counters):
                    counters[k], carry = counter ^ carry, counter & carry
                beyond |= carry
                if plane % 4 == 3 and (beyond == _ALL).all():
                    break
            else:
                equal = ~beyond
                for k in reversed(range(len(counters))):
                    if max_bits >> k & 1:
                        equal &= counters[k]
                    else:
                        beyond |= equal & counters[k]
                        equal &= ~counters[k]
                near = np.unpackbits(np.ascontiguousarray(~beyond).view(np.uint8), axis=1, bitorder="little")
                i, j = np.nonzero(near)
                i, j = i + start, j + first * 64
                valid = (j > i) & (j < ends[i])
                if valid.any():
                    yield i[valid], j[valid]


def similar_fingerprints(prints: DataFrame, max_bits: int = 3, limit: int = 16384) -> DataFrame:
    """Edges ``(a, b)`` that join fingerprints within ``max_bits`` bits of each other.

    ``prints`` has ``fingerprint`` (distinct) and ``member``, the name used in the
    edges. Two fingerprints within the radius agree in at least one of
    ``max_bits + 1`` bit ranges, so comparing those that share a range finds every
    pair. Each task keeps one edge per fingerprint, to the first of its class there.
    """
    bounds = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    ranges = [
        F.xxhash64(
            F.lit(k),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
            if high - low < 64
            else F.lit(0),
        )
        for k, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False))
    ]
    rows = prints.select("fingerprint", "member", F.explode(F.array(*ranges)).alias("bucket"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, ends in whole_tasks(frames):
            labels = np.arange(len(frame))
            for i, j in near_pairs(frame["fingerprint"].to_numpy(), ends, max_bits):
                labels = join_labels(labels, i, j)
            member, linked = frame["member"].to_numpy(), labels != np.arange(len(frame))
            yield pd.DataFrame({"a": member[linked], "b": member[labels[linked]]})

    return (
        pair_tasks(rows, "bucket", "fingerprint", limit)
        .select("task", "fingerprint", "member")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links reach, the own id included. Texts
    that are null, empty or blank have fingerprint zero and are linked like others.
    Repeated rows give repeated results. A null id stays in the result and names no
    component; its component is null when no other id shares its fingerprint. Ids are
    integers. Other columns of ``docs`` are not read. An empty table gives an empty one.
    """
    digest = F.pandas_udf(
        lambda texts: pd.Series(
            [fingerprint(t, shingle_words) for t in texts], index=texts.index, dtype="int64"
        ),
        "long",
    )
    prints = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), digest(text_col).alias("fingerprint")),
        "fingerprints",
    )
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("member"))
    classes = stored(classes, "fingerprint-classes")
    links = connected_components(similar_fingerprints(classes.where("member is not null"), max_bits))
    classes = classes.join(links, classes["member"] == links["node"], "left").select(
        "fingerprint", F.coalesce("component", "member").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
