"""Token counting and packing of documents into sequences of a fixed length."""

from __future__ import annotations

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

_PIECES = "id long, piece int, start long, length long, ids_crc32 long"


def token_encoder(path: str) -> Callable[[str], bytes]:
    """Encode texts to ids (unsigned little-endian 32-bit) by a byte-level BPE file.

    ``tiktoken`` gives the ids of the file's own library several times faster, from the
    same vocabulary. Texts that hold the string of a special token go to that library.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    exact = tokenizers.Tokenizer.from_str(json.dumps(spec))
    special = {token["content"] for token in spec["added_tokens"]}
    # The printable stand-ins for bytes in the vocabulary: printable Latin-1 characters
    # stand for themselves, the other bytes for the code points from 256 on.
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    octet = {chr(b): b for b in plain}
    octet |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    fast = tiktoken.Encoding(
        "byte-level",
        # The split pattern of byte-level BPE vocabularies of this family.
        pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
        mergeable_ranks={
            bytes(octet[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        },
        special_tokens={},
    )

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            ids = exact.encode(text, add_special_tokens=False).ids
        else:
            ids = fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, capacity: int
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)`` for every piece of at most ``capacity`` ids.

    A document is its token ids and a closing id 0. Only a longer one is cut, so that
    all pieces but the first are full.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = token_encoder(tokenizer_path)
        for frame in frames:
            rows = []
            for name, text in zip(frame["id"], frame["text"], strict=True):
                ids = encode(text or "") + b"\0\0\0\0"
                count = len(ids) // 4
                bounds = [0, *range(count % capacity or capacity, count + 1, capacity)]
                for k, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    crc = zlib.crc32(ids[4 * start : 4 * stop])
                    rows.append((name, k, start, stop - start, crc))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    ).mapInPandas(cut, _PIECES)


def nonnegative_fit(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|matrix @ x - target|``, by the active-set method."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], dtype=bool)
    for _ in range(3 * matrix.shape[0]):
        gain = matrix.T @ (target - matrix @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, np.abs(target).max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            fit = np.linalg.lstsq(matrix[:, chosen], target, rcond=None)[0]
            if (fit > 0).all():
                x[:] = 0
                x[chosen] = fit
                break
            old, low = x[chosen], fit <= 0
            step = np.min(old[low] / np.maximum(old[low] - fit[low], 1e-300))
            x[chosen] = np.maximum(old + step * (fit - old), 0)
            x[chosen[low & (x[chosen] <= 1e-12)]] = 0
            active[chosen[x[chosen] <= 1e-12]] = False
            if not active.any():
                return x
    return x


def pack_histogram(counts: np.ndarray, grid: int = 64, most_documents: int = 4) -> pd.DataFrame:
    """Pack ``counts[length]`` pieces of each length into sequences of ``len(counts) - 1``.

    Lengths are rounded to ``grid`` classes; the patterns are the multisets of 2 to
    ``most_documents`` classes that fill a sequence. A non-negative least-squares fit of
    their repeat counts to the histogram is rounded and carried out with the longest
    pieces of each class and a last one that fills the sequence to the end. What is left
    goes, longest first, to the sequence with the least space that still takes it, or to
    a new one.

    The result has one row for a run of equal pieces: pieces number ``rank`` to
    ``rank + repeats - 1`` of ``length`` go to the sequences from ``sequence`` on, at
    ``offset``. Its size depends on the number of lengths, not on that of pieces.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    taken = np.zeros(capacity + 1, dtype=np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def place(length: int, repeats: int, sequence: int, offset: int) -> None:
        runs.append((length, int(taken[length]), repeats, sequence, offset))
        taken[length] += repeats
        left[length] -= repeats

    def filled(pattern: tuple[int, ...]) -> Counter | None:
        """Lengths that fill one sequence by a pattern, or None when there are none."""
        used: Counter = Counter()
        free = capacity
        for k, c in enumerate(reversed(pattern), 1):
            fits = lengths[c] if k < len(pattern) else np.flatnonzero(left[: free + 1])[::-1]
            length = next((int(n) for n in fits if n <= free and left[n] > used[int(n)]), None)
            if length is None:
                return None
            used[length] += 1
            free -= length
        return used if free == 0 else None

    if left[capacity]:
        sequences = int(left[capacity])
        place(capacity, sequences, 0, 0)

    classes = np.clip(np.rint(np.arange(capacity + 1) * grid / capacity), 1, grid - 1).astype(int)
    lengths = {c: np.flatnonzero(classes == c)[::-1] for c in range(1, grid + 1)}
    histogram = np.bincount(classes, weights=left, minlength=grid + 1)[1:]
    patterns = [
        (*first, grid - sum(first))
        for n in range(1, most_documents)
        for first in combinations_with_replacement(range(1, grid), n)
        if grid - sum(first) >= first[-1] and all(histogram[c - 1] for c in first)
        and histogram[grid - sum(first) - 1]
    ]
    if patterns:
        matrix = np.zeros((grid, len(patterns)))
        for k, pattern in enumerate(patterns):
            np.add.at(matrix[:, k], np.array(pattern) - 1, 1)
        # Long pieces are the hard ones to place, so their classes weigh more.
        weight = np.sqrt(np.arange(1, grid + 1))[:, None]
        fitted = np.floor(nonnegative_fit(matrix * weight, histogram * weight[:, 0]) + 0.5)
        for k in np.flatnonzero(fitted):
            repeats = int(fitted[k])
            while repeats and (used := filled(patterns[k])):
                run = min([repeats, *(int(left[n]) // m for n, m in used.items())])
                offset = 0
                for n in used.elements():
                    place(int(n), run, sequences, offset)
                    offset += int(n)
                sequences, repeats = sequences + run, repeats - run

    open_spaces = 0
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            fitting = open_spaces >> length
            if fitting:
                space = length + (fitting & -fitting).bit_length() - 1
                sequence, repeats = spaces[space].pop()
                if not spaces[space]:
                    open_spaces &= ~(1 << space)
            else:
                space = capacity
                sequence, repeats = sequences, -(-int(left[length]) // (capacity // length))
                sequences += repeats
            run = min(repeats, int(left[length]))
            place(length, run, sequence, capacity - space)
            for rest, held in ((space - length, (sequence, run)), (space, (sequence + run, repeats - run))):
                if held[1] and rest:
                    spaces[rest].append(held)
                    open_spaces |= 1 << rest
    return pd.DataFrame(runs, columns=["length", "rank", "repeats", "sequence", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    group_rows: int = 512,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.
    A null or empty text is the closing id alone. Equal lengths are told apart by id, so
    repeated rows are packed each on their own. Null ids stay null. Other columns are not
    read. An empty table gives an empty result.

    Only the histogram of lengths, at most ``capacity`` rows, comes to Spark's driver.
    Pieces of one length are numbered in groups of about ``group_rows``.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, id_col, text_col, capacity), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    runs = pack_histogram(counts).sort_values(["length", "rank"])
    first = (runs["length"] * (1 << 48) + runs["rank"]).to_numpy()
    rank, sequence, offset = (runs[c].to_numpy() for c in ("rank", "sequence", "offset"))

    def seat(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, lengths * (1 << 48) + ranks, side="right") - 1
        return pd.DataFrame({"sequence": sequence[run] + ranks - rank[run], "offset": offset[run]})

    groups = F.element_at(
        F.array([F.lit(max(1, -(-int(n) // group_rows))) for n in counts[1:]]),
        F.col("length").cast("int"),
    )
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), groups))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        grouped.groupBy("length", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .drop("rows")
    )
    within = Window.partitionBy("length", "part").orderBy("id", "piece")
    return (
        grouped.withColumn("within", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .withColumn(
            "seat",
            F.pandas_udf(seat, "sequence long, offset long")("length", F.col("before") + F.col("within")),
        )
        .select(
            F.col("id").alias(id_col),
            "piece",
            "start",
            "length",
            "ids_crc32",
            F.col("seat.sequence").alias("sequence_id"),
            F.col("seat.offset").alias("offset"),
        )
    )
