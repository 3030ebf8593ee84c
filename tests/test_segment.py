"""Lexicon segmentation against a plain-Python brute force, plus worked examples."""

import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions.cutting import WordCutter
from tessera.operators import segment as S

from brute import HAN_RUN, brute_segment


@pytest.fixture(scope="module")
def sample(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/corpus_lines.parquet").select("line_id", "value")
    lexicon = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    lex = {}
    for r in lexicon.select("word", "freq").collect():
        if 1 <= len(r["word"]) <= 7:
            lex[r["word"]] = max(lex.get(r["word"], 0), r["freq"])
    return lines, lexicon, lex, {r["line_id"]: r["value"] for r in lines.collect()}


@pytest.mark.parametrize("mode", ["smart", "complex", "fine"])
def test_segment_matches_brute_force(spark, sample, mode):
    lines, lexicon, lex, texts = sample
    got = {}
    for r in S.segment_words(lines, lexicon, mode).collect():
        got.setdefault(r["line_id"], []).append((r["pos"], r["start"], r["word"]))
    checked = 0
    for line_id, text in texts.items():
        want = brute_segment(text, lex, mode)
        have = [(s, w) for _, s, w in sorted(got.get(line_id, []))]
        assert have == want, (line_id, text)
        assert [p for p, _, _ in sorted(got.get(line_id, []))] == list(range(len(want)))
        checked += len(want)
    assert checked > 1000


@pytest.mark.parametrize("mode", ["smart", "complex", "fine"])
def test_lexicons_of_any_size_cut_alike(spark, sample, mode, monkeypatch):
    lines, lexicon, _, _ = sample
    lines = lines.union(lines.limit(3)).where("line_id % 7 = 0")
    small = sorted(map(str, S.segment_words(lines, lexicon, mode).collect()))
    monkeypatch.setattr(S, "LEXICON_TREE_WORDS", 1000)
    assert sorted(map(str, S.segment_words(lines, lexicon, mode).collect())) == small


def test_time_grows_with_the_length_of_a_run():
    cutter = WordCutter([("研究", 5), ("研究生", 3), ("生命", 4), ("生", 9), ("起源", None)])

    def seconds(times, mode):
        start = time.perf_counter()
        cutter.cut_text("研究生命起源" * times, mode)
        return time.perf_counter() - start

    for mode in S.MODES:
        short, long = (min(seconds(n, mode) for _ in range(5)) for n in (2_000, 16_000))
        assert long < 8 * short * 2.5


def test_runs_concatenate_back(spark, sample):
    lines, lexicon, _, texts = sample
    for mode in ("smart", "complex"):
        tokens = {r["line_id"]: r["tokens"] for r in S.segment_tokens(lines, lexicon, mode).collect()}
        for line_id, text in texts.items():
            assert "".join(tokens[line_id]) == "".join(HAN_RUN.findall(text or ""))


def test_worked_examples(spark):
    lex = spark.createDataFrame(
        [(w, 10, None, None, None) for w in ["研究", "研究生", "生命", "起源", "深圳"]],
        "word string, freq long, pos string, entity string, synonyms array<string>",
    )
    lines = spark.createDataFrame([(1, "研究生命起源"), (2, "深圳，a大"), (3, None), (4, "")], "line_id long, value string")
    want = {
        "complex": {1: ["研究", "生命", "起源"], 2: ["深圳", "大"], 3: [], 4: []},
        "smart": {1: ["研究生", "命", "起源"], 2: ["深圳", "大"], 3: [], 4: []},
        "fine": {1: ["研究", "研究生", "生命", "起源"], 2: ["深圳", "大"], 3: [], 4: []},
    }
    for mode, expected in want.items():
        got = {r["line_id"]: r["tokens"] for r in S.segment_tokens(lines, lex, mode).collect()}
        assert got == expected, mode


def test_mixed_tokens_keep_text_order(spark):
    lex = spark.createDataFrame([("研究", 5), ("起源", 3)], "word string, freq long")
    lines = spark.createDataFrame([(1, "Mail a@b.com. 研究 r&d 3.5% 起源qq2013a")], "line_id long, value string")
    got = S.mixed_tokens(lines, lex).first()["tokens"]
    assert got == ["mail", "a@b.com", "研究", "r&d", "3.5", "起源", "qq2013a"]


def test_extend_lexicon_user_wins(spark):
    cols = "word string, freq long, pos string, entity string, synonyms array<string>"
    base = spark.createDataFrame([("甲", 1, "n", None, None), ("乙", 2, "v", None, ["丙"]), ("乙", 3, "a", None, None)], cols)
    user = spark.createDataFrame([("乙", 9, "u", "x", []), ("丁", 4, None, None, None)], cols)
    got = {r["word"]: (r["freq"], r["pos"], r["source"]) for r in S.extend_lexicon(base, user).collect()}
    assert got == {"甲": (1, "n", "base"), "乙": (9, "u", "user"), "丁": (4, None, "user")}


def test_annotate_words(spark):
    lex = spark.createDataFrame(
        [("研究", 5, "v", None, None), ("起源", 3, "n", "thing", ["开端"])],
        "word string, freq long, pos string, entity string, synonyms array<string>",
    )
    words = spark.createDataFrame([(1, 0, "研究"), (1, 1, "大")], "line_id long, pos int, word string")
    got = {r["word"]: (r["pos_tag"], r["entity"], r["synonyms"]) for r in S.annotate_words(words, lex).collect()}
    assert got == {"研究": ("v", None, None), "大": (None, None, None)}
    assert S.annotate_words(words, lex).where(F.col("pos_tag").isNull()).count() == 1


def test_words_leave_a_task_in_parts_of_bounded_text():
    texts = pd.Series(["一" * 200_000, None, "", "二" * 200_000, "三" * 200_000, "四"] * 3)
    parts = list(S._short_parts(texts))
    assert pd.concat(parts).equals(texts)
    assert len(parts) > 1
    assert max(sum(len(t or "") for t in p) for p in parts) <= S.CUT_CHARACTERS + 200_000
