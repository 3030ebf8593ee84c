"""Long tokens and runs, large lists, unusual file names and ids. All input is made up here."""

import time

from tessera.functions.text import chinese_numeral_digits, punctuated_tokens
from tessera.operators import segment as S
from tessera.sources.files import read_text_lines, read_whole_files

ENTRY = "word string, freq long, pos string, entity string, synonyms array<string>"


def lexicon(spark, *words):
    return spark.createDataFrame([(w, 5, None, None, None) for w in words], ENTRY)


def test_token_with_very_many_groups(spark):
    text = "A." * 100_000 + "b, x@y."
    row = spark.createDataFrame([(text,)], "t string").select(punctuated_tokens("t").alias("t")).first()
    assert row["t"] == ["a." * 100_000 + "b", "x@y"]


def test_stop_list_of_any_length_keeps_rows_apart(spark, tmp_path):
    rows = [(i, [f"w{i}", f"s{i}", "x", f"w{i}"]) for i in range(300)] + [(300, []), (300, ["s1", "x"])]
    spark.createDataFrame(rows, "id long, tokens array<string>").write.parquet(str(tmp_path / "t"))
    stops = spark.createDataFrame([(f" s{i} ",) for i in range(3000)], "word string")
    kept = S.remove_stopwords(spark.read.parquet(str(tmp_path / "t")), "tokens", stops)
    want = sorted((i, [t for t in tokens if t[0] != "s"]) for i, tokens in rows)
    assert sorted((r["id"], r["tokens"]) for r in kept.collect()) == want


def test_user_word_changes_the_cut(spark):
    text = spark.createDataFrame([(1, "研究生命起源")], "line_id long, value string")
    base, user = lexicon(spark, "研究", "研究生", "生命", "起源"), lexicon(spark, "研究生命")
    words = lambda lex: [r["word"] for r in S.segment_words(text, lex, "smart").orderBy("pos").collect()]
    assert words(base) == ["研究生", "命", "起源"]
    assert words(S.extend_lexicon(base, user)) == ["研究生命", "起源"]


def test_long_run_is_cut_whole(spark):
    text = spark.createDataFrame([(1, "研究生命起源" * 1000)], "line_id long, value string")
    lex = lexicon(spark, "研究", "生命", "起源")
    words = S.segment_words(text, lex, "smart").orderBy("pos")
    assert [r["word"] for r in words.collect()] == ["研究", "生命", "起源"] * 1000


def test_numerals_are_joined_before_they_are_read(spark):
    text = spark.createDataFrame([(1, "共三千五百二十人，千里"), (2, "二〇一九年")], "line_id long, value string")
    words = S.words_and_numbers(text, lexicon(spark, "五百"))
    got = [(r["line_id"], r["word"], r["text"]) for r in words.orderBy("line_id", "pos").collect()]
    assert got == [
        (1, "共", "共"), (1, "三千五百二十", "3520"), (1, "人", "人"), (1, "千", "1000"), (1, "里", "里"),
        (2, "二零一九", "2019"), (2, "年", "年"),
    ]


def test_numeral_values(spark):
    known = {"十": "10", "十二": "12", "一万零三": "10003", "百": "100", "万": "10000", "三亿五千万": "350000000",
             "一千万": "10000000", "二〇一三": "2013"}
    rows = spark.createDataFrame([(k,) for k in known], "w string").select("w", chinese_numeral_digits("w").alias("d"))
    assert {r["w"]: r["d"] for r in rows.collect()} == known


def test_file_names_and_line_ends_come_back_as_written(spark, tmp_path):
    names = ["a b.txt", "100%.txt", "c+d.txt", "é%20.txt"]
    for name in names:
        (tmp_path / name).write_bytes(b"a\r\r\n\nb\r\n c\r")
    (tmp_path / "empty file").write_bytes(b"")
    assert sorted(r["path"] for r in read_whole_files(spark, str(tmp_path)).collect()) == sorted([*names, "empty file"])
    lines = read_text_lines(spark, str(tmp_path)).orderBy("file", "line_no").collect()
    assert [(r["file"], r["value"]) for r in lines] == [(n, v) for n in sorted(names) for v in ("a\r", "", "b", " c")]


def test_thousands_of_small_files_are_read_in_seconds(spark, tmp_path):
    for n in range(3000):
        (tmp_path / f"{n}").write_bytes(b"x" * (n % 2))
    start = time.monotonic()
    texts = [r["text"] for r in read_whole_files(spark, str(tmp_path)).collect()]
    assert time.monotonic() - start < 15
    assert sorted(texts) == [""] * 1500 + ["x"] * 1500
