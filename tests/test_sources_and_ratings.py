"""Rating validation, keyed upserts, file readers and streaming restarts."""

import datetime as dt
import os
from tessera.sources.files import doc_ids_from_paths, read_text_lines, read_whole_files
from tessera.streaming.jobs import (
    TOKEN_COUNT_SCHEMA,
    USER_BASKET_SCHEMA,
    running_token_counts,
    running_user_baskets,
)
from tessera.streaming.running import latest_rows, run_updates, stream_table

RAW = "user_id string, item_id string, rating string, timestamp string"


def test_lines_of_a_file_read_in_many_blocks(spark, tmp_path):
    texts = {
        "big": "".join(f"line {k}{'x' * (k % 50)}\n" for k in range(3000)),
        "sub/wide": "\n\na\r\n" + "y" * 5000 + "\n" + "\r\n" * 300 + "end",
    }
    (tmp_path / "sub").mkdir()
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {
        (name, k, line.removesuffix("\r"))
        for name, text in texts.items() for k, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    }
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        lines = read_text_lines(spark, str(tmp_path))
        rows = [tuple(r) for r in lines.collect()]
        assert lines.rdd.getNumPartitions() > 20
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert set(rows) == want and len(rows) == len(want)


def test_whole_files_and_lines(spark, tmp_path):
    root = tmp_path / "tree"
    (root / "corpus" / "g1").mkdir(parents=True)
    (root / "corpus" / "g2").mkdir(parents=True)
    # Made-up file contents for the test (a header-style post, an empty file, CRLF).
    files = {
        "corpus/g1/100": "From: a\r\n\r\nbody line\r\n",
        "corpus/g1/README-1": "x",
        "corpus/g2/007": "",
        "corpus/g2/8.bak": "中文\n\nend",
    }
    for rel, content in files.items():
        with open(root / rel, "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    whole = {r["path"]: r["text"] for r in read_whole_files(spark, str(root)).collect()}
    assert whole == files
    accepted, quarantine = doc_ids_from_paths(read_whole_files(spark, str(root)))
    assert {r["path"]: r["doc_id"] for r in accepted.collect()} == {"corpus/g1/100": 100, "corpus/g2/007": 7}
    assert quarantine.count() == 2
    lines = sorted(tuple(r) for r in read_text_lines(spark, str(root)).collect())
    assert ("corpus/g1/100", 1, "From: a") in lines
    assert ("corpus/g1/100", 2, "") in lines
    assert ("corpus/g2/8.bak", 2, "") in lines
    assert ("corpus/g2/8.bak", 3, "end") in lines
    assert len([r for r in lines if r[0] == "corpus/g1/100"]) == 3


def test_streaming_token_counts_restart(spark, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    schema = "line_id long, value string"
    spark.createDataFrame([(1, "a b a"), (2, "B c")], schema).coalesce(1).write.parquet(str(src / "p1"))
    lines_schema = spark.read.parquet(str(src / "p1")).schema
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    run_updates(running_token_counts(stream_table(spark, str(src / "p1"), lines_schema)), sink, ck)
    first = {r["token"]: (r["occurrences"], r["lines"]) for r in latest_rows(spark, sink, ["token"], TOKEN_COUNT_SCHEMA).collect()}
    assert first == {"a": (2, 1), "b": (2, 2), "c": (1, 1)}
    # Restart with the same checkpoint: nothing is counted twice.
    run_updates(running_token_counts(stream_table(spark, str(src / "p1"), lines_schema)), sink, ck)
    again = {r["token"]: (r["occurrences"], r["lines"]) for r in latest_rows(spark, sink, ["token"], TOKEN_COUNT_SCHEMA).collect()}
    assert again == first
    # New lines arrive while the stream is down: the kept state goes on.
    spark.createDataFrame([(3, "b d")], schema).coalesce(1).write.mode("append").parquet(str(src / "p1"))
    run_updates(running_token_counts(stream_table(spark, str(src / "p1"), lines_schema)), sink, ck)
    later = {r["token"]: (r["occurrences"], r["lines"]) for r in latest_rows(spark, sink, ["token"], TOKEN_COUNT_SCHEMA).collect()}
    assert later == {"a": (2, 1), "b": (3, 3), "c": (1, 1), "d": (1, 1)}


def test_streaming_user_baskets_in_batches(spark, tmp_path):
    src = tmp_path / "ratings"
    src.mkdir()
    # Made-up rating rows for the test, one with padding and one with no user.
    rows = [(" 1", "a", "5", "1"), ("1", "b\t", "4", "2"), ("2", "a", "1", "3"), ("1", "a", "2", "4"), ("", "z", "1", "1")]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], RAW).coalesce(1).write.parquet(str(src / f"part{i}"))
    folder = tmp_path / "flat"
    folder.mkdir()
    for i in range(len(rows)):
        part = [f for f in os.listdir(src / f"part{i}") if f.endswith(".parquet")][0]
        os.link(src / f"part{i}" / part, folder / f"r{i}.parquet")
    schema = spark.read.parquet(str(folder)).schema
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    run_updates(running_user_baskets(stream_table(spark, str(folder), schema, max_files_per_trigger=2)), sink, ck)
    got = {r["user_id"]: (r["items"], r["n_items"]) for r in latest_rows(spark, sink, ["user_id"], USER_BASKET_SCHEMA).collect()}
    assert got == {"1": (["a", "b"], 2), "2": (["a"], 1)}
