"""Deep, wide and oddly written pages, many matches in one text, and clashing column names.

All pages, addresses and numbers are made up for the tests.
"""

import random
import time

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tessera.llm.main_text import Node, TreeMatcher, main_texts
from tessera.llm.personal_data import find_personal_data, redact_texts
from tessera.llm.url_aliases import Rule, judge_urls

PAGES = "page_id long, url string, html string"


def texts_of(spark, pages):
    return {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(pages, PAGES)).collect()}


def most_matches(a, b):
    """Simple tree matching as it is defined, with a call for each pair of nodes."""
    if a.tag != b.tag:
        return 0
    best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + most_matches(x, y))
    return 1 + best[-1][-1]


def random_tree(dice, depth):
    node = Node(dice.choice("ab"))
    node.children = [random_tree(dice, depth - 1) for _ in range(dice.randint(0, 4))] if depth else []
    return node


def test_alignment_equals_the_plain_definition():
    dice = random.Random(5)
    for _ in range(200):
        a, b = random_tree(dice, 3), random_tree(dice, 3)
        assert len(TreeMatcher().align(a, b)) == most_matches(a, b)


def test_deep_and_wide_pages(spark):
    deep = "<div>" * 5_000 + "Bottom {}" + "</div>" * 5_000
    wide = [f"Paragraph {n}" for n in range(20_000)]
    pages = [(k, "http://a.io/", deep.format(k)) for k in range(3)]
    pages += [(10, "http://b.io/", "".join(f"<p>{text}</p>" for text in wide))]
    pages += [(10 + k, "http://b.io/", f"<p>One {k}</p><p>Two {k}</p>") for k in range(1, 4)]
    got = texts_of(spark, pages)
    assert [got[k] for k in range(3)] == ["Bottom 0", "Bottom 1", "Bottom 2"]
    assert got[10] == "\n".join(wide) and got[11] == "One 1\nTwo 1"


def test_repeated_headings_stay_and_quotes_in_attributes_end(spark):
    page = "<article><h1>Title {0}</h1><p>Start {0}</p><h2>Background</h2><p title=don't>It's {0}</p><h2>More</h2></article>"
    got = texts_of(spark, [(k, f"http://a.io/{k}", page.format(k)) for k in range(12)])
    assert got == {k: f"Title {k}\nStart {k}\nBackground\nIt's {k}" for k in range(12)}


def test_aliases_by_dot_segments_and_missing_paths(spark):
    pages = [
        (1, "http://a.io/x/y/z", "<link rel=canonical href='../w'>"),
        (2, "http://a.io/x/w", "<link rel=canonical href='http://b.net'>"),
        (3, "http://c.io", "<link rel=canonical href='http://a.io/x/./w'>"),
        (4, "http://c.io/", ""), (5, "http://c.io/other/..", ""), (6, "http://c.io/other", ""),
    ]
    got = judge_urls(spark.createDataFrame(pages, PAGES), [Rule("block", "net", "/")]).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == dict.fromkeys(range(1, 6), "block") | {6: "allow"}
    assert {r["page_id"]: r["path"] for r in got}[3] == ""


def test_time_for_many_matches_in_one_text(spark):
    def seconds(n):
        rows = spark.createDataFrame([(1, " ".join(f"é{k} u{k}@a.io" for k in range(n)))], "doc_id long, text string")
        start = time.monotonic()
        spans = find_personal_data(rows).first()["base"]
        taken = time.monotonic() - start
        assert len(spans) == n and [(s["start"], s["stop"]) for s in spans[:2]] == [(3, 10), (14, 21)]
        return taken

    seconds(100)
    assert seconds(20_000) < 3 * seconds(10_000) + 5


def test_columns_with_the_names_of_inner_steps_stay(spark):
    names = ["row", "doc", "spans", "_spans", "found", "text_key", "_text_key", "_discovered", "component_id"]
    rows = spark.createDataFrame([(k, f"Words {k % 2} to a@b.io again", *names) for k in range(4)], ["doc_id", "text", *names])
    for result in (drop_near_duplicates(spark, rows, ""), redact_texts(rows)):
        assert result.columns == rows.columns
        assert {tuple(r) for r in result.select(names).collect()} == {tuple(names)}
    assert drop_near_duplicates(spark, rows, "").where(F.col("doc_id") > 1).isEmpty()
    assert {r["text"] for r in redact_texts(rows).collect()} == {f"Words {k} to [EMAIL] again" for k in (0, 1)}
