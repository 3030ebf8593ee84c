"""Backtested recommendations, split news posts and new words, on input made up for the tests."""

import math
import random
from collections import Counter

import pytest

from tessera.operators.new_words import new_words
from tessera.operators.posts import split_posts


def test_posts_without_quotes_and_signature(spark):
    posts = [
        (1, "From: Ann\r\nSUBJECT: One\r\n\t two \r\nsubject: x\r\n\r\nHi\r\n > old\r\n|> older\r\n\r\nBye\r\n-- \r\nAnn\r\n"),
        (2, "Well: this is no header\nbecause of this line\n\n-- \nkept\n-- \ngone"),
        (3, "From: only a header\nOrganization:\n"), (4, ""), (5, None), (6, "\nFrom: body\n\n"),
    ]
    found = split_posts(spark.createDataFrame(posts, "path int, content string"))
    assert found.columns == ["path", "sender", "subject", "organization", "quoted_lines", "text"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {
        1: ("Ann", "One two", None, 2, "Hi\n\nBye"),
        2: (None, None, None, 0, "Well: this is no header\nbecause of this line\n\n-- \nkept"),
        3: ("only a header", None, "", 0, ""), 4: (None, None, None, 0, ""), 5: (None, None, None, 0, ""),
        6: (None, None, None, 0, "\nFrom: body\n"),
    }


def words_by_definition(runs, lexicon, freq, cohesion, freedom):
    count, before, after = Counter(), {}, {}
    for r, run in enumerate(runs):
        for i in range(len(run)):
            for j in range(i + 1, min(i + 7, len(run)) + 1):
                s = run[i:j]
                count[s] += 1
                before.setdefault(s, Counter())[run[i - 1] if i else (r, "start")] += 1
                after.setdefault(s, Counter())[run[j] if j < len(run) else (r, "end")] += 1
    total = sum(map(len, runs))
    entropy = lambda c: -sum(n / c.total() * math.log(n / c.total()) for n in c.values())
    found = {}
    for s, n in count.items():
        if len(s) > 1 and n >= freq and s not in lexicon:
            close = min(math.log(n * total / (count[s[:k]] * count[s[k:]])) for k in range(1, len(s)))
            free = min(entropy(before[s]), entropy(after[s]))
            if close >= cohesion and free >= freedom:
                found[s] = (n, pytest.approx(close), pytest.approx(free))
    return found


def test_new_words_equal_their_definition(spark):
    dice = random.Random(2)
    letters, coined = "天地人和山水火木金土日月", ["龙虎豹", "风云", "花鸟鱼虫", "雷电"]
    runs = ["".join(dice.choice([*letters, *coined]) for _ in range(dice.randint(1, 12))) for _ in range(400)]
    texts = [(f"x {a}, {b}\n",) for a, b in zip(runs[::2], runs[1::2], strict=True)] + [(None,), ("",), ("plain",)]
    lexicon = spark.createDataFrame([("雷电",), ("雷电",), (None,)], "word string")
    found = new_words(spark.createDataFrame(texts, "value string"), lexicon, min_cohesion=1.5)
    got = {r["word"]: (r["freq"], r["cohesion"], r["freedom"]) for r in found.collect()}
    assert got == words_by_definition(runs, {"雷电"}, 10, 1.5, 1.0)
    assert {"龙虎豹", "风云", "花鸟鱼虫"} <= set(got) and "雷电" not in got
