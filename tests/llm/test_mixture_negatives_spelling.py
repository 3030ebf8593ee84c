"""Source mixtures, hard negatives and spelling variants against plain computations.

All rows here are made up for the tests.
"""

import collections
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import PackedRows, hard_negatives
from tessera.llm.mixture import mix_sources
from tessera.llm.spelling import WordPairs, one_edit_apart, rarest_grams, spelling_variants

ODD_TEXTS = [None, "", " \t\n", "word " * 30_000, "x" * 40_000, "same text", "same text"]


def filled(sizes, weights, words, epochs):
    """Water-filling one source at a time: the one that is first to reach its cap is clamped first."""
    targets, left, free = {}, words, set(sizes)
    while free:
        level = left / (sum(weights[s] for s in free) or 1)
        first = min(free, key=lambda s: epochs * sizes[s] / weights[s])
        if epochs * sizes[first] >= weights[first] * level:
            return targets | {s: weights[s] * level for s in free}
        targets[first] = epochs * sizes[first]
        left -= targets[first]
        free.remove(first)
    return targets


def test_mixture_meets_every_target(spark):
    rnd = random.Random(4)
    texts = [(rnd.choice(["a", "b", "b", "b", "c", None]), "w\v" * rnd.choice([1, 3, 40])) for _ in range(600)]
    texts += [("odd", t) for t in ODD_TEXTS]
    rows = [(k % 550, s, t, 9) for k, (s, t) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(5)
    weights = {"a": 9.0, "b": 1.0, "c": 2.0, None: 4.0, "odd": 1.0}
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    sizes = collections.Counter()
    for source, text in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    words = 1.5 * sum(sizes.values())
    want = filled(sizes, weights, words, 2)

    found = mix_sources(docs, given, share=1.5, max_epochs=2).collect()
    assert len(found) == len(rows) and len({r["target"] for r in found}) == 5
    taken = collections.Counter()
    for r in found:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"], r["target"]] += r["taken"]
    assert sorted(t for _, t in taken) == pytest.approx(sorted(want.values()))
    assert all(abs(n - target) <= 0.5 for (_, target), n in taken.items())
    again = mix_sources(docs.repartition(3), given, share=1.5, max_epochs=2).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))
    other = mix_sources(docs, given, share=1.5, max_epochs=2, seed=1).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, found))


def test_mixture_without_words_or_weights(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "a", "x y"), (None, "b", "z")], "doc_id long, source string, text string")
    weights = spark.createDataFrame([("a", 0.0)], "source string, weight double")
    assert {r["taken"] for r in mix_sources(docs, weights).collect()} == {0}
    assert mix_sources(docs.limit(0), weights).count() == 0
    full = mix_sources(docs, spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double"), share=9.0)
    assert all(r["taken"] == 2 * r["size"] for r in full.collect())


@pytest.mark.parametrize("spread", [3, 300, 70_000, 10**9])
def test_packed_products_are_exact(spread):
    rng = np.random.default_rng(1)
    rows = rng.integers(-spread, spread // 3, (23, 12)).astype(float)
    anchors = rng.integers(-spread // 2, spread, (5, 12)).astype(float)
    if spread == 10**9:
        rows[:, 3:] = 0
    packed = PackedRows(rows, anchors.min(), anchors.max())
    want = [[sum(int(x) * int(y) for x, y in zip(a, r, strict=True)) for r in rows] for a in anchors]
    assert packed.products(anchors).tolist() == want


def test_hard_negatives_equal_a_full_comparison(spark):
    rnd = random.Random(2)
    rows = [(k, [rnd.gauss(0.1, 0.3) for _ in range(6)], rnd.randrange(3), 0) for k in range(260)]
    rows += [(k, rows[7][1], k % 3, 0) for k in range(300, 340)]
    rows += [(20, rows[20][1], rows[20][2], 0), (60, [0.5] * 4, 1, 0), (80, [], 1, 0)]
    odd = [(400, None, 1, 0), (420, [0.1, None], 1, 0), (440, [float("nan")] * 6, 1, 0), (460, [1.0] * 6, None, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, row int").repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % 20 == 0, shard_rows=50).collect()

    whole = [(k, [int(np.floor(256 * x)) for x in v], label) for k, v, label, _ in rows]
    want = []
    for a, (anchor, v, label) in enumerate(whole):
        if anchor % 20:
            continue
        scored = [(-sum(x * y for x, y in zip(v, w, strict=False)), k, other) for b, (k, w, other) in enumerate(whole) if a != b]
        scored.sort()
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus][:5]
            want += [(anchor, positive, rank, k, -minus, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    assert len(want) > 100
    assert sorted(map(tuple, found)) == sorted(want)
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def edits(word, letters):
    cut = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    return near | {a + c + b[1:] for a, b in cut if b for c in letters}


def test_edit_checks_and_shared_grams():
    words = sorted({"".join(w) for n in (4, 5, 6) for w in itertools.product("abß", repeat=n)} | {"a" * 20, "a" * 21, "a" * 22})
    frequent = {"aa": 9, "ab": 5, "aaa": 4, "^a": 7, "b$": 3, "bab": 2}
    listed = {w: rarest_grams(w, frequent, 4) for w in words}
    pairs = WordPairs(np.array(words, dtype=object))
    place = {w: k for k, w in enumerate(words)}
    for word in random.Random(3).sample(words, 60) + ["a" * 20]:
        near = edits(word, "abß") & set(words) - {word}
        assert {w for w in words if w != word and one_edit_apart(word, w)} == near
        assert all(listed[word] & listed[w] for w in near)
        longer = [place[w] for w in words if w != word and len(w) - len(word) in (0, 1)]
        _, found = pairs.one_edit_apart(np.full(len(longer), place[word]), np.array(longer))
        assert {words[k] for k in found} == {w for w in near if len(w) >= len(word)}


def test_spelling_variants_equal_a_full_comparison(spark):
    rnd = random.Random(5)
    base = ["".join(rnd.choices("abcé", k=rnd.randint(4, 8))) for _ in range(150)]
    pool = base + [rnd.choice(sorted(edits(w, "abcé"))) for w in base for _ in range(2)]
    texts = [" ".join(rnd.choices(pool, weights=range(1, len(pool) + 1), k=60)).title() + "1" for _ in range(120)]
    texts += [*ODD_TEXTS, "x" * 40_000, "x" * 40_000, "x" * 39_999 + " " + "x" * 39_999 + "-" + "x" * 39_999]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, id int").repartition(4)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 5)
    n = {w: c for w, c in n.items() if c >= 3}
    near = {w: [v for v in n if v != w and one_edit_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = [(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n]
    assert sum(f is not None for f in form.values()) > 30
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want)
    assert spelling_variants(docs.limit(0)).count() == 0
