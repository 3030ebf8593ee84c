"""Recommendations from pair rules, on users and rules made up for the tests."""

import random

import pytest

from tessera.operators.recommend import user_recommendations

RULES = "antecedent array<string>, consequent array<string>, support double, confidence double, lift double"


def best_unrated(pairs, rules, min_confidence, k):
    """Rank by hand; what an unknown user rated is not held against a recommendation."""
    found = set()
    for user in {u for u, _ in pairs}:
        items = {i for u, i in pairs if u == user}
        scores = {}
        for x, y, confidence in rules:
            if x in items and confidence >= min_confidence and (user is None or y not in items):
                scores[y] = max(confidence, scores.get(y, 0.0))
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
        found |= {(user, rank, item, score) for rank, (item, score) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("min_confidence", [0.3, 0.99])
def test_best_unrated_items_of_every_user(spark, min_confidence):
    rnd = random.Random(5)
    items = [f"i{n}" for n in range(12)]
    rules = [(x, y, rnd.randint(1, 9) / 10) for x in items for y in items if x != y and rnd.random() < 0.4]
    pairs = [(f"u{u}", i) for u in range(40) for i in rnd.sample([*items, "rare", "odd"], rnd.randint(1, 9))]
    pairs += [*pairs[:20], (None, "i1"), (None, "i2"), (None, "i3"), ("u1", None), ("lone", "rare"), ("", "i4")]
    table = spark.createDataFrame([([x], [y], 0.1, c, 1.0) for x, y, c in rules], RULES)
    found = user_recommendations(spark.createDataFrame(pairs, "user_id string, item_id string"), table, min_confidence, 3)
    assert found.columns == ["user_id", "rank", "item_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == best_unrated(pairs, rules, min_confidence, 3) and len(rows) == len(set(rows))


def test_users_move_once_to_be_scored_and_ranked(spark):
    table = spark.createDataFrame([(["a"], ["b"], 0.1, 0.5, 1.0)], RULES)
    found = user_recommendations(spark.createDataFrame([("u", "a")], "user_id string, item_id string"), table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(moves) == 1 and "SortMergeJoin" not in plan, plan
