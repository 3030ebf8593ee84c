"""Item sequences and predicted ratings on small rating logs made up for the tests."""

import datetime as dt
import itertools
import math
import random

from tessera.operators import sequences
from tessera.operators.sequences import frequent_sequences

PAIRS = "user_id long, item_id long, rating int, ts timestamp"


def at(seconds):
    return dt.datetime(2020, 1, 1) + dt.timedelta(seconds=seconds)


def followed(users, threshold):
    """Count every ordered choice of items of every user."""
    counts = {}
    for times in users.values():
        for size in range(1, len(times) + 1):
            for items in itertools.permutations(times, size):
                if all(times[a] < times[b] for a, b in itertools.pairwise(items)):
                    counts[items] = counts.get(items, 0) + 1
    return {items: n for items, n in counts.items() if n >= threshold}


def test_sequences_equal_a_count_of_all_orders(spark):
    rnd = random.Random(7)
    # Times are drawn from few values, so that many items of a user share one.
    users = {u: {i: rnd.randint(0, 3) + i // 2 for i in rnd.sample(range(9), rnd.randint(1, 6))} for u in range(60)}
    rows = [(u, i, at(t)) for u, times in users.items() for i, t in times.items()]
    events = spark.createDataFrame([*rows, (None, 1, at(0)), (3, None, at(0)), (4, 5000, None)], "user_id long, item_id long, ts timestamp")
    found = {tuple(r["items"]): r["freq"] for r in frequent_sequences(events, 0.05).collect()}
    assert found == followed(users, math.ceil(60 * 0.05))
    assert max(map(len, found)) >= 3
    assert frequent_sequences(events.limit(0), 0.05).count() == 0


def test_a_user_with_many_items_is_shared_between_tasks(spark):
    rows = [(1, i, at(i)) for i in range(150)] + [(2, i, at(-i)) for i in range(150)]
    events = spark.createDataFrame(rows, "user_id long, item_id long, ts timestamp")
    found = frequent_sequences(events.where("item_id < 90 or user_id = 1"), 1.0)
    assert {(r["size"], r["freq"]) for r in found.collect()} == {(1, 2)} and found.count() == 90


def test_pairs_of_items_are_counted_without_storing_them(spark, monkeypatch):
    stored = []

    def materialize(df, name, store=sequences.materialize):
        table = store(df, name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(sequences, "materialize", materialize)
    rows = [(1, i, at(i)) for i in range(60)] + [(2, i, at(-i)) for i in range(60)]
    found = frequent_sequences(spark.createDataFrame(rows, "user_id long, item_id long, ts timestamp"), 1.0)
    assert found.count() == 60
    assert max(stored) == len(rows)
