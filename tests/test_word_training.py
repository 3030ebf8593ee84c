"""Word vectors trained without a vocabulary on the driver."""

import numpy as np
import pytest
from tessera.operators import word_training


@pytest.fixture(scope="module")
def topics(spark):
    """Made-up sentences for the test: each takes its words from one of two topics, and from common ones."""
    random = np.random.default_rng(0)
    rows = [
        (k, [f"t{k % 2}_{random.integers(30)}" if random.random() < 0.7 else f"c{random.integers(20)}" for _ in range(10)])
        for k in range(6000)
    ]
    return spark.createDataFrame([*rows, (6000, None), (6001, [])], "id long, tokens array<string>")


def test_words_of_one_topic_are_nearest(topics):
    trained = word_training.train_word_vectors(topics, "id", vector_size=20, num_partitions=2)
    vectors = {r["word"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in trained.collect()}
    assert len(vectors) == 80
    for word in [w for w in vectors if w.startswith("t")]:
        near = sorted((w for w in vectors if w[0] == "t" and w != word), key=lambda w: -(vectors[w] @ vectors[word]))
        assert sum(w[:2] == word[:2] for w in near[:10]) >= 9
    again = word_training.train_word_vectors(topics, "id", vector_size=20, num_partitions=2).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, trained.collect()))
