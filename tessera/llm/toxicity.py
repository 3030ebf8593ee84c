"""Severity of toxic language by cumulative-link ordinal regression on sparse text features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

_WORD = re.compile(r"[^\W\d_]+")
_SHORTEST, _LONGEST = 3, 10


def word_features(word: str) -> set[str]:
    """A word and its beginnings of 3 to 10 letters, so that word families share features."""
    return {word, *(word[:n] for n in range(_SHORTEST, min(len(word), _LONGEST + 1)))}


@dataclass(frozen=True)
class SeverityModel:
    """Shared feature weights and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceed(self, totals: np.ndarray) -> np.ndarray:
        """The chance that the grade is beyond each threshold, a row per total."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - totals[:, None], -500, 500)))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
    ridge: float = 1.0, steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of ``P(grade > k) = sigmoid(x @ w - threshold[k])``.

    ``x`` is given by the places of its ones. The penalised likelihood is followed uphill
    with Adam; thresholds stay ordered as their differences are exponentials.
    """
    cuts = int(grades.max(initial=1))
    w = np.zeros(n_features)
    # The first threshold, then the logarithms of the gaps between the thresholds.
    t = np.r_[1.0, np.zeros(cuts - 1)]
    moments = [np.zeros(n_features + cuts), np.zeros(n_features + cuts)]
    for step in range(1, steps + 1):
        gaps = np.exp(t[1:])
        theta = t[0] + np.r_[0.0, np.cumsum(gaps)]
        total = np.bincount(rows, w[columns], minlength=len(grades))
        above = 1 / (1 + np.exp(np.clip(theta - total[:, None], -50, 50)))
        bounded = np.c_[np.ones(len(grades)), above, np.zeros(len(grades))]
        slope = bounded * (1 - bounded)
        at = np.arange(len(grades))
        chance = np.maximum(bounded[at, grades] - bounded[at, grades + 1], 1e-12)
        by_total = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_theta = np.zeros((len(grades), cuts + 2))
        by_theta[at, grades] -= slope[at, grades] / chance
        by_theta[at, grades + 1] += slope[at, grades + 1] / chance
        by_theta = by_theta[:, 1:-1].sum(axis=0)
        by_t = np.r_[by_theta.sum(), [by_theta[k:].sum() * g for k, g in enumerate(gaps, 1)]]
        slope_w = np.bincount(columns, by_total[rows], minlength=n_features) - ridge * w
        ahead = np.r_[slope_w, by_t] / len(grades)
        moments[0] = 0.9 * moments[0] + 0.1 * ahead
        moments[1] = 0.99 * moments[1] + 0.01 * ahead**2
        rate = 0.1 * (1 - step / (steps + 1))
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        w, t = w + move[:n_features], t + move[n_features:]
    return w, t[0] + np.r_[0.0, np.cumsum(np.exp(t[1:]))]


def learn_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    sample_docs: int = 20_000,
    n_features: int = 4096,
    ridge: float = 1.0,
) -> SeverityModel:
    """Fit the model on about ``sample_docs`` labelled documents, equal texts counted once.

    Labels tell toxic (1) from clean (0). Grades are 0 for clean and, for toxic texts, 1 or
    2: the half that holds more toxic features for its length is graded 2. The features are
    the ``n_features`` words and word beginnings whose share of texts differs most between
    toxic and clean ones. Without labelled rows of both kinds the model finds all clean.
    """
    labels = labels.where(F.col(toxic_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(toxic_col) > 0).cast("int").alias("toxic")
    )
    share = sample_docs / max(1, labels.count())
    sample = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded by sample_docs, so it is sent to the documents.
    rows = stored(
        texts.join(F.broadcast(sample), "id")
        .groupBy(F.xxhash64("text").alias("key"))
        .agg(F.max("toxic").alias("toxic"), F.any_value("text").alias("text")),
        "toxicity-sample",
    )

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: dict[str, list[int]] = {}
            for toxic, text in zip(frame["toxic"], frame["text"], strict=True):
                words = set(_WORD.findall((text or "").lower()))
                for feature in set().union(*map(word_features, words)):
                    counts.setdefault(feature, [0, 0])[toxic] += 1
            yield pd.DataFrame(
                [(f, *n) for f, n in counts.items()], columns=["feature", "clean", "toxic"]
            )

    kinds = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return SeverityModel({}, (20.0, 21.0))
    in_toxic, in_clean = F.col("toxic") / kinds[1], F.col("clean") / kinds[0]
    both = (F.col("toxic") + F.col("clean")) / (kinds[0] + kinds[1])
    contrast = (in_toxic - in_clean) / F.sqrt(both * (1 - both) + 1e-9)
    chosen = (
        rows.mapInPandas(features, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic >= 5")
        .orderBy(F.desc(F.abs(contrast)), "feature")
        .limit(n_features)
        .toPandas()
    )
    place = {f: k for k, f in enumerate(chosen["feature"])}
    marker = (chosen["toxic"] > 9 * chosen["clean"]).to_numpy()

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for toxic, text in zip(frame["toxic"], frame["text"], strict=True):
                words = set(_WORD.findall((text or "").lower()))
                at = {place[f] for w in words for f in word_features(w) if f in place}
                found.append((toxic, len(words), sorted(at)))
            yield pd.DataFrame(found, columns=["toxic", "words", "places"])

    data = rows.mapInPandas(places, "toxic int, words long, places array<int>").toPandas()
    sizes = data["places"].map(len).to_numpy()
    columns = np.concatenate([np.asarray(p, dtype=np.int64) for p in data["places"]])
    at = np.repeat(np.arange(len(data)), sizes)
    toxic = data["toxic"].to_numpy()
    dense = np.bincount(at, marker[columns], minlength=len(data)) / (data["words"].to_numpy() + 1)
    grades = toxic * (1 + (dense > np.median(dense[toxic == 1])))
    weights, thresholds = fit_ordinal(at, columns, grades, len(place), ridge)
    return SeverityModel(
        {f: float(weights[k]) for f, k in place.items()}, tuple(map(float, thresholds))
    )


def toxic_severity(text: Column | str, model: SeverityModel, reject_at: float = 0.2) -> Column:
    """``severity`` (expected grade), ``toxic_score`` and ``rejected`` of a text, as a struct.

    ``toxic_score`` is the chance of any grade above clean; ``rejected`` when it reaches
    ``reject_at``. The whole text is read. A null text, or one without words, has no
    features and is judged by the thresholds alone: clean.
    """

    class Weights(dict):
        """What each distinct word adds: its features with a weight, mostly none."""

        def __missing__(self, word: str) -> tuple[str, ...]:
            found = tuple(f for f in word_features(word) if f in model.weights)
            if len(self) < 200_000:
                self[word] = found
            return found

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Weights()
        for texts in batches:
            totals = np.zeros(len(texts))
            for k, text in enumerate(texts):
                words = set(_WORD.findall((text or "").lower()))
                found = set().union(*filter(None, map(known.__getitem__, words)))
                totals[k] = sum(map(model.weights.__getitem__, sorted(found)))
            above = model.exceed(totals)
            yield pd.DataFrame(
                {
                    "severity": above.sum(axis=1),
                    "toxic_score": above[:, 0],
                    "rejected": above[:, 0] >= reject_at,
                }
            )

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(judge, "severity double, toxic_score double, rejected boolean")(text)
