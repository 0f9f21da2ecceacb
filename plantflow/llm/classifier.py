"""Sparse multinomial logistic regression on hashed text features.

Each shard of a labelled sample is fitted in its own task by
follow-the-regularised-leader with elastic-net penalties; the shards' weights
are averaged.  One shard is held back to calibrate the probabilities with a
temperature.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = 8


@dataclass(frozen=True)
class Model:
    labels: list[str]
    weights: np.ndarray  # a row for each feature, the last one for the bias; a column for each label
    temperature: float = 1.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        """Of each label, from summed weights (a row for each text), the bias not yet added."""
        return softmax((logits + self.weights[-1]) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(-1, keepdims=True, initial=-np.inf))
    return odds / odds.sum(-1, keepdims=True)


def sampled(rows: DataFrame, label: str, most: int) -> tuple[DataFrame, dict[str, float]]:
    """About `most` different labelled rows, as evenly over the labels as their counts allow.

    Also returns each label, in order, with how many of its rows stand for one in the sample.
    Rows are chosen by the hash of all their columns, so that reruns choose the same ones.  Copies of
    a row are one row here, however many there are.
    """
    labelled, content = rows.filter(F.col(label).isNotNull()), F.xxhash64(*rows.columns)
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.approx_count_distinct(content, 0.02).alias("n")).collect()}
    if not counts:
        return rows.limit(0), {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / len(counts) / n))])
    chance = F.pmod(content, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.filter(chance < share[F.col(label)]).distinct(), {k: max(1.0, counts[k] * len(counts) / most) for k in sorted(counts)}


def _fit_shard(features: int, classes: int, epochs: int, rate: float, l1: float, l2: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "order"]).sort_values("order", kind="stable")
        lean, seen = (np.zeros((features + 1, classes)) for _ in range(2))

        def weights(at: np.ndarray) -> np.ndarray:
            z = lean[at]
            return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(seen[at])) / rate + l2), 0.0)

        for _ in range(epochs):
            for label, at, x in zip(rows["label"], rows["at"], rows["x"], strict=True):
                at, x = np.append(at, features), np.append(x, 1.0)
                w = weights(at)
                error = softmax(x @ w)
                error[label] -= 1
                slope = np.outer(x, error)
                before, now = seen[at], seen[at] + slope**2
                lean[at] += slope - (np.sqrt(now) - np.sqrt(before)) / rate * w
                seen[at] = now
        fitted = weights(np.arange(features + 1)).ravel()
        where = np.flatnonzero(fitted)
        return pd.DataFrame({"at": [where.astype(np.int64).tobytes()], "weight": [fitted[where].tobytes()]})

    return fit


def fit(sample: DataFrame, labels: list[str], features: int, *, epochs: int = 3, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> Model:
    """Fit a model to a bounded sample: label int, at array<int> (distinct features), x array<double>, order long."""
    shard = F.pmod(F.xxhash64("order"), F.lit(SHARDS)).cast("int")
    sample = sample.withColumn("shard", shard)
    weights = np.zeros((features + 1) * len(labels))
    shards = (sample.filter("shard > 0").groupBy("shard")
              .applyInPandas(_fit_shard(features, len(labels), epochs, rate, l1, l2), "at binary, weight binary").collect())
    for one in shards:
        weights[np.frombuffer(one["at"], dtype=np.int64)] += np.frombuffer(one["weight"]) / len(shards)
    weights = weights.reshape(features + 1, len(labels))

    def logits(batches):
        for rows in batches:
            sums = [(x @ weights[at] + weights[-1]).tolist() for at, x in zip(rows["at"], rows["x"], strict=True)]
            yield pd.DataFrame({"label": rows["label"], "logits": sums})

    held = sample.filter("shard = 0").select("label", "at", "x").mapInPandas(logits, "label int, logits array<double>").toPandas()
    return Model(labels, weights, temperature(held["label"].to_numpy(), held["logits"]) if len(held) else 1.0)


def temperature(labels: np.ndarray, logits: pd.Series) -> float:
    """The factor by which dividing the logits makes the true labels likeliest."""
    logits = np.stack(logits.to_numpy())
    tried = np.geomspace(0.05, 20, 121)
    losses = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])
