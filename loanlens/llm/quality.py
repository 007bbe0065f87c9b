"""Quality classifier with hierarchical empirical Bayes.

A logistic model reads the evidence of each document from its own text.  How
good the documents of a host, and of a path on that host, are on the whole
shifts the odds: every path starts from its host's rate and every host from the global
rate, and each moves away from it only as far as its number of documents
supports.  How far is learned from how much the rates differ between sites.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.common import body, materialise

#: Labelled documents that the model is fitted on at most, taken in order of a hash.
MAX_LABELLED = 50_000
_RATE_EDGE = 1e-4


def features(text: str) -> list[float]:
    """Style of a text: its character classes, word lengths and repetitions."""
    words = text.split()
    count = max(len(words), 1)
    kinds = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size = max(int(kinds.sum()), 1)
    upper, lower, digit = kinds[65:91].sum(), kinds[97:123].sum() + kinds[128:].sum(), kinds[48:58].sum()
    marks = kinds[33:127].sum() - upper - kinds[97:123].sum() - digit
    ends = kinds[44] + kinds[46]
    return [
        1.0,
        upper / size,
        digit / size,
        (marks - ends) / size,
        ends / count,
        min(10.0, (marks - ends) / count),
        upper / max(upper + lower, 1),
        sum(map(eq, words, words[1:])) / count,
        1 - len(set(words)) / count,
        np.log1p(count) / 10,
        min(20.0, size / count) / 10,
    ]


def fit(features_of: np.ndarray, good: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic weights by Newton's method."""
    weights = np.zeros(features_of.shape[1])
    for _ in range(steps):
        rate = 1 / (1 + np.exp(-np.clip(features_of @ weights, -30, 30)))
        slope = features_of.T @ (good - rate) - ridge * weights
        curve = (features_of * (rate * (1 - rate))[:, None]).T @ features_of + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> np.ndarray:
    """Fit the document model on at most ``MAX_LABELLED`` labelled rows.

    Only their features reach the driver.  Without labelled rows every document counts as even odds.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("good"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )

    @F.pandas_udf("array<double>")
    def read(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    rows = docs.select(F.col(doc_id).alias("doc_id"), body(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = rows.select(read("text").alias("features"), "good").toPandas()
    if sample.empty:
        return np.zeros(len(features("")))
    return fit(np.stack(sample["features"].to_numpy()), sample["good"].to_numpy(float))


def evidence(text: Column, weights: np.ndarray) -> Column:
    """Log odds that a text is good, from the text alone."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(np.dot(features(t), weights)) for t in texts], dtype=float)

    return of(text)


def _log_odds(rate: Column) -> Column:
    safe = F.greatest(F.lit(_RATE_EDGE), F.least(F.lit(1 - _RATE_EDGE), rate))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame) -> float:
    """Documents that a parent's rate is worth, by the method of moments over (n, good, parent)."""
    apart = F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("parent")) ** 2)
    chance = F.sum(F.col("parent") * (1 - F.col("parent")))
    excess = F.sum(F.col("n") * F.col("parent") * (1 - F.col("parent")))
    row = groups.agg(apart.alias("apart"), chance.alias("chance"), excess.alias("excess")).first()
    if not row["excess"]:
        return 1e6
    share = max(1e-6, (row["apart"] - row["chance"]) / row["excess"])
    return float(max(1.0, 1 / share - 1))


def site_shifts(scored: DataFrame) -> DataFrame:
    """``host, path, shift``: what a document's site adds to its log odds.

    ``scored`` has ``host``, ``path`` and ``rate``, each document's own probability.
    """
    paths = materialise(
        scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("rate").alias("good")), "paths"
    )
    total = paths.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = total["good"] / total["n"] if total["n"] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumn("parent", F.lit(overall))
    strength = _strength(hosts)
    host_rate = (F.col("good") + strength * F.col("parent")) / (F.col("n") + strength)
    paths = materialise(paths.join(hosts.select("host", host_rate.alias("parent")), "host"), "path-parents")
    strength = _strength(paths)
    path_rate = (F.col("good") + strength * F.col("parent")) / (F.col("n") + strength)
    return materialise(
        paths.select("host", "path", (_log_odds(path_rate) - _log_odds(F.lit(overall))).alias("shift")), "shifts"
    )


def classify(
    docs: DataFrame,
    weights: np.ndarray,
    host: str = "source",
    path: str = "lang",
    text: str = "text",
    threshold: float = 0.5,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of ``docs`` with ``quality_score`` (0 to 1) and ``is_good``; columns of these names are replaced.

    A null text counts as empty; rows with no host or path form a site of their own.  The texts are read once: the rows
    are written with their evidence, so name the ``columns`` to keep (default: all) if the text is not needed again.
    """
    others = [c for c in columns or docs.columns if c not in ("quality_score", "is_good")]
    site = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "host"), (path, "path"))]
    scored = materialise(
        docs.select(F.struct(*others).alias("row"), *site, evidence(body(text), weights).alias("evidence")), "evidence"
    )
    rate = 1 / (1 + F.exp(-F.col("evidence")))
    shifts = site_shifts(scored.select("host", "path", rate.alias("rate")))
    score = 1 / (1 + F.exp(-(F.col("evidence") + F.col("shift"))))
    return scored.join(shifts, ["host", "path"]).select(
        *(F.col(f"row.`{c}`") for c in others),
        score.alias("quality_score"),
        (score >= threshold).alias("is_good"),
    )
