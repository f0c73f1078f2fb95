"""Quality scores learned from preferences between pairs of documents (Bradley-Terry).

Of two labelled documents, one good and one poor, the good one should score higher. The chance of
that is the logistic function of the difference of their scores, and a score is a weighted sum of
features, so the weights follow from a logistic regression on feature differences. A quantile of the
scores of all labelled documents then divides good from poor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscreen.llm.staging import running_total, staged
from cohortscreen.operators.quantiles import lower_quantile

PREFERRED, OTHER = 1, 0
STEPS = 1_000_000  # the threshold is exact to one part of so many


def text_features(text: str | None) -> np.ndarray:
    """What a whole text looks like: its characters, words and lines. A null text is an empty one."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.bincount(raw, minlength=256)
    share = np.sqrt(counts[:128] / max(1, len(raw)))  # ASCII; the rest is one share for all scripts
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
    shape = [
        counts[128:].sum() / max(1, len(raw)),
        counts[65:91].sum() / max(1, counts[65:91].sum() + counts[97:123].sum()),
        np.log1p(len(words)),
        np.log1p(len(raw) / max(1, len(words))),
        len(set(words)) / max(1, len(words)) * np.log1p(len(words)) / 10,
        len(set(lines)) / max(1, len(lines)),
        float(len(words) < 50),
    ]
    return np.concatenate([share, shape]).astype(np.float32)


def with_features(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The key and the ``features`` of every document."""
    kind = documents.schema[key].dataType.simpleString()

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "features": [text_features(t) for t in batch[text]]})

    return documents.select(key, text).mapInPandas(measured, f"`{key}` {kind}, features array<float>")


def preference_pairs(examples: DataFrame, counts: dict[int, int], key: str, least: int = 30_000) -> DataFrame:
    """Pairs of a preferred and another document: their feature differences, and whether the first is preferred.

    ``counts`` holds the number of ``examples`` of either kind. All of them take part: each of the more
    frequent kind meets the next ones of the other kind in turn, as many as ``least`` pairs need, one at
    least. Every second pair is turned round, so that both outcomes occur.
    """
    many, few = (PREFERRED, OTHER) if counts[PREFERRED] >= counts[OTHER] else (OTHER, PREFERRED)
    rivals = max(1, -(-least // counts[many]))
    numbered = running_total(examples, ["_label"], key, F.lit(1), "_number")
    turns = F.sequence(F.col("_number") * rivals, F.col("_number") * rivals + (rivals - 1))
    ones = numbered.filter(F.col("_label") == many).select(F.col("features").alias("_one"), F.explode(turns).alias("_turn"))
    others = numbered.filter(F.col("_label") == few).select(F.col("features").alias("_other"), F.col("_number").alias("_rival"))
    pairs = ones.withColumn("_rival", F.col("_turn") % counts[few]).join(others, "_rival")
    sign = F.when(F.col("_turn") % 2 == 0, 1.0).otherwise(-1.0)
    ahead = F.zip_with("_one", "_other", lambda a, b: (a.cast("double") - b) * sign)
    return pairs.select(
        array_to_vector(ahead).alias("features"), (sign == (1.0 if many == PREFERRED else -1.0)).cast("double").alias("label")
    )


def fit(examples: DataFrame, counts: dict[int, int], key: str) -> np.ndarray:
    """The weight of each feature in a score, learned from all ``examples``."""
    # The small amount added keeps features that hardly vary from weighing much.
    spread = examples.select(Summarizer.std(array_to_vector("features"))).first()[0].toArray() + 1e-3
    pairs = staged(preference_pairs(examples, counts, key), "ranking-pairs")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(1 / spread), inputCol="features", outputCol="scaled").transform(pairs)
    learner = LogisticRegression(
        featuresCol="scaled", fitIntercept=False, standardization=False, regParam=1e-3, maxIter=50, tol=1e-4
    )
    return learner.fit(scaled).coefficients.toArray() / spread


def _weighted_sum(weights: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def total(features: pd.Series) -> pd.Series:
        return pd.Series(np.array(features.tolist(), float).reshape(-1, len(weights)) @ weights)

    return total("features")


def _threshold(steps: DataFrame, counts: dict[int, int]) -> float:
    """The score with as many labelled documents below it as are poor, between the two next to it."""
    poor, rows = counts[OTHER], sum(counts.values())
    low, high = (lower_quantile(steps, [], F.col("_step"), (i + 0.5) / rows).first()["value"] for i in (poor - 1, poor))
    return (low + (high - low) * counts[PREFERRED] / rows) / STEPS


def score_documents(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """Add to each document's key its ``score``, 0 to 1, and ``predicted``: 1 from a score of 0.5.

    ``labels`` holds the rows to learn from, all of them; those with a null label teach nothing. A
    document labelled repeatedly counts as often. Without rows of both kinds there is nothing to
    prefer, and every document scores one half.
    """
    rows = staged(with_features(documents, key, text), "ranking-features")
    known = labels.filter(F.col(label).isin(PREFERRED, OTHER)).select(key, F.col(label).cast("int").alias("_label"))
    examples = staged(rows.join(known, key), "ranking-examples")
    counts = {r["_label"]: r["count"] for r in examples.groupBy("_label").count().collect()}
    if len(counts) < 2:
        score = F.lit(0.5)
    else:
        total = _weighted_sum(fit(examples, counts, key))
        threshold = _threshold(examples.select(F.round(total * STEPS).cast("long").alias("_step")), counts)
        score = 1 / (1 + F.exp(threshold - total))
    return rows.select(key, score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
