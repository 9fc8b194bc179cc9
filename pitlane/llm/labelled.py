"""Bounded, repeatable samples of labelled documents to fit classifiers on, and their calibration."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` (0 or 1) and ``half`` (0 or 1) of up to ``rows`` documents a class.

    The documents with the smallest hashes are taken, so the choice doesn't depend on how tables are
    stored. Their ids are bounded by ``rows`` and can be broadcast: no text is shuffled.
    """
    keyed = labels.select(F.col("doc_id").alias("_doc"), F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("_order")).where("_doc is not null").distinct()
    chosen = reduce(DataFrame.unionByName, (keyed.where(F.col("label") == x).orderBy("_order", "_doc").limit(rows) for x in (0, 1)))
    half = F.pmod(F.shiftright("_order", 8), F.lit(2)).cast("int").alias("half")
    joined = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc"))
    return joined.select("doc_id", "text", "label", half)


def fit_logistic(values: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (intercept last) on the columns of ``values``, by Newton's method.

    Without examples of both classes the weights are zero but for the intercept.
    """
    x = np.column_stack([values, np.ones(len(labels))]).astype(float)
    w = np.zeros(x.shape[1])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    w[-1] = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return w
    ridge = np.full(len(w), penalty * len(labels))
    ridge[-1] = 1e-9
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge + 1e-9), x.T @ (labels - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
