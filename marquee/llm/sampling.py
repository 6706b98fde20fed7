"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, rows_per_class: int) -> tuple[DataFrame, dict]:
    """About ``rows_per_class`` rows of each value of ``label`` (all, where there are
    fewer), and how many rows each value has.

    Rows are chosen by a hash of ``doc_id``, so the sample is the same in every
    run.  ``rows`` holds few distinct labels.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    chosen = F.lit(False)
    for value, n in counts.items():
        bound = (1 << 30) if n <= rows_per_class else int((1 << 30) * rows_per_class / n)
        chosen = chosen | ((F.col(label) == F.lit(value)) & (place < bound))
    return rows.filter(chosen), counts


def logistic_fit(x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None,
                 penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients of a penalized logistic regression by Newton's method; the last
    column of ``x`` is the constant and bears no penalty."""
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.ones(len(y)) if weights is None else weights
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (weights * (y - p)) - ridge * w
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
