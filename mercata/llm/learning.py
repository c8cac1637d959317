"""Small pieces shared by the text classifiers: the sample they learn from and their optimiser."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_bytes: int, where: Column | None = None, balanced: bool = False
) -> pa.Table:
    """Texts and labels of at most `max_rows` labelled documents, as a table of (text, label) on the driver.

    Rows are taken in the order of a hash of doc_id, so the choice is the same on every
    run and has no bias. Null labels, null texts and texts of over `max_bytes` bytes are
    left out; both limits together bound the memory that learning takes. A `balanced` choice has at most half of the rows from either of the labels 0 and 1.
    Of rows that repeat a doc_id one is taken.
    """
    chosen = labels.filter(F.col(label).isNotNull())
    if where is not None:
        chosen = chosen.filter(where)
    chosen = chosen.select("doc_id", F.col(label).cast("int").alias("label"))
    first = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    if balanced:
        chosen = first(chosen.filter("label = 1"), max_rows // 2).union(first(chosen.filter("label <> 1"), max_rows // 2))
    else:
        chosen = first(chosen, max_rows)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= max_bytes)
    chosen = chosen.dropDuplicates(["doc_id"])
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label").toArrow()
    return found.sort_by("doc_id").select(["text", "label"])


class Adam:
    """Adaptive gradient steps over a few arrays, in place."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def apply(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.99**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_calibration(scores: np.ndarray, labels: np.ndarray, steps: int = 200) -> tuple[float, float]:
    """Slope and offset that turn raw scores into probabilities (Platt's method), from rows the scorer has not seen.

    Targets are drawn in from 0 and 1 by one imagined row of each class, so that few rows cannot give certainty.
    """
    good, bad = float((labels == 1).sum()), float((labels != 1).sum())
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(line[0] * scores + line[1])
        rows = np.stack((scores, np.ones_like(scores)))
        slope = rows @ (p - target) + 1e-6 * line
        bend = (rows * (p * (1 - p) + 1e-9)) @ rows.T + 1e-6 * np.eye(2)
        move = np.linalg.solve(bend, slope)
        line -= move / max(1.0, float(np.abs(move).max()))
    return float(line[0]), float(line[1])
