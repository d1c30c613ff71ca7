"""A linear classifier for each month, trained on all months before it from sums kept per month.

Least squares needs only sums of products of the features. Those are taken once
for each month; a month's training set is the running total of the earlier
months' sums, so no row is read twice however many months there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_ROWS = 20  # how many rows the assumption that a feature has no effect is worth


def _weights(sums: np.ndarray, rows: int, positive: int) -> list[float]:
    """Weights for the constant and the features; with one class among the labels, just a constant of that class."""
    k = sums.shape[1]
    if positive in (0, rows):
        return [float(positive > 0)] + [0.0] * (k - 1)
    spread = np.diag(sums)[1:] / rows - (sums[0, 1:] / rows) ** 2
    return np.linalg.solve(sums[:k] + np.diag([0.0, *(PRIOR_ROWS * spread.clip(1e-6))]), sums[k]).tolist()


def predict_from_earlier_months(examples: DataFrame, columns: Sequence[str], label: str = "label") -> DataFrame:
    """Predict the 0/1 ``label`` of every example outside the first month.

    ``examples`` has month, node_id, ``label`` and ``columns``. Returns month,
    node_id, label, predicted, train_rows and usual: the commoner label among the
    earlier months' examples, 0 on a tie. A month's own labels and anything later
    have no part in its predictions.
    """
    x = [F.lit(1.0), *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns)]
    y, k = F.col(label).cast("double"), len(columns) + 1
    products = [F.sum(a * b) for a in x for b in x] + [F.sum(a * y) for a in x]
    # One row of (k + 1) * k sums for each month.
    months = examples.groupBy("month").agg(F.count("*"), F.sum(F.col(label).cast("long")), *products).orderBy("month").collect()
    models, sums, rows, positive = [], np.zeros((k + 1, k)), 0, 0
    for month, n, ones, *own in months:
        if rows:
            models.append((month, rows, int(2 * positive > rows), _weights(sums, rows, positive)))
        sums, rows, positive = sums + np.reshape(own, (k + 1, k)), rows + n, positive + ones
    fitted = examples.sparkSession.createDataFrame(models, "month string, train_rows long, usual int, w array<double>")
    score = sum((F.col("w")[i] * v for i, v in enumerate(x)), F.lit(0.0))
    return examples.join(F.broadcast(fitted), "month").select(
        "month", "node_id", F.col(label).cast("int").alias("label"), (score > 0.5).cast("int").alias("predicted"), "train_rows", "usual"
    )


def accuracy_by_month(predictions: DataFrame) -> DataFrame:
    """month, train_rows, test_rows, baseline_accuracy (always saying the usual label) and accuracy."""

    def share(column: str):
        return F.avg((F.col("label") == F.col(column)).cast("double"))

    return predictions.groupBy("month").agg(
        F.first("train_rows").alias("train_rows"), F.count("*").alias("test_rows"),
        share("usual").alias("baseline_accuracy"), share("predicted").alias("accuracy"),
    )
