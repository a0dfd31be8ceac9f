"""Scoring metrics as aggregate column builders.

Each metric is an aggregate over (target, prediction) pairs, so all users,
rounds and challenges are scored in a single ``groupBy`` and partial
aggregation keeps the shuffle at one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Probability clip of the log loss: predictions are held in [EPS, 1 - EPS].
LOG_LOSS_EPS = 1e-15
# Smallest denominator of the percentage error (machine epsilon of a double).
MAPE_EPS = 2.220446049250313e-16


def clip(p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Clip a probability to [eps, 1 - eps]; null stays null."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def row_log_loss(y: Column, p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Cross-entropy of one pair, with the prediction clipped."""
    q = clip(p, eps)
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def log_loss(y: Column, p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Mean clipped cross-entropy: the tournament's classification metric."""
    return F.avg(row_log_loss(y, p, eps))


def mape(y: Column, p: Column, eps: float = MAPE_EPS) -> Column:
    """Mean absolute percentage error as a fraction."""
    return F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(eps)))


@dataclass(frozen=True)
class SummedMetric:
    """A challenge's own metric in Python, from sums over (target, prediction) pairs.

    ``sums`` maps an array of targets and one of predictions to a few numbers that add up over
    batches of pairs; ``value`` turns a user's totals into the score.  No user's pairs are
    ever gathered.
    """

    sums: Callable[[np.ndarray, np.ndarray], np.ndarray]
    value: Callable[[np.ndarray], float]

    def score(self, pairs: DataFrame, by: list[str], name: str) -> DataFrame:
        """``by``, ``n_pairs`` and the metric as ``name`` for every group of pairs (target, pred)."""
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(*key, len(part), np.asarray(self.sums(part["target"].to_numpy(), part["pred"].to_numpy()), float))
                        for key, part in batch.groupby(by, dropna=False, sort=False)]
                yield pd.DataFrame(rows, columns=[*by, "n_pairs", "sums"])

        @F.pandas_udf("double")
        def finish(totals: pd.Series) -> pd.Series:
            return totals.map(self.value).astype(float)

        width = len(self.sums(np.zeros(0), np.zeros(0)))
        given = pairs.select(*by, F.col("target").cast("double"), "pred")
        schema = pairs.select(*by).schema.add("n_pairs", "long").add("sums", T.ArrayType(T.DoubleType()))
        totals = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
        return (given.mapInPandas(partial, schema).groupBy(*by)
                .agg(F.sum("n_pairs").alias("n_pairs"), totals.alias("totals"))
                .select(*by, "n_pairs", finish("totals").alias(name)))


# Challenge metrics by name: each maps (target, prediction) to an aggregate, or is a sum in Python.
METRICS: dict[str, Callable[[Column, Column], Column] | SummedMetric] = {
    "log_loss": log_loss,
    "mape": mape,
}
