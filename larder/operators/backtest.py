"""Testing the linear demand model month by month.

Least squares needs only sums over the training rows. Each month's sums are
taken once; adding them up in order gives the training sums of every tested
month, so the number of tests does not change how often features are read.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from larder.config import ModelConfig
from larder.functions import month_start
from larder.operators.common import collect_bounded, keep_rows
from larder.operators.forecast import TARGET, floor_zero

MONTHS_BEFORE_A_TEST = 12


def _solve(n: int, sums: np.ndarray, squares: np.ndarray, constant: np.ndarray) -> np.ndarray:
    """Intercept and coefficients from sums over training rows; the target is last, constant features get 0."""
    centre = sums / n
    spread = squares - n * np.outer(centre, centre)
    live = np.flatnonzero(~constant[:-1])
    beta = np.zeros(len(sums) - 1)
    if len(live):
        scale = np.sqrt(np.diag(spread)[live])
        found, *_ = np.linalg.lstsq(spread[np.ix_(live, live)] / np.outer(scale, scale), spread[live, -1] / scale, rcond=None)
        beta[live] = found / scale
    return np.array([centre[-1] - beta @ centre[:-1], *beta])


def demand_backtest(features: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Errors of the model on every month, fitted on all rows before it.

    A month is tested if at least 12 earlier months have rows. The baseline
    takes the value ``cfg.lag_days`` rows back as the prediction. Fails when
    no month can be tested.
    """
    names = [*cfg.features, TARGET]
    rows = keep_rows(features.select(month_start("base_date").alias("tested"),
                                     *dict.fromkeys([*names, f"lag_{cfg.lag_days}"])))
    k = len(names)
    # Sums around the overall means keep their digits.
    means = rows.agg(*[F.avg(F.col(c).cast("double")) for c in names]).first()
    if means[0] is None:
        raise ValueError("demand backtest: no feature rows")
    x = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(names, means)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    monthly = collect_bounded(rows.groupBy("tested").agg(
        F.count(F.lit(1)), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs],
        *[f(c) for f in (F.min, F.max) for c in x]).orderBy("tested"), "calendar months")
    n, sums, squares = 0, np.zeros(k), np.zeros((k, k))
    low, high = np.full(k, np.inf), np.full(k, -np.inf)
    fits = []
    for before, row in enumerate(monthly):
        month, count, *values = row
        values = np.array(values, float)
        if before >= MONTHS_BEFORE_A_TEST:
            fits.append((month, n, _solve(n, sums, squares, low == high).tolist()))
        upper = np.zeros((k, k))
        for (i, j), v in zip(pairs, values[k:k + len(pairs)]):
            upper[i, j] = upper[j, i] = v
        n, sums, squares = n + count, sums + values[:k], squares + upper
        low, high = np.minimum(low, values[-2 * k:-k]), np.maximum(high, values[-k:])
    if not fits:
        raise ValueError(f"demand backtest: no month has {MONTHS_BEFORE_A_TEST} earlier months with features")
    models = rows.sparkSession.createDataFrame(fits, "tested date, train_rows long, beta array<double>")
    predicted = F.col("beta")[0] + F.lit(float(means[-1]))
    for i in range(k - 1):
        predicted = predicted + F.col("beta")[i + 1] * x[i]
    error = F.col(TARGET) - floor_zero(predicted)
    naive = F.col(TARGET) - F.col(f"lag_{cfg.lag_days}")
    return (rows.join(F.broadcast(models), "tested").groupBy(F.col("tested").alias("month"), "train_rows").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(naive)).alias("baseline_mae"), F.sqrt(F.avg(naive * naive)).alias("baseline_rmse")))
