"""Weekly ingredient needs, forecast from a school's level and the calendar of the year before."""

from __future__ import annotations

import datetime as dt
from statistics import mean, median

from pyspark.sql import DataFrame, functions as F

from larder.operators.common import collect_bounded, materialize
from larder.operators.demand import SERIES

WEEK = dt.timedelta(weeks=1)
YEAR = 52 * WEEK
WEEKS_AHEAD = 4


def _openness(totals: dict[dt.date, float], until: dt.date) -> dict[dt.date, float]:
    """How much schools cook in each week before ``until``, as a share of a usual week."""
    weeks, week = {}, min(totals)
    usual = median([t for w, t in totals.items() if w < until and t > 0] or [1.0])
    while week < until:
        weeks[week] = totals.get(week, 0.0) / usual
        week += WEEK
    return weeks


def ingredient_forecast(demand: DataFrame) -> DataFrame:
    """Need of every (school, ingredient) for four past and the next four weeks.

    A forecast is the series' level times how open schools were in the same
    week a year before. The level is all demand so far, over the openness of
    all weeks since the series began, so holidays do not lower it. Weeks
    without a year before them take the average openness. The four latest
    known weeks are a holdout, forecast from older data alone. Series that
    had not begun by then are forecast as 0.
    """
    week = F.date_trunc("week", "base_date").cast("date")
    weekly = materialize(demand.groupBy(*SERIES, week.alias("week")).agg(F.sum("estimated_demand").alias("need")))
    # One row for each week of the calendar.
    totals = {r["week"]: r["need"] for r in collect_bounded(
        weekly.groupBy("week").agg(F.sum("need").alias("need")).filter("need > 0"), "calendar weeks")}
    if not totals:
        raise ValueError("ingredient forecast: no week has any demand")
    latest = max(totals)
    held = latest - (WEEKS_AHEAD - 1) * WEEK
    levels, targets = {}, []
    for part, origin in (("holdout", held), ("forecast", latest + WEEK)):
        open_ = _openness(totals, origin)
        typical = mean(open_.values()) if open_ else 0.0
        since = 0.0
        for w in sorted(open_, reverse=True):
            since += open_[w]
            levels.setdefault(w, {})[part] = since
        targets += [(origin + n * WEEK, part, open_.get(origin + n * WEEK - YEAR, typical)) for n in range(WEEKS_AHEAD)]
    spark = demand.sparkSession
    calendar = spark.createDataFrame([(w, v.get("holdout"), v.get("forecast")) for w, v in levels.items()],
                                     "first date, open_holdout double, open_forecast double")
    weeks = F.array(*[F.struct(F.lit(w).alias("week_start"), F.lit(part).alias("part"), F.lit(s).alias("season"))
                      for w, part, s in targets])
    series = weekly.filter("need > 0").groupBy(*SERIES).agg(
        F.min("week").alias("first"), F.sum("need").alias("all_need"),
        F.sum(F.when(F.col("week") < F.lit(held), F.col("need"))).alias("old_need"),
        F.map_from_entries(F.collect_list(F.when(F.col("week") >= F.lit(held), F.struct("week", "need")))).alias("known"))
    # Series without any demand have a forecast, too: nothing.
    series = weekly.select(*SERIES).distinct().join(series, list(SERIES), "left")
    rows = series.join(F.broadcast(calendar), "first", "left").select("*", F.explode(weeks).alias("w")).select("*", "w.*")
    holdout = F.col("part") == "holdout"
    level = F.when(holdout, F.col("old_need") / F.nullif("open_holdout", F.lit(0.0))).otherwise(
        F.col("all_need") / F.nullif("open_forecast", F.lit(0.0)))
    actual = F.when(holdout, F.coalesce(F.try_element_at("known", F.col("week_start")), F.lit(0.0)))
    return rows.select(*SERIES, "week_start", "part", actual.alias("actual"),
                       F.coalesce(level * F.col("season"), F.lit(0.0)).alias("predicted"))
