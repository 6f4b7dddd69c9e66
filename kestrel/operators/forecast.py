"""Daily demand of the coming week, by the simple forecast that did best before.

Three forecasts compete: the demand of a week earlier, the mean daily demand so far,
and the mean of the same weekday so far.  Each is first tried on the weeks just
before the one wanted, knowing only what came before them; the one with the
smallest error over all categories then forecasts every category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
TRIAL_WEEKS = 2
FORECASTS = ("last_week", "mean", "weekday_mean")


def _forecasts(demand: DataFrame, start: dt.date, origin: dt.date) -> DataFrame:
    """Per category sold before ``origin`` and day of the week from there: each forecast.

    ``start`` is the first day of all; days without demand count as 0.
    """
    age = (origin - start).days
    known = demand.where(F.col("ds") < F.lit(origin))
    weekday = F.pmod(F.datediff("ds", F.lit(origin)), F.lit(WEEK))

    def on(day: int, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(weekday == day, F.col(name))), F.lit(0))

    recent = F.when(F.col("ds") >= F.lit(origin - dt.timedelta(WEEK)), F.col("units")).otherwise(0)
    days = (F.struct(F.lit(k).alias("day"), on(k, "units").alias("sum"), on(k, "recent").alias("last")) for k in range(WEEK))
    totals = known.withColumn("recent", recent).groupBy("category").agg(F.sum("units").alias("total"), F.array(*days).alias("days"))
    # How often each weekday has come so far.
    seen = F.element_at(F.array(*(F.lit(max(1, (age + k) // WEEK)) for k in range(WEEK))), F.col("d.day") + 1)
    return totals.select("category", "total", F.explode("days").alias("d")).select(
        "category",
        F.date_add(F.lit(origin), F.col("d.day")).alias("ds"),
        F.col("d.last").alias("last_week"),
        (F.col("total") / max(1, age)).alias("mean"),
        (F.col("d.sum") / seen).alias("weekday_mean"),
    )


def next_week(demand: DataFrame, first_day: dt.date | None = None) -> DataFrame:
    """category, ds, last_week_units and forecast_units for the week from ``first_day``.

    ``demand`` has the units of each category and date.  By default the week is the
    last one of ``demand``.  Demand from ``first_day`` on has no influence.
    """
    start, end = demand.agg(F.min("ds"), F.max("ds")).first()
    if first_day is None:
        first_day = (end or dt.date(1970, 1, 1)) - dt.timedelta(WEEK - 1)
    start = min(start or first_day, first_day)
    errors = dict.fromkeys(FORECASTS, 0.0)
    for weeks in range(1, TRIAL_WEEKS + 1):
        origin = first_day - dt.timedelta(WEEK * weeks)
        if (origin - start).days < WEEK:
            break
        sold = demand.where((F.col("ds") >= F.lit(origin)) & (F.col("ds") < F.lit(origin + dt.timedelta(WEEK))))
        tried = _forecasts(demand, start, origin).join(sold, ["category", "ds"], "left")
        missed = tried.agg(*(F.sum(F.abs(F.col(f) - F.coalesce("units", F.lit(0)))).alias(f) for f in FORECASTS)).first()
        errors = {f: total + (missed[f] or 0.0) for f, total in errors.items()}
    best = min(reversed(FORECASTS), key=errors.get)
    return _forecasts(demand, start, first_day).select(
        "category",
        "ds",
        F.col("last_week").cast("long").alias("last_week_units"),
        F.col(best).cast("double").alias("forecast_units"),
    )
