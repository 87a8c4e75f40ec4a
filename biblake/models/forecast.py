"""Forecast daily sync counts using a linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    to_date,
    try_divide,
    weekday,
    zeroifnull,
)

from biblake.schemas import LIBRARY

# The entire history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 60

# Ridge penalty added to the days' weighted sum of squared deviations. It shrinks a short history's
# slope towards zero: by half for about three weeks of data, and negligibly for three months.
SLOPE_REGULARIZATION = 700

# Pseudocount added to every weekday, which shrinks a sparse history's seasonal factors towards one.
WEEKDAY_REGULARIZATION = 5


def forecast_syncs(
    history: DataFrame, horizon: int = 28, backtest: bool = False
) -> DataFrame:
    """Forecast daily sync counts for ``horizon`` days after the last sync.

    With ``backtest``, forecast the last ``horizon`` days of the history instead, fitting only on
    earlier days and including ``actual_syncs`` for comparison.
    """
    syncs = history.select(LIBRARY, "synced", "version_from", "version_to").distinct()
    daily_counts = syncs.groupBy(to_date("synced").alias("sync_day")).count()
    date_range = history.selectExpr(
        "to_date(min(synced)) AS first_day",
        f"to_date(max(synced)) - {horizon if backtest else 0} AS cutoff",
    )
    calendar = f"sequence(least(first_day, cutoff), cutoff + {horizon})"
    series = (
        date_range.withColumn("sync_day", explode(expr(calendar)))
        .join(daily_counts, "sync_day", "left")
        .selectExpr(
            "sync_day",
            "cutoff",
            "datediff(sync_day, cutoff) AS ahead",
            "coalesce(count, 0) AS actual_syncs",
            "IF(sync_day BETWEEN first_day AND cutoff, actual_syncs, NULL) AS seen",
            f"IF(seen IS NULL, NULL, pow(2, ahead / {HALF_LIFE_DAYS})) AS weight",
        )
    )
    # From here on there is one row per calendar day, so the window partitions are tiny.
    all_days = Window.partitionBy("cutoff")
    same_weekday = Window.partitionBy("cutoff", weekday("sync_day"))

    def weighted_sum(value: str, window: WindowSpec = all_days) -> Column:
        return zeroifnull(expr(f"sum(weight * {value})").over(window))

    mean_x, mean_y = (
        try_divide(weighted_sum(value), weighted_sum("1"))
        for value in ("ahead", "seen")
    )
    sum_squares = weighted_sum("ahead * ahead") - mean_x * weighted_sum("ahead")
    slope = (weighted_sum("ahead * seen") - mean_x * weighted_sum("seen")) / (
        sum_squares + SLOPE_REGULARIZATION
    )
    trend = mean_y + slope * (col("ahead") - mean_x)
    observed, expected = (
        weighted_sum(column, same_weekday) + WEEKDAY_REGULARIZATION
        for column in ("seen", "trend")
    )
    forecast = (
        series.withColumn("trend", greatest(trend, lit(0)))
        .withColumn("forecast_syncs", col("trend") * observed / expected)
        .where("ahead > 0")
    )
    return forecast.select(
        "sync_day", *(["actual_syncs"] if backtest else []), "forecast_syncs"
    )
