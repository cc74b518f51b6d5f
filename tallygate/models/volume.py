"""Forecast each channel's daily row count to detect unusually low or high volumes.

A forecast is the weekday's recent mean, extrapolated along the channel's weekly trend. The trend is
shrunk towards zero when it is weak relative to the noise, so a flat channel keeps its means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallygate.schemas import CHANNELS, DATE, TIME

LEVEL_WEEKS = 4
TREND_WEEKS = 8
BOUND_DEVIATIONS = 3


def forecast_daily_volume(
    transactions: DataFrame, horizon_days: int = 14, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Forecast a table's last ``horizon_days`` from earlier days and compare with actual counts."""
    daily_counts = _daily_counts(transactions, horizon_days, channels)
    # Window partitions are bounded: each holds a fixed number of daily counts.
    channel_window = Window.partitionBy("channel")
    actual = F.col("actual_count")
    week = F.col("week")
    expected = F.col("expected_count")
    is_history = week < 0
    # A channel's first week may be incomplete, and would look like growth.
    first_week = F.min(F.when(is_history & (actual > 0), week)).over(channel_window)
    recent_count = F.when(is_history & (week >= -LEVEL_WEEKS), actual)
    with_stats = daily_counts.repartition("channel").withColumns(
        {
            "weekday_mean": F.avg(recent_count).over(
                Window.partitionBy("channel", "weekday")
            ),
            "level": F.avg(recent_count).over(channel_window),
            "week_mean": F.avg(actual).over(Window.partitionBy("channel", "week")),
            "is_settled": is_history & (week > first_week),
        }
    )
    weeks_ahead = week + (LEVEL_WEEKS + 1) / 2
    growth = F.zeroifnull(F.try_divide(_shrunk_slope(channel_window), F.col("level")))
    fitted = with_stats.withColumn(
        "expected_count",
        F.col("weekday_mean") * F.greatest(1 + growth * weeks_ahead, F.lit(0.0)),
    )

    # Assume at least Poisson variance, and widen the interval because the means are estimates.
    chi_squared_term = F.when(
        F.col("is_settled"), (actual - expected) ** 2 / (expected + 1)
    )
    dispersion = F.greatest(F.avg(chi_squared_term).over(channel_window), F.lit(1.0))
    margin = BOUND_DEVIATIONS * F.sqrt(
        dispersion * (expected + 1) * (1 + 1 / LEVEL_WEEKS)
    )
    bounds = {
        "lower_bound": F.greatest(expected - margin, F.lit(0.0)),
        "upper_bound": expected + margin,
    }
    return (
        fitted.withColumns(bounds)
        .filter(~is_history)
        .select("channel", "transaction_day", actual, expected, *bounds)
        .withColumn(
            "is_unusual", ~actual.between(F.col("lower_bound"), F.col("upper_bound"))
        )
    )


def _daily_counts(
    transactions: DataFrame, horizon_days: int, channels: Sequence[str]
) -> DataFrame:
    """Count rows per channel and day, zero-filling gaps. The forecast starts at ``week`` 0."""
    day = F.col("transaction_date").cast(DATE)
    day_offset = F.col("number")
    lookback_days = 7 * (TREND_WEEKS + 1)
    (max_epoch_day,) = transactions.agg(
        F.unix_date(F.max("transaction_date").cast(DATE))
    ).first()
    last_day = F.date_from_unix_date(F.lit(max_epoch_day).cast("int"))
    # A literal bound enables predicate pushdown, so the scan skips all older history.
    start_time = F.date_sub(last_day, lookback_days + horizon_days - 1).cast(TIME)
    counts = (
        transactions.filter(F.col("transaction_date") >= start_time)
        .filter(F.col("channel").isin(*channels))
        .groupBy("channel", day.alias("transaction_day"))
        .count()
    )
    day_offsets = F.sequence(F.lit(-lookback_days), F.lit(horizon_days - 1))
    date_spine = (
        transactions.sparkSession.range(1, numPartitions=1)
        .select(last_day.alias("last_day"))
        .filter(F.col("last_day").isNotNull())
        .withColumn("channel", F.explode(F.lit(list(channels))))
        .withColumn("number", F.explode(day_offsets))
        .withColumn(
            "transaction_day", F.date_add("last_day", day_offset - (horizon_days - 1))
        )
    )
    return date_spine.join(counts, ["channel", "transaction_day"], "left").withColumns(
        {
            "actual_count": F.zeroifnull("count"),
            "week": F.floor(day_offset / 7),
            "weekday": F.pmod(day_offset, F.lit(7)),
        }
    )


def _shrunk_slope(window: WindowSpec) -> Column:
    """Estimate the weekly slope of the daily mean, with shrinkage that zeroes it at |t| <= 2."""
    mean = F.when(F.col("is_settled") & (F.col("weekday") == 0), F.col("week_mean"))
    week_count = F.count(mean).over(window)
    r_squared = F.regr_r2(mean, "week").over(window)
    inverse_t_squared = F.try_divide(1 - r_squared, r_squared * (week_count - 2))
    shrinkage = F.greatest(1 - 4 * inverse_t_squared, F.lit(0.0))
    return F.when(
        week_count >= LEVEL_WEEKS, shrinkage * F.regr_slope(mean, "week").over(window)
    )
