"""Forecasts each faculty's daily encounters from a recent level and multiplicative weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.arguments import DateLike
from wardlight.functions.dates import day_or_today, ingest_date
from wardlight.functions.numbers import share, sum_where
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import overall
from wardlight.plans.scratch import materialize

# Exponential decay factor for the level: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.75

# Prior weight, in encounters, for smoothing a faculty's weekly seasonality toward the global pattern.
_PATTERN_PRIOR = 200


def forecast_faculty_volume(
    encounters: DataFrame, start: DateLike, days: int = 28
) -> DataFrame:
    """Forecast `days` days from `start` for every faculty seen before then, alongside the `actual` counts.

    The level is an exponentially weighted mean of weekly totals, including days with no encounters. Level and
    seasonality are both plain aggregates, so any number of faculties can be fitted at once.
    """
    start_date = day_or_today(start)
    counts = (
        filter_reportable(encounters, ["faculty"])
        .groupBy("faculty", ingest_date())
        .count()
    )
    daily_counts = materialize(counts, "daily_volumes")
    history = daily_counts.filter(F.col("ingest_date") < start_date).withColumn(
        "age", F.datediff(start_date, "ingest_date") - 1
    )

    weekday_totals = [
        sum_where("count", F.weekday("ingest_date") == weekday) for weekday in range(7)
    ]
    faculty_stats = history.groupBy("faculty").agg(
        F.sum(F.col("count") * F.pow(_WEEKLY_DECAY, F.floor(F.col("age") / 7))).alias(
            "weighted"
        ),
        F.sum("count").alias("total"),
        F.array(*weekday_totals).alias("own_pattern"),
    )
    num_weeks = (F.max("age") + 1) / 7
    global_stats = F.struct(
        ((1 - F.pow(_WEEKLY_DECAY, num_weeks)) / (1 - _WEEKLY_DECAY)).alias("weight"),
        F.array(*(share(count, F.sum("count")) for count in weekday_totals)).alias(
            "pattern"
        ),
    )
    horizon = F.explode(F.sequence(start_date, F.date_add(start_date, days - 1)))
    future = faculty_stats.withColumn(
        "shared", overall(history, global_stats)
    ).withColumn("forecast_date", horizon)

    weekday = F.weekday("forecast_date")
    smoothed_count = F.get("own_pattern", weekday) + _PATTERN_PRIOR * F.get(
        "shared.pattern", weekday
    )
    forecast = (
        F.col("weighted")
        / F.col("shared.weight")
        * smoothed_count
        / (F.col("total") + _PATTERN_PRIOR)
    )
    with_actuals = future.join(
        daily_counts.toDF("faculty", "forecast_date", "actual"),
        ["faculty", "forecast_date"],
        "left",
    )
    return with_actuals.select(
        "faculty",
        "forecast_date",
        F.zeroifnull("actual").alias("actual"),
        forecast.alias("forecast"),
    )
