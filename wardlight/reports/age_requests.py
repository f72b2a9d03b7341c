"""Batch processing of age report requests, each with its own date range and as-of date.

For age groups, each calendar block stores the deltas in its age band counts as patients age. A running
sum over those deltas, with at most one row per day, gives the block's counts for every as-of date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions import ages
from wardlight.functions.dates import utc_date
from wardlight.functions.numbers import int_div, sum_where
from wardlight.operators.filters import filter_reportable
from wardlight.plans.joins import fan_out, lookup_join, overall
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import materialize
from wardlight.reports.ages import BAND_COUNT_COLUMNS
from wardlight.reports.ledgers import calendar_of, ledgers_of, range_sum
from wardlight.reports.requests import (
    RANGE_COLUMNS,
    filter_valid_requests,
    bundle_requests,
    explode_request_ids,
    with_calendar_bounds,
    with_blocks,
    with_tiles,
)
from wardlight.schema import DATE_COLUMNS


def _build_cohorts(encounters: DataFrame, *keys: str) -> DataFrame:
    """Count encounters per ingest date, `keys` and valid birth date, parsed as a `stated_age` or a `born` date."""
    numeric_value = ages.parse_int("birth_date")
    counts = encounters.groupBy(*DATE_COLUMNS, *keys, "birth_date").count()
    with_age = with_computed(
        counts, "stated_age", F.when(numeric_value < ages.AGE_LIMIT, numeric_value)
    )
    parsed = with_computed(
        with_age,
        "born",
        F.when(F.isnull("stated_age"), ages.normalize_birth_date("birth_date")),
    )
    return parsed.filter(
        (F.col("stated_age") >= ages.MIN_STATED_AGE) | F.isnotnull("born")
    )


def _compute_band_deltas(
    cohorts: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Compute age band count deltas per ingest date and `as_of` date from `first_day` to `last_day`.

    The delta on the first day is the initial count. A stated age never changes band. A patient with a
    birth date starts in the child band and transitions at three threshold birthdays. Transitions before
    the first day are applied on the first day.
    """

    def build_transition(
        day: Column, from_band: str | None, to_band: Column | str | None
    ) -> Column:
        return F.struct(
            day.alias("as_of"),
            F.lit(from_band).alias("leaves"),
            F.lit(to_band).alias("joins"),
        )

    child, adult, elder = ages.AGE_BANDS
    transitions = F.array(
        build_transition(
            first_day, None, F.coalesce(ages.age_band("stated_age"), F.lit(child))
        ),
        build_transition(ages.date_at_age("born", ages.ADULT_AGE), child, adult),
        build_transition(ages.date_at_age("born", ages.ELDER_AGE), adult, elder),
        build_transition(ages.date_at_age("born", ages.AGE_LIMIT), elder, None),
    )
    exploded = cohorts.withColumn("life", transitions).select(
        *DATE_COLUMNS, "count", F.inline_outer("life")
    )
    in_range = exploded.filter(F.col("as_of") <= last_day).withColumn(
        "as_of", F.greatest("as_of", first_day)
    )
    deltas = (
        (
            sum_where("count", F.col("joins") == band)
            - sum_where("count", F.col("leaves") == band)
        ).alias(column)
        for band, column in BAND_COUNT_COLUMNS.items()
    )
    return in_range.groupBy(*DATE_COLUMNS, "as_of").agg(*deltas)


def answer_age_group_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute `age_group_counts` for each valid request for that report, as of its UTC request date."""
    dated = requests.withColumn("as_of", utc_date("requested_at"))
    tiles = with_tiles(filter_valid_requests(dated, "age_group_counts")).select(
        "request_id", "block", "as_of"
    )
    deltas = _compute_band_deltas(
        _build_cohorts(encounters),
        overall(dated, F.min("as_of")),
        overall(dated, F.max("as_of")),
    )

    sums = [
        F.zeroifnull(F.sum(column)).alias(column)
        for column in BAND_COUNT_COLUMNS.values()
    ]
    combined = with_blocks(deltas).unionByName(
        tiles.drop("request_id"), allowMissingColumns=True
    )
    block_deltas = combined.groupBy("block", "as_of").agg(*sums)
    window = Window.partitionBy("block").orderBy("as_of")
    totals = block_deltas.withColumns(
        {column: F.sum(column).over(window) for column in BAND_COUNT_COLUMNS.values()}
    )
    return (
        lookup_join(tiles, totals, ["block", "as_of"]).groupBy("request_id").agg(*sums)
    )


def _compute_age_deltas(cohorts: DataFrame, request_years: DataFrame) -> DataFrame:
    """Compute deltas in the encounter `count` and the sum of ages (`years`) per cohort and request year.

    `step` is the `month_day_key` offset from that year's first request. Step 0 starts from the ages before that
    year's birthdays. Each birthday then adds one year, or removes patients who reach the age limit.
    """
    count = F.col("count")
    age = F.col("age")
    birthday = ages.month_day_key("born")
    with_age = cohorts.crossJoin(request_years).withColumn(
        "age", F.coalesce("stated_age", F.col("season") - F.year("born") - 1)
    )
    ages_out = age == ages.AGE_LIMIT - 1

    def build_delta(step: Column, count_delta: Column, years_delta: Column) -> Column:
        return F.struct(
            step.alias("step"), count_delta.alias("count"), years_delta.alias("years")
        )

    step = F.when(
        birthday <= F.col("closes"), F.greatest(birthday - F.col("opens"), F.lit(0))
    )
    birthday_delta = build_delta(
        step,
        F.when(ages_out, -count).otherwise(0),
        F.when(ages_out, -count * age).otherwise(count),
    )
    delta_rows = F.inline(
        F.array(build_delta(F.lit(0), count, count * age), birthday_delta)
    )
    deltas = with_age.filter(age < ages.AGE_LIMIT).select(
        *DATE_COLUMNS, "diagnosis", "season", "opens", delta_rows
    )
    return deltas.filter(F.isnotnull("step"))


def _build_age_profiles(deltas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build prefix sums per diagnosis and request year, for summing ages over any range as of any day that year.

    `count` and `years` hold a prefix-sum snapshot per step where an age changes; `pages` maps steps to snapshot indexes.
    """
    keys = ["diagnosis", "season", "opens"]
    steps = F.col("steps")
    prefix_sums = ledgers_of(deltas, calendar, [*keys, "step"], "count", "years")
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("step", "first_day", "count", "years"))
    ).alias("steps")
    # Step 0 includes every cohort, so its date range covers those of all later steps.
    grouped = prefix_sums.groupBy(*keys).agg(
        sorted_steps, F.min("first_day").alias("first_day")
    )

    def build_snapshots(name: str) -> Column:
        def append_snapshot(acc: Column, step: Column) -> Column:
            totals = step[name]
            offset = step["first_day"] - F.col("first_day")
            aligned = F.concat(F.array_repeat(F.lit(0).cast("bigint"), offset), totals)
            last = F.element_at(totals, -1)
            snapshot = F.zip_with(
                F.element_at(acc, -1),
                aligned,
                lambda total, delta: total + F.coalesce(delta, last),
            )
            return F.concat(acc, F.array(snapshot))

        initial = F.array(steps[0][name]).cast("array<array<bigint>>")
        return F.aggregate(
            F.slice(steps, 2, F.size(steps)), initial, append_snapshot
        ).alias(name)

    def repeat_until_next_step(step: Column, index: Column) -> Column:
        return F.array_repeat(
            index, F.coalesce(F.get(steps, index + 1)["step"] - step["step"], F.lit(1))
        )

    snapshot_indexes = F.flatten(F.transform(steps, repeat_until_next_step)).alias(
        "pages"
    )
    return grouped.select(
        *keys,
        "first_day",
        snapshot_indexes,
        build_snapshots("count"),
        build_snapshots("years")
    )


def answer_average_age_requests(
    requests: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute `average_age_by_diagnosis` for each valid request for that report, as of its UTC request date."""
    as_of = utc_date("requested_at")
    as_of_columns = {"asked_in": F.year(as_of), "today": ages.month_day_key(as_of)}
    valid_requests = filter_valid_requests(
        requests, "average_age_by_diagnosis"
    ).withColumns(as_of_columns)
    diagnosed = filter_reportable(encounters, not_empty=["diagnosis"])
    calendar = calendar_of(diagnosed)
    request_groups = with_calendar_bounds(
        calendar, bundle_requests(valid_requests, (*RANGE_COLUMNS, *as_of_columns))
    )
    request_years = (
        request_groups.groupBy("asked_in")
        .agg(F.min("today"), F.max("today"))
        .toDF("season", "opens", "closes")
    )
    # Safe to broadcast: there is one row per calendar year.
    profiles = _build_age_profiles(
        _compute_age_deltas(
            _build_cohorts(diagnosed, "diagnosis"), F.broadcast(request_years)
        ),
        calendar,
    )

    joined = fan_out(profiles, request_groups, [], ["diagnosis", "season"]).filter(
        F.col("season") == F.col("asked_in")
    )
    snapshot_index = F.get(
        "pages", F.least(F.col("today") - F.col("opens"), F.size("pages") - 1)
    )
    count, age_sum = (
        range_sum(F.get(name, snapshot_index)) for name in ("count", "years")
    )
    return explode_request_ids(
        joined.filter(count > 0),
        "diagnosis",
        int_div(age_sum, count).alias("average_age"),
    )
