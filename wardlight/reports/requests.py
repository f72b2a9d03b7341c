"""Validate report requests in bulk, each with its own date range, and answer the requests for totals.

Encounters are counted per day and rolled up into calendar blocks. Each request then joins to the few
blocks that exactly cover its range (its tiles), so the cost is O(encounters + requests) rather than
O(encounters * requests).

For reports with many rows, the results are far larger than either input. Those requests are joined to each key's
running totals, and results are computed only in the final stage so that they are never shuffled or materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.columns import ColumnOrName
from wardlight.functions.dates import YEAR_MONTH_DAY, ingest_date, parse_date_strict
from wardlight.functions.day_blocks import enclosing_blocks, tiling_blocks
from wardlight.functions.numbers import ceil_div
from wardlight.plans.joins import fan_out, with_group_values
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import materialize
from wardlight.reports.catalog import REPORTS
from wardlight.schema import DATE_COLUMNS

RANGE_COLUMNS = ("start_date", "end_date")

_REQUESTS_PER_BUNDLE = 256


def with_request_range(requests: DataFrame) -> DataFrame:
    """Add `start_date` and `end_date`, which are null where the typed text is no real year-month-day."""
    for parsed_col, raw_col in zip(RANGE_COLUMNS, ("startdate", "enddate")):
        requests = with_computed(
            requests, parsed_col, parse_date_strict(raw_col, YEAR_MONTH_DAY)
        )
    return requests


def filter_valid_requests(requests: DataFrame, report: str) -> DataFrame:
    """Return the requests for `report` that have valid dates with `start_date <= end_date`."""
    parsed_requests = with_request_range(requests.filter(F.col("report") == report))
    return parsed_requests.filter(F.col("start_date") <= F.col("end_date"))


def with_tiles(ranges: DataFrame) -> DataFrame:
    """Explode each date range into one row per calendar `block` that tiles it. Rows without a range get null."""
    return ranges.withColumn("block", F.explode_outer(tiling_blocks(*RANGE_COLUMNS)))


def with_blocks(daily_df: DataFrame) -> DataFrame:
    """Explode each row into one row per calendar `block` that contains its ingest date."""
    return daily_df.withColumn("block", F.explode(enclosing_blocks(ingest_date())))


def build_range_tiles(
    requests: DataFrame, keys: Sequence[str] = RANGE_COLUMNS
) -> DataFrame:
    """Build and materialize the tiles for each distinct combination of `keys`."""
    return materialize(with_tiles(requests.select(*keys).distinct()), "tiles")


def with_matching_blocks(daily_df: DataFrame, tiles: DataFrame) -> DataFrame:
    """Apply `with_blocks`, keeping only the blocks present in `tiles`."""
    # Safe to broadcast: the calendar has about two blocks per day, regardless of the number of ranges.
    return with_blocks(daily_df).join(
        F.broadcast(tiles.select("block").distinct()), "block"
    )


def bundle_requests(
    requests: DataFrame, keys: Sequence[str] = RANGE_COLUMNS
) -> DataFrame:
    """Group requests by `keys` and collect their `request_ids`. Hot keys are split across rows, salted by `bundle`."""
    keyed_requests = materialize(requests.select("request_id", *keys), "requests")
    with_bundle_counts = with_group_values(
        keyed_requests, keys, bundles=ceil_div(F.count("*"), _REQUESTS_PER_BUNDLE)
    )
    salt = F.pmod(F.xxhash64("request_id"), F.col("bundles")).alias("bundle")
    # Wrap the ID in a struct so that collect_list preserves nulls.
    request_ids = F.collect_list(F.struct("request_id"))["request_id"]
    return with_bundle_counts.groupBy(*keys, salt).agg(request_ids.alias("request_ids"))


def with_calendar_bounds(calendar: DataFrame, bundles: DataFrame) -> DataFrame:
    """Replace each bundle's date range with `from_day` and `to_day`, its first and last day numbers in `calendar`.

    Bundles whose range contains no `calendar` day are dropped. The result is materialized.
    """
    bundles = materialize(bundles, "bundles")
    dates = calendar.select("day_no", ingest_date())
    range_days = fan_out(
        bundles.select(*RANGE_COLUMNS).distinct(), dates, [], spread_by=RANGE_COLUMNS
    )
    in_range = range_days.filter(
        F.col("ingest_date").between(*map(F.col, RANGE_COLUMNS))
    )
    bounds = in_range.groupBy(*RANGE_COLUMNS).agg(
        F.min("day_no").alias("from_day"), F.max("day_no").alias("to_day")
    )
    return materialize(
        bundles.join(bounds, list(RANGE_COLUMNS)).drop(*RANGE_COLUMNS, "bundle"),
        "questions",
    )


def explode_request_ids(results: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` from each bundle's results, then explode to one row per `request_id`."""
    projected = results.select("request_ids", *columns)
    return projected.select(
        F.explode_outer("request_ids").alias("request_id"), *projected.columns[1:]
    )


def join_answers_to_requests(
    results: DataFrame, requests: DataFrame, keys: Sequence[str] = RANGE_COLUMNS
) -> DataFrame:
    """Join `results` to `requests` on `keys`, returning the result rows for each `request_id`."""
    joined = fan_out(
        bundle_requests(requests, keys),
        materialize(results, "answers"),
        keys,
        [*keys, "bundle"],
    )
    return explode_request_ids(joined, *results.drop(*keys).columns)


def _with_range_total(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add `total_patients`, the number of encounters in each request's range."""
    daily_counts = encounters.groupBy(*DATE_COLUMNS).count()
    # Safe to broadcast: the calendar has about two blocks per day, regardless of the number of encounters.
    block_counts = F.broadcast(
        with_blocks(daily_counts).groupBy("block").agg(F.sum("count").alias("count"))
    )
    tile_counts = with_tiles(requests).join(block_counts, "block", "left")
    return tile_counts.groupBy(*requests.columns).agg(
        F.zeroifnull(F.sum("count")).alias("total_patients")
    )


def validate_report_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Validate each request, setting `verdict` to the first failed check or 'ok'.

    The checks are 'unknown_report', 'bad_start', 'bad_end', 'reversed' and 'no_data'. Requests for
    `total_patients` never fail with 'no_data', since 0 is a valid result.
    """
    parsed_requests = with_request_range(requests).select(
        "request_id", "report", *RANGE_COLUMNS
    )
    verdict = (
        F.when(~F.col("report").isin(*REPORTS), "unknown_report")
        .when(F.col("start_date").isNull(), "bad_start")
        .when(F.col("end_date").isNull(), "bad_end")
        .when(F.col("end_date") < F.col("start_date"), "reversed")
        .when(
            (F.col("report") != "total_patients") & (F.col("total_patients") == 0),
            "no_data",
        )
        .otherwise("ok")
    )
    return _with_range_total(parsed_requests, encounters).select(
        *parsed_requests.columns, verdict.alias("verdict")
    )


def answer_total_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Count the encounters in the date range of each valid `total_patients` request."""
    return _with_range_total(
        filter_valid_requests(requests, "total_patients").select(
            "request_id", *RANGE_COLUMNS
        ),
        encounters,
    )
