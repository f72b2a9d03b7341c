"""Batch processing of requests for reports that sum daily counts.

Requests often share a date range, so each distinct range is computed once and the result is reused for all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import most_frequent, share
from wardlight.functions.services import service_count
from wardlight.operators.filters import filter_reportable
from wardlight.operators.services import service_orders
from wardlight.plans.joins import fan_out, lookup_join
from wardlight.plans.scratch import materialize
from wardlight.reports.ledgers import calendar_of, ledgers_of, range_sum
from wardlight.reports.requests import (
    RANGE_COLUMNS,
    filter_valid_requests,
    bundle_requests,
    join_answers_to_requests,
    with_matching_blocks,
    explode_request_ids,
    with_calendar_bounds,
    build_range_tiles,
)
from wardlight.reports.services import zero_fill_totals
from wardlight.schema import DATE_COLUMNS


def _sum_counts() -> Column:
    return F.sum("count").alias("count")


def _count_per_day(df: DataFrame, *keys: str, weight: Column | int = 1) -> DataFrame:
    return materialize(
        df.groupBy(*DATE_COLUMNS, *keys).agg(F.sum(F.lit(weight)).alias("count")),
        "daily_counts",
    )


def _count_per_block(df: DataFrame, tiles: DataFrame, *keys: str) -> DataFrame:
    daily = _count_per_day(df, *keys)
    return materialize(
        with_matching_blocks(daily, tiles).groupBy("block", *keys).agg(_sum_counts()),
        "blocks",
    )


def _sum_tiles(blocks: DataFrame, tiles: DataFrame, *keys: str) -> DataFrame:
    return (
        fan_out(tiles, blocks, ["block"], spread_by=RANGE_COLUMNS)
        .groupBy(*RANGE_COLUMNS, *keys)
        .agg(_sum_counts())
    )


def _sum_ledgers_in_range(
    prefix_sums: DataFrame, ranges: DataFrame, *keys: str
) -> DataFrame:
    """Cross join prefix sums with date ranges, keeping pairs with a positive range total as `count`."""
    return (
        fan_out(prefix_sums, ranges, [], keys)
        .withColumn("count", range_sum("count"))
        .filter(F.col("count") > 0)
    )


def count_per_request(
    df: DataFrame, requests: DataFrame, key: str, name: str, weight: Column | int = 1
) -> DataFrame:
    """Return the weighted row count in each request's date range, per `request_id` and `key`, as column `name`."""
    daily = _count_per_day(df, key, weight=weight)
    calendar = calendar_of(daily)
    counts = _sum_ledgers_in_range(
        ledgers_of(daily, calendar, [key], "count"),
        with_calendar_bounds(calendar, bundle_requests(requests)),
        key,
    )
    return explode_request_ids(counts, key, F.col("count").alias(name))


def answer_faculty_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute `patients_by_faculty` for each valid request for that report."""
    valid_requests = filter_valid_requests(requests, "patients_by_faculty")
    return count_per_request(
        filter_reportable(encounters, ["faculty"]),
        valid_requests,
        "faculty",
        "patient_count",
    )


def answer_doctor_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute `patients_by_doctor` for each valid request for that report."""
    valid_requests = filter_valid_requests(requests, "patients_by_doctor")
    return count_per_request(
        filter_reportable(encounters, ["doctor_name"]),
        valid_requests,
        "doctor_name",
        "patient_count",
    )


def answer_service_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute `service_counts` for each valid request for that report."""
    valid_requests = filter_valid_requests(requests, "service_counts")
    return count_per_request(
        service_orders(encounters, count_empty=True), valid_requests, "service", "total"
    )


def answer_room_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute `services_by_room` for each valid request for that report."""
    valid_requests = filter_valid_requests(requests, "services_by_room")
    weight = F.greatest(service_count(), F.lit(1))
    return count_per_request(
        filter_reportable(encounters, ["room"]),
        valid_requests,
        "room",
        "total_service",
        weight,
    )


def answer_gender_requests(requests: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute `service_by_every_gender` for each valid `service_by_gender` request."""
    orders = service_orders(filter_reportable(encounters, ["gender"]), count_empty=True)
    daily = _count_per_day(orders, "service", "gender")
    range_keys = ["from_day", "to_day"]
    calendar = calendar_of(daily)
    request_groups = with_calendar_bounds(
        calendar, bundle_requests(filter_valid_requests(requests, "service_by_gender"))
    )
    ranges = materialize(request_groups.select(*range_keys).distinct(), "ranges")
    gender_counts = _sum_ledgers_in_range(
        ledgers_of(daily, calendar, ["gender"], "count"), ranges, "gender"
    )
    genders = gender_counts.groupBy(*range_keys).agg(
        F.sort_array(F.collect_list("gender")).alias("genders")
    )
    requests_with_genders = materialize(
        lookup_join(request_groups, genders, range_keys), "questions"
    )

    gender_sums = F.collect_list(F.struct("gender", "first_day", "count")).alias(
        "parts"
    )
    by_gender = (
        ledgers_of(daily, calendar, ["service", "gender"], "count")
        .groupBy("service")
        .agg(gender_sums)
    )
    prefix_sums = ledgers_of(daily, calendar, ["service"], "count").join(
        by_gender, "service"
    )
    counts = F.transform(
        "parts", lambda part: range_sum(part["count"], part["first_day"])
    )
    totals = zero_fill_totals(
        F.map_filter(
            F.map_from_arrays("parts.gender", counts), lambda _, count: count > 0
        ),
        "genders",
    )
    return explode_request_ids(
        _sum_ledgers_in_range(prefix_sums, requests_with_genders, "service"),
        "service",
        totals.alias("totals"),
    )


def answer_disease_rate_requests(
    requests: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute `disease_rate_by_faculty` for each valid request for that report."""
    daily = _count_per_day(
        filter_reportable(encounters, ["faculty"]), "faculty", "diagnosis"
    )
    calendar = calendar_of(daily)
    request_groups = with_calendar_bounds(
        calendar,
        bundle_requests(filter_valid_requests(requests, "disease_rate_by_faculty")),
    )
    faculty_sums = ledgers_of(daily, calendar, ["faculty"], "count").toDF(
        "faculty", "faculty_first_day", "faculty_count"
    )
    prefix_sums = lookup_join(
        ledgers_of(daily, calendar, ["faculty", "diagnosis"], "count"),
        faculty_sums,
        ["faculty"],
    )
    counts = _sum_ledgers_in_range(
        prefix_sums, request_groups, "faculty", "diagnosis"
    ).withColumnRenamed("count", "patient_count")
    with_totals = counts.withColumn(
        "total_patients", range_sum("faculty_count", "faculty_first_day")
    )
    rate = share("patient_count", "total_patients").alias("disease_rate")
    return explode_request_ids(
        with_totals, "faculty", "diagnosis", "patient_count", "total_patients", rate
    )


def _filter_top_diagnosis_candidates(blocks: DataFrame) -> DataFrame:
    """Prune block counts to diagnoses that could be the most frequent in their faculty for some date range.

    To tie or exceed the faculty's overall top diagnosis over a range, a diagnosis must do so in at least one block.
    """
    totals = blocks.groupBy("faculty", "diagnosis").agg(_sum_counts())
    top_diagnoses = totals.groupBy("faculty").agg(
        most_frequent("diagnosis", "count").alias("diagnosis")
    )
    thresholds = lookup_join(blocks, top_diagnoses, ["faculty", "diagnosis"]).select(
        "block", "faculty", F.col("count").alias("mark")
    )
    qualifying = lookup_join(blocks, thresholds, ["block", "faculty"], "left").filter(
        F.col("count") >= F.zeroifnull("mark")
    )
    candidates = qualifying.select("faculty", "diagnosis").distinct()
    return materialize(
        lookup_join(blocks, candidates, ["faculty", "diagnosis"]), "contenders"
    )


def answer_common_disease_requests(
    requests: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute `most_common_disease` for each valid request for that report."""
    valid_requests = filter_valid_requests(requests, "most_common_disease")
    tiles = build_range_tiles(valid_requests)
    blocks = _count_per_block(
        filter_reportable(encounters, ["faculty"]), tiles, "faculty", "diagnosis"
    )
    counts = _sum_tiles(
        _filter_top_diagnosis_candidates(blocks), tiles, "faculty", "diagnosis"
    )
    top_diagnoses = counts.groupBy(*RANGE_COLUMNS, "faculty").agg(
        most_frequent("diagnosis", "count").alias("diagnosis"),
        F.max("count").alias("patient_count"),
    )
    return join_answers_to_requests(top_diagnoses, valid_requests)
