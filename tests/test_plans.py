"""Tests for query plan scalability: pruning, avoiding recomputation, and handling data skew."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.building import (
    multiset,
    day,
    encounter,
    encounters,
    make_df,
    collect_row_counts,
)
from wardlight.catalog import get_builtin_queries
from wardlight.operators.filters import filter_reportable
from wardlight.operators.lines import flatten_lines
from wardlight.plans.joins import (
    fan_out,
    lookup_join,
    salted_lookup_join,
    with_group_minimum,
    with_group_values,
)
from wardlight.plans.ordering import (
    ascending,
    consecutive_pairs,
    number_rows,
    sort_with_partition_tiebreak,
)
from wardlight.plans.scratch import materialize, scratch_path, scratch_scope
from wardlight.reports.catalog import REPORTS
from wardlight.sources.datasets import load
from wardlight.sources.encounter_table import append_encounters, scan_encounters

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in 12 partitions, about half of them with key 0."""
    df = spark.range(0, 60_000, 1, 12)
    return df.withColumn("key", F.when(F.hash("id") < 0, 0).otherwise(F.col("id")))


def max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_reports_prune_partitions_and_columns_and_scan_once(
    spark, tmp_path, final_plan
):
    row = {
        "faculty": "ER",
        "diagnosis": "Flu",
        "gender": "male",
        "room": "R",
        "doctor_name": "D",
        "birth_date": "4",
    }
    append_encounters(
        encounters(
            spark, [encounter(day(n), services=["ECG"], **row) for n in range(3)]
        ),
        str(tmp_path),
    )
    for name, report in REPORTS.items():
        plan = final_plan(
            report.run(scan_encounters(spark, str(tmp_path)), day(1), day(1))
        )
        (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
        assert read_schema.count(":") <= 2, name
        assert re.search(r"PartitionFilters: \[[^]]*make_date", plan), name
        assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop", plan), name


def test_lines_are_parsed_once_and_never_shuffled(spark, small_dir, final_plan):
    plan = final_plan(
        filter_reportable(
            flatten_lines(load(spark, small_dir, "bundle_lines")), ["id", "faculty"]
        )
    )
    full_parse_pattern = (
        r"from_json\(StructField\(\w+,ArrayType\(StructType\(StructField\(id,"
    )
    assert len(re.findall(full_parse_pattern, plan)) == 1 and "Exchange" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, final_plan):
    plan = final_plan(
        get_builtin_queries()["top_diagnoses_by_age_and_gender"](spark, small_dir)
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_joins_are_null_safe(spark, configure, how, settings):
    configure(settings)
    df = make_df(spark, [("a", 1), (None, 2), ("", 3)], "key string, id int")
    lookup_df = make_df(spark, [("a", "x"), (None, "y")], "key string, value string")
    expected = multiset(
        ("a", 1, "x"), (None, 2, "y"), *([("", 3, None)] if how == "left" else [])
    )
    assert collect_row_counts(lookup_join(df, lookup_df, ["key"], how)) == expected
    assert (
        collect_row_counts(salted_lookup_join(df, lookup_df, ["key"], ["id"], how))
        == expected
    )


def test_with_group_values_uses_aqe_skew_join(skewed, configure, final_plan):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert "skew=true" in final_plan(
        with_group_values(materialize(skewed, "rows"), ["key"], total=F.count("*"))
    )


def test_salting_distributes_hot_key_without_aqe(skewed, configure):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("lowest"))
    unsalted_df = lookup_join(skewed, min_ids_df, ["key"])
    assert max_partition_share(unsalted_df) > 0.5
    for salted_df in (
        salted_lookup_join(skewed, min_ids_df, ["key"], ["id"]),
        with_group_minimum(skewed, ["key"], "id", "lowest"),
    ):
        assert max_partition_share(salted_df) < 0.25
        assert (
            salted_df.exceptAll(unsalted_df).isEmpty() and salted_df.count() == 60_000
        )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_fan_out_of_small_inputs_is_distributed_across_partitions(
    spark, configure, settings
):
    configure(settings)
    keyed_df = spark.range(0, 600, 1, 1).select(F.when(F.col("id") < 100, 1), "id")
    left_df, right_df = (
        materialize(keyed_df.toDF("key", name), name) for name in ("left", "right")
    )
    pairs_df = fan_out(left_df, right_df, ["key"], spread_by=["left"])
    assert max_partition_share(pairs_df) < 0.25
    assert pairs_df.count() == pairs_df.distinct().count() == 100 * 100 + 500 * 500


def test_sort_distributes_equal_keys_across_partitions(skewed, configure):
    configure(NO_COALESCING)
    assert (
        max_partition_share(
            sort_with_partition_tiebreak(skewed.select("key"), ascending(["key"]))
        )
        < 0.25
    )


def test_rows_are_numbered_and_paired_across_partitions(spark, configure):
    configure(NO_COALESCING)
    df = spark.range(25_000, 0, -1, 7)
    assert collect_row_counts(number_rows(df, ascending(["id"]), "number")) == multiset(
        *((n, n) for n in range(1, 25_001))
    )
    pairs_df = consecutive_pairs(df, ascending(["id"]))
    assert collect_row_counts(pairs_df, "earlier.id", "later.id") == multiset(
        *((n, n + 1) for n in range(1, 25_000))
    )


def test_scratch_scope_removes_only_its_own_directory(spark):
    def get_scratch_dir():
        return Path(scratch_path(spark, "table").removeprefix("file:")).parent

    outer_dir = get_scratch_dir()
    with scratch_scope():
        inner_dir = get_scratch_dir()
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_materialize_leaves_session_checkpoint_dir_unset(spark):
    assert materialize(spark.range(3), "numbers").count() == 3
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        "spark.checkpoint.dir", None
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
