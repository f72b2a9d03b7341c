"""Readers and writers for sorted JSON Lines, the export format for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.files import SUCCESS_MARKER, HadoopFileSystem, ManagedDirectory
from wardlight.plans.joins import lookup_join
from wardlight.plans.ordering import ascending, sort_with_partition_tiebreak
from wardlight.plans.projections import with_computed
from wardlight.plans.scratch import materialize


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending by `keys`, with strings in code point order and nulls last."""
    return sort_with_partition_tiebreak(report, ascending(keys)) if keys else report


def export_records(
    report: DataFrame, path: str, keys: Sequence[str] = (), replace: bool = False
) -> None:
    """Write one JSON object per row, including null fields. `path` must not exist unless `replace` is set.

    Records are sorted by `keys` when the files are read in name order. With `replace`, the previous export's files
    are moved to the hidden `_superseded` directory rather than deleted, so a mistyped path causes no data loss.
    """
    if replace and (
        old_files := HadoopFileSystem(report.sparkSession, path).find(
            f"{path}/{{{SUCCESS_MARKER},part-*.json*}}"
        )
    ):
        backup_dir = ManagedDirectory(
            report.sparkSession, f"{path}/_superseded", "export"
        )
        for file in old_files:
            backup_dir.move(file, f"{backup_dir.path}/{file.rpartition('/')[2]}")
    sort_report(report, keys).write.json(
        path, mode="append" if replace else "errorifexists", ignoreNullFields=False
    )


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the records of an export. Row order is not guaranteed."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _matches_key_name(name: Column, keys: Sequence[str]) -> Column:
    return F.ltrim(name, F.lit("_")).isin(*keys)


def export_crosstab(
    report: DataFrame,
    path: str,
    keys: Sequence[str],
    map_col: str = "totals",
    bulk: bool = False,
) -> None:
    """Write one flat JSON object per row to a new `path`, with its `keys` followed by a field per `map_col` entry.

    Unlike column names, field names may differ only in case. Names that collide with a key get a leading underscore.
    Records are sorted by `keys`, unless `bulk` is set, which writes unsorted gzip files.
    """
    fields = F.transform_keys(
        map_col,
        lambda name, _: F.concat_ws(
            "", F.when(_matches_key_name(name, keys), "_"), name
        ),
    )
    keys_json = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    fields_json = F.to_json(fields)
    fragments = (
        F.nullif(F.substring(part, 2, F.length(part) - 2), F.lit(""))
        for part in (keys_json, fields_json)
    )
    line = F.concat(F.lit("{"), F.concat_ws(",", *fragments), F.lit("}"))
    (report if bulk else sort_report(report, keys)).select(line).write.text(
        path, "gzip" if bulk else None
    )


def read_crosstab(
    spark: SparkSession, path: str, keys: StructType, name_col: str, value_col: str
) -> DataFrame:
    """Read and unpivot `export_crosstab` output to one row per cell, with its `keys`, `name_col` and `value_col`."""
    records = with_computed(
        spark.read.text(path), "record", F.from_json("value", "map<string, string>")
    )
    key_cols = (
        F.col("record")[key.name].cast(key.dataType).alias(key.name) for key in keys
    )
    cells = records.select(
        *key_cols, F.explode("record").alias(name_col, value_col)
    ).filter(~F.col(name_col).isin(*keys.names))
    unescaped_name = F.when(
        _matches_key_name(F.col(name_col), keys.names), F.substr(name_col, F.lit(2))
    ).otherwise(F.col(name_col))
    return cells.withColumns(
        {name_col: unescaped_name, value_col: F.col(value_col).cast("bigint")}
    )


def read_numbered_records(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read several exports, adding each record's directory name (`export`) and position within it (`record_no`).

    Lines are numbered within each file split, then offset using a window over only the per-split row counts.
    The files are scanned just once, because split boundaries depend on the number of active executors.
    """
    split_keys = ["file", "first_byte"]
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("first_byte"),
        F.monotonically_increasing_id().alias("serial"),
        F.from_json("value", schema, {"mode": "FAILFAST"}).alias("record"),
    )
    records = materialize(lines, "records")
    split_stats = (
        records.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
        .withColumn("export", F.element_at(F.split("file", "/"), -2))
    )
    last_record_no = F.sum("size").over(
        Window.partitionBy("export").orderBy(*split_keys)
    )
    offsets = split_stats.select(
        *split_keys, "export", (last_record_no - F.col("last_serial")).alias("shift")
    )
    joined_df = lookup_join(records, materialize(offsets, "splits"), split_keys)
    return joined_df.select(
        "export", (F.col("serial") + F.col("shift")).alias("record_no"), "record.*"
    )
