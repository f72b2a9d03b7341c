"""Export reports and their underlying encounters as sorted JSON records."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardlight.arguments import DateLike
from wardlight.functions.dates import ingest_date
from wardlight.operators.filters import filter_date_range
from wardlight.reports.catalog import REPORTS
from wardlight.sources.records import export_records, read_numbered_records

EXPORT_COLUMNS = (
    "hospital_name",
    "faculty",
    "ingest_date",
    "medical_record_id",
    "patient_id",
    "doctor_name",
    "diagnosis",
)


def export_reports(
    encounters: DataFrame,
    start: DateLike,
    end: DateLike,
    output: str,
    as_of: DateLike | None = None,
) -> dict[str, StructType]:
    """Write each of the ten reports to `output/NAME`, overwriting previous output, and return their schemas.

    All plans are built first, so the dates are validated before anything is written. The exports then run
    concurrently: each scans only the one or two columns it needs, and one job's final tasks overlap another's scan.
    """
    reports = {
        name: report.run(encounters, start, end, as_of)
        for name, report in REPORTS.items()
    }
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(report_df.sparkSession)(export_records),
                report_df,
                f"{output}/{name}",
                REPORTS[name].keys,
                replace=True,
            )
            for name, report_df in reports.items()
        ]
    for future in futures:
        future.result()
    return {name: report_df.schema for name, report_df in reports.items()}


def read_published_reports(
    spark: SparkSession, output: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Read published reports into a long-format DataFrame with one row per record and measure.

    `label_1` and `label_2` hold a record's string fields, `measure` the measure name and `amount` its value.
    """
    fields = {field.name: field for schema in schemas.values() for field in schema}
    measures = [
        name
        for name, field in fields.items()
        if not isinstance(field.dataType, StringType)
    ]
    label_cols = {
        report: [name for name in schema.names if name not in measures]
        for report, schema in schemas.items()
    }
    labels = F.coalesce(
        *(
            F.when(F.col("export") == report, F.array(*names))
            for report, names in label_cols.items()
        )
    )

    paths = [f"{output}/{name}" for name in schemas]
    records = read_numbered_records(
        spark, paths, StructType(list(fields.values()))
    ).select(
        F.col("export").alias("report"),
        "record_no",
        F.get(labels, 0).alias("label_1"),
        F.get(labels, 1).alias("label_2"),
        *(F.col(name).cast("double") for name in measures),
    )
    unpivoted = records.unpivot(
        ["report", "record_no", "label_1", "label_2"], measures, "measure", "amount"
    )
    return unpivoted.filter(F.col("amount").isNotNull())


def export_encounters(
    encounters: DataFrame,
    start: DateLike,
    end: DateLike,
    output: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
) -> StructType:
    """Export `columns` for every encounter in the date range, sorted by those columns, and return the schema."""
    export_df = (
        filter_date_range(encounters, start, end)
        .select("*", ingest_date())
        .select(*columns)
    )
    export_records(export_df, output, columns)
    return export_df.schema
