"""Builders for small test inputs. All people, places, insurance IDs and records in the tests are fictional."""

import json
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.schema import ENCOUNTER_SCHEMA, LINE_LOG_SCHEMA

BASE_DATE = date(2024, 1, 1)


def day(offset: int) -> date:
    """Return the date `offset` days after 2024-01-01."""
    return BASE_DATE + timedelta(offset)


def timestamp_at_hour(offset: float) -> datetime:
    """Return the timestamp `offset` hours after 2024-06-01 00:00 UTC."""
    return datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def encounter(encounter_date: date | str = BASE_DATE, **overrides) -> dict:
    encounter_date = (
        date.fromisoformat(encounter_date)
        if isinstance(encounter_date, str)
        else encounter_date
    )
    return {
        **dict.fromkeys(ENCOUNTER_SCHEMA.names),
        "year": encounter_date.year,
        "month": encounter_date.month,
        "day": encounter_date.day,
        **overrides,
    }


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def encounters(spark, rows) -> DataFrame:
    return make_df(spark, rows, ENCOUNTER_SCHEMA)


def resources(
    patient="P1", record="MR1", diagnosis="Flu", faculty="Cardio", services=("ECG",)
) -> list[dict]:
    """Build the resources of a typical bundle, in their standard order."""
    return [
        {"resourceType": "Coverage", "subscriberId": "INS1"},
        {
            "resourceType": "Patient",
            "identifier": [{"value": patient}],
            "name": [{"text": "Pat Example"}],
            "gender": "male",
            "birthDate": "15-06-2006",
            "address": [{"text": "1 Test Road"}],
        },
        {
            "resourceType": "Encounter",
            "identifier": [{"value": record}],
            "reasonCode": [{"text": diagnosis}],
        },
        {"resourceType": "Practitioner", "name": [{"text": "Dr A"}]},
        {"resourceType": "Organization", "name": "General"},
        {"resourceType": "Location", "name": faculty},
        {"resourceType": "Location", "name": "R1"},
        *(
            {
                "resourceType": "ServiceRequest",
                "requester": {"display": "Dr B"},
                "code": {"coding": [{"display": name}]},
            }
            for name in services
        ),
    ]


def document(*bundles: list, id="D1") -> str:
    """Build a single-line JSON document with one bundle per resource list."""
    entries = [
        {"entry": [{"resource": resource} for resource in bundle]} for bundle in bundles
    ]
    return json.dumps({"id": id, "transactions": {"entry": entries}})


def make_line(
    line_id: int,
    text: str,
    arrived: float = 0,
    sent: float | None = None,
    sender: str = "site",
) -> dict:
    return {
        "line_id": line_id,
        "file_name": f"{sender}/{arrived}.json",
        "sender": sender,
        "sent_at": None if sent is None else timestamp_at_hour(sent),
        "arrived_at": timestamp_at_hour(arrived),
        "json_text": text,
    }


def line_log(spark, lines) -> DataFrame:
    return make_df(spark, lines, LINE_LOG_SCHEMA)


def write_landing_file(landing_dir: Path, name: str, *lines: str) -> None:
    """Write a JSON Lines file to a landing directory."""
    (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / name).write_text(
        "".join(line + "\n" for line in lines), encoding="utf-8"
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in selected_df.collect()
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def list_data_files(table_dir: Path) -> set[Path]:
    """Return the Parquet files of a date-partitioned table."""
    return set(table_dir.glob("year=*/month=*/day=*/part-*"))
