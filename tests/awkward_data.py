"""Generates a small edge-case dataset with nulls, ties, duplicates, hot keys and malformed text in every table.

All data is synthetic, and the corrupt values are intentional.
"""

import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.building import encounter, make_line, resources
from wardlight.reports.catalog import REPORTS
from wardlight.schema import (
    DOCUMENT_SCHEMA,
    ENCOUNTER_COLUMNS,
    ENCOUNTER_SCHEMA,
    LINE_LOG_SCHEMA,
)

# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    'a "b", c\\',
    "tab\tand\nbreak",
    "～",
    "\U0001f600",
]
DIAGNOSES = [
    "Flu",
    "flu",
    " Flu  ",
    "Café rash",
    "Café  Rash",
    "Angina",
    "Quorvane fever",
]
SERVICES = [
    "ECG",
    "Xray",
    "MRI",
    "Blood, full",
    'Dressing, 4" roll',
    "",
    "～",
    "\U0001f600",
    None,
]
NAMES = [
    "Ann Lee",
    "ann lee",
    "Anne Lee",
    "Ann Lea",
    "Ann Ele",
    "Ánn Lee",
    "A",
    "B",
    "\U0001f600nn Lee",
]
BIRTH_DATES = [
    *(
        "45",
        " 45 ",
        "+30",
        "-5",
        "0",
        "007",
        "17",
        "18",
        "59",
        "60",
        "199",
        "200",
        "-7975",
        "-7976",
        "\t45",
    ),
    *(
        "1824",
        "1825",
        "1964",
        "2030",
        "9999",
        "10000",
        "99999999999",
        "0000000000000000000045",
        "٤٥",
    ),
    *(
        "15-06-2006",
        "16-06-2006",
        "5-3-2020",
        "29-02-1964",
        "29-2-2004",
        "01-03-2006",
        "10-04-1824",
        "45\n",
    ),
    *(
        "31-02-1990",
        "05-03-90",
        "01-01-0000",
        "1-1-0001",
        "10-10-1582",
        "12-08-1975 ",
        "005-03-1990",
        "4.5",
    ),
    *("1990-05-17", "1990-5-17", "1990-02-30", "0000-01-01", "1700-01-01", "unknown"),
]
DATE_STRINGS = [
    *(
        "2023-07-15",
        "2023-12-31",
        "2024-1-1",
        "2024-02-29",
        "2024-03-01",
        "2024-05-10",
        "2024-5-31",
        "2023-07-16",
    ),
    *("0001-01-01", "9999-12-31", "2022-01-01", "2022-02-01"),
]
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "0000-01-01",
    " 2024-01-01",
    "2024-01-01\n",
    "01-01-2024",
    "2024-001-01",
]
ENCOUNTER_DATES = [
    *(
        date(2023, 7, 14),
        date(2023, 7, 15),
        date(2023, 7, 22),
        date(2023, 8, 5),
        date(2023, 8, 11),
    ),
    *(
        date(2023, 12, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 15),
        date(2024, 1, 30),
    ),
    *(
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 4, 1),
        date(2024, 5, 1),
        date(2024, 5, 10),
    ),
    *(date(2024, 5, 11), date(2024, 5, 30), date(2024, 5, 31)),
]
MALFORMED_LINES = [
    *("", " \t", "export halted", "null", "7", "[]", "{}"),
    *('{"id":"D1"', '{"id":"D1"} trailing', '{"id":"a"}{"id":"b"}'),
    *(
        '[{"id":"D1"}]',
        "{'id':'D1'}",
        '{"id":"a"},{"id":"b"}',
        '{"id":"D1","transactions":{"entry":null}}',
    ),
    '{"id":"D1","transactions":{"entry":{"entry":[]}}}',
    '{"id":"D1","transactions":{"entry":[{"entry":[],}]}}',
    '{"id":"D1","transactions":{"entry":[7,null,{},{"entry":{}},{"entry":[7,null,{},{"resource":7}]}]}}',
    '{"transactions":{"entry":[{"entry":[]}]},"a.b":[[1,2.5],[true]],"a":{"b":"x"}}',
]


def _sample_value(
    rng: Random, common_values: list, edge_cases: list = EDGE_CASE_STRINGS
):
    """Return the first common value a third of the time, else a random common value or occasionally an edge case."""
    draw = rng.random()
    return (
        common_values[0]
        if draw < 1 / 3
        else rng.choice(common_values if draw < 0.88 else edge_cases)
    )


def _make_ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def _random_encounter(rng: Random) -> dict:
    return encounter(
        _sample_value(rng, ENCOUNTER_DATES[::-1], ENCOUNTER_DATES),
        id=_sample_value(rng, _make_ids("D", 8)),
        subscriber_id=_sample_value(rng, [None, *_make_ids("INS", 900)], [None, ""]),
        patient_id=_sample_value(rng, ["P-WALKIN", *_make_ids("P", 90)]),
        medical_record_id=_sample_value(rng, _make_ids("MR", 70)),
        patient_name=_sample_value(rng, NAMES),
        gender=_sample_value(rng, ["female", "male", "other", "Male", "a.b`"]),
        birth_date=_sample_value(rng, BIRTH_DATES),
        address=_sample_value(rng, _make_ids("Road ", 3)),
        doctor_name=_sample_value(rng, _make_ids("Dr ", 12)),
        faculty=_sample_value(rng, ["Cardio", "Peds", "ER"]),
        room=_sample_value(rng, _make_ids("R", 9)),
        hospital_name=_sample_value(rng, ["General", "North", "South"]),
        diagnosis=_sample_value(rng, DIAGNOSES[:-1] * 4 + DIAGNOSES[-1:]),
        requester=_sample_value(rng, _make_ids("Dr ", 9)),
        services=(
            None
            if rng.random() < 0.08
            else rng.choices(SERVICES, k=rng.choice([0, 1, 2, 3, 4, 9]))
        ),
    )


def _stringify_encounter(rng: Random, row: dict) -> dict:
    encoded = json.dumps(
        row["services"], separators=(",", ":"), ensure_ascii=rng.random() < 0.5
    )
    corrupted = [
        encoded[:-3],
        encoded.replace("\\", ""),
        f"[{encoded}]",
        f"{encoded} x",
        f" {encoded} ",
        encoded + encoded,
    ]
    services = _sample_value(
        rng,
        [encoded, *corrupted],
        [None, "", "ECG", "[1,2]", "['ECG']", '["ECG",]', '[ "a" , null ]'],
    )
    return {
        **row,
        "services": services,
        **{part: f"{row[part]:02d}" for part in ("year", "month", "day")},
    }


def _random_bundle(rng: Random) -> dict | None:
    items = resources(
        _sample_value(rng, ["P-WALKIN", *_make_ids("P", 40)]),
        _sample_value(rng, _make_ids("MR", 4)),
        _sample_value(rng, DIAGNOSES),
        _sample_value(rng, ["Cardio", "Peds", "[1] Ward"]),
        rng.choices(SERVICES, k=rng.randrange(4)),
    )
    items[2]["reasonCode"] += [
        {"text": _sample_value(rng, DIAGNOSES)} for _ in range(rng.randrange(3))
    ]
    empty_lists = {"identifier": [], "reasonCode": [], "address": []}
    edge_cases = [
        None,
        {},
        empty_lists,
        {"name": [{}]},
        {"code": {}},
        items[2],
        items[3],
    ]
    if rng.random() < 0.3:
        items.insert(rng.randrange(len(items)), rng.choice(edge_cases))
    if rng.random() < 0.2:
        del items[rng.randrange(len(items))]
    bundle = {"entry": [{"resource": item} for item in items]}
    return _sample_value(rng, [bundle], [None, {}, {"entry": []}, {"entry": [None]}])


def _random_document(rng: Random) -> dict:
    bundles = [_random_bundle(rng) for _ in range(rng.choice([0, 1, 1, 1, 2, 5]))]
    return {
        "id": _sample_value(rng, _make_ids("D", 4)),
        "transactions": {"entry": bundles},
    }


def _to_archive_record(document: dict) -> dict:
    """Convert a document to the parsed archive format, serializing `name` lists as JSON strings."""

    def serialize_name(fields: dict) -> dict:
        is_list = isinstance(fields.get("name"), list)
        return {**fields, "name": json.dumps(fields["name"])} if is_list else fields

    return json.loads(json.dumps(document), object_hook=serialize_name)


def _random_lines(rng: Random) -> list[dict]:
    texts = [
        json.dumps(_random_document(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(140)
    ]
    texts += [
        text.replace('[{"text": "1 Test Road"}]', '{"text": "1 Test Road"}')
        for text in texts[:10]
    ]
    texts += rng.choices(texts[:12], k=40) + MALFORMED_LINES
    rng.shuffle(texts)
    lines = []
    for line_id, text in enumerate(texts):
        arrived = rng.choice(
            [-25, -24, 0, 1, 48, 72, 73, 143.99, 144, 155.99, 156, 287, 288]
        )
        sent = rng.choice(
            [
                None,
                arrived + 1,
                *(arrived - hours for hours in (0, 2, 4, 6.01, 24, 24.01, 26)),
            ]
        )
        lines.append(
            make_line(
                line_id,
                text,
                arrived,
                sent,
                _sample_value(rng, ["north", "south", "North"], [""]),
            )
        )
    return lines


def _random_request(rng: Random, request_id: int) -> dict:
    date_parts = rng.choice(
        [
            (2022, 2, 28),
            (2022, 3, 1),
            (2024, 2, 29),
            (2024, 3, 1),
            (2024, 4, 10),
            (2024, 6, 15),
        ]
    )
    return {
        "request_id": request_id,
        "requested_at": datetime(*date_parts, tzinfo=timezone.utc)
        + timedelta(seconds=rng.choice([-1, 0, 86_399])),
        "report": _sample_value(
            rng,
            ["age_group_counts", *["total_patients"] * 6, *REPORTS],
            ["", "Total_Patients"],
        ),
        "startdate": _sample_value(rng, DATE_STRINGS, INVALID_DATES),
        "enddate": _sample_value(
            rng, DATE_STRINGS[5:] + DATE_STRINGS[:5], INVALID_DATES
        ),
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write the five input tables to `output_dir` as Parquet."""
    rng = Random(seed)
    rows = [_random_encounter(rng) for _ in range(700)]
    rows += rng.choices(rows[:20], k=80)
    documents = [_to_archive_record(_random_document(rng)) for _ in range(120)] + [
        {},
        {"id": "D1", "transactions": {}},
    ]
    text_schema = pa.schema([(name, pa.string()) for name in ENCOUNTER_COLUMNS])
    tables = {
        "encounters": pa.Table.from_pylist(rows, to_arrow_schema(ENCOUNTER_SCHEMA)),
        "encounter_text": pa.Table.from_pylist(
            [_stringify_encounter(rng, row) for row in rows], text_schema
        ),
        "bundle_docs": pa.Table.from_pylist(
            documents + documents[:5], to_arrow_schema(DOCUMENT_SCHEMA)
        ),
        "bundle_lines": pa.Table.from_pylist(
            _random_lines(rng), to_arrow_schema(LINE_LOG_SCHEMA)
        ),
        "report_requests": pa.Table.from_pylist(
            [_random_request(rng, request_id) for request_id in range(300)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
