"""Tests for the ten reports and their export, using twelve hand-written encounters."""

import json

import pytest

from tests.building import multiset, encounter, encounters, collect_row_counts
from wardlight.functions.dates import DAY_MONTH_YEAR, ISO_DATE
from wardlight.operators.services import explode_services
from wardlight.reports import ages, publishing, services
from wardlight.reports.catalog import REPORTS
from wardlight.sources.records import (
    export_crosstab,
    export_records,
    read_crosstab,
    read_numbered_records,
)

DATE_RANGE = ("2023-12-30", "2024-01-02")
AS_OF = "2024-06-15"

COLUMNS = (
    "doctor_name",
    "faculty",
    "room",
    "gender",
    "birth_date",
    "diagnosis",
    "services",
)
ROWS = [
    ("2023-12-29", "Dr A", "Cardio", "R1", "male", "1980", "Flu", ["ECG"]),
    (
        "2023-12-30",
        "Dr A",
        "Cardio",
        "R1",
        "male",
        "15-06-2006",
        "Flu",
        ["ECG", "Xray"],
    ),
    (
        "2023-12-31",
        "Dr A",
        "Cardio",
        "R1",
        "female",
        "16-06-2006",
        "Flu",
        ["ECG", "ECG"],
    ),
    ("2024-01-01", "Dr B", "Cardio", "R2", "female", "1964", "Angina", ["Blood, full"]),
    ("2024-01-01", "Dr B", "Cardio", "R2", "male", "59", None, []),
    ("2024-01-01", None, "Peds", "R3", "other", "5-3-2020", "Cold", ["Xray"]),
    ("2024-01-01", "Dr C", "Peds", "R3", None, "1990-05-17", "Asthma", ["MRI"]),
    ("2024-01-02", "Dr C", None, None, "male", "1824", "Flu", ["Xray"]),
    ("2024-01-02", "Dr C", "ER", "R4", "female", "1825", None, None),
    ("2024-01-02", "Dr A", "ER", "R4", "male", "2030", None, ["ECG"]),
    ("2024-01-02", "Dr B", "ER", "R4", "female", "40", "", ["Xray"]),
    ("2024-01-03", "Dr B", "Peds", "R3", "male", "10", "Cold", ["MRI"]),
]

# Expected rows for each report, in export order.
EXPECTED = {
    "total_patients": [(10,)],
    "patients_by_doctor": [("Dr A", 3), ("Dr B", 3), ("Dr C", 3)],
    "patients_by_faculty": [("Cardio", 4), ("ER", 3), ("Peds", 2)],
    "disease_rate_by_faculty": [
        ("Cardio", "Angina", 1, 4, 1 / 4),
        ("Cardio", "Flu", 2, 4, 2 / 4),
        ("Cardio", None, 1, 4, 1 / 4),
        ("ER", "", 1, 3, 1 / 3),
        ("ER", None, 2, 3, 2 / 3),
        ("Peds", "Asthma", 1, 2, 1 / 2),
        ("Peds", "Cold", 1, 2, 1 / 2),
    ],
    "most_common_disease": [
        ("Cardio", "Flu", 2),
        ("ER", None, 2),
        ("Peds", "Asthma", 1),
    ],
    "age_group_counts": [(3, 3, 2)],
    "average_age_by_diagnosis": [("Angina", 60), ("Cold", 4), ("Flu", 17)],
    "service_counts": [
        ("", 1),
        ("Blood, full", 1),
        ("ECG", 4),
        ("MRI", 1),
        ("Xray", 4),
    ],
    "services_by_room": [("R1", 4), ("R2", 2), ("R3", 2), ("R4", 3)],
    "service_by_gender": [
        ("", 0, 1, 0),
        ("Blood, full", 1, 0, 0),
        ("ECG", 2, 2, 0),
        ("Xray", 1, 2, 1),
    ],
}


@pytest.fixture(scope="module")
def table(spark):
    return encounters(
        spark,
        [
            encounter(encounter_date, **dict(zip(COLUMNS, values)))
            for encounter_date, *values in ROWS
        ],
    )


def read_json_records(directory):
    return [
        json.loads(line)
        for path in sorted(directory.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows(table, name):
    assert collect_row_counts(REPORTS[name].run(table, *DATE_RANGE, AS_OF)) == multiset(
        *EXPECTED[name]
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_date_range_with_no_rows(table, name):
    expected = {
        "total_patients": multiset((0,)),
        "age_group_counts": multiset((0, 0, 0)),
    }.get(name, multiset())
    assert (
        collect_row_counts(REPORTS[name].run(table, "2020-01-01", "2020-12-31"))
        == expected
    )


@pytest.mark.parametrize(
    ("start", "end", "complaint"),
    [
        (None, "2024-01-01", "start date is missing"),
        ("2024-01-01", None, "end date is missing"),
        ("01-01-2024", "2024-01-01", "year-month-day"),
        ("2024-01-01", "2024-01-02\n", "year-month-day"),
        ("2023-02-29", "2024-01-01", "not a real date"),
        ("2024-01-02", "2024-1-1", "before the start"),
    ],
)
def test_invalid_date_range_fails_fast(table, tmp_path, start, end, complaint):
    for report in REPORTS.values():
        with pytest.raises(ValueError, match=complaint):
            report.run(table, start, end)
    for export in (publishing.export_reports, publishing.export_encounters):
        with pytest.raises(ValueError, match=complaint):
            export(table, start, end, str(tmp_path / "out"))
    assert not any(tmp_path.iterdir())


def test_empty_service_lists_can_be_excluded(table):
    assert collect_row_counts(
        services.service_counts(table, *DATE_RANGE, count_empty=False)
    ) == multiset(*EXPECTED["service_counts"][1:])
    by_gender_df = services.service_by_gender(table, *DATE_RANGE, count_empty=False)
    assert collect_row_counts(by_gender_df) == multiset(
        *EXPECTED["service_by_gender"][1:]
    )
    by_room_df = services.services_by_room(table, *DATE_RANGE, count_empty=False)
    assert collect_row_counts(by_room_df) == multiset(
        ("R1", 4), ("R2", 1), ("R3", 2), ("R4", 2)
    )
    assert (
        explode_services(table).count(),
        explode_services(table, count_empty=False).count(),
    ) == (14, 12)


def test_gender_pivot_infers_columns_up_to_pivot_max_values(table, configure):
    assert services.service_by_gender(table, *DATE_RANGE).columns == [
        "service",
        "female",
        "male",
        "other",
    ]
    configure({"spark.sql.pivotMaxValues": "2"})
    with pytest.raises(ValueError, match="more than 2"):
        services.service_by_gender(table, *DATE_RANGE)


def test_export_disambiguates_colliding_gender_column_names(spark, tmp_path, configure):
    genders = ["", "Male", "male", "male", "service"]
    rows = [encounter(gender=gender, services=["ECG"]) for gender in genders] + [
        encounter(gender="Male", services=[])
    ]
    encounters_df = encounters(spark, rows)
    date_range = ("2024-01-01", "2024-01-01")
    export_records(
        services.service_by_gender(encounters_df, *date_range),
        str(tmp_path / "columns"),
        ["service"],
    )
    assert read_json_records(tmp_path / "columns")[1] == {
        "service": "ECG",
        "": 1,
        "Male": 1,
        "male_2": 2,
        "service_2": 1,
    }

    configure({"spark.sql.pivotMaxValues": "2"})
    report_df = services.service_by_every_gender(encounters_df, *date_range)
    export_crosstab(report_df, str(tmp_path / "flat"), ["service"])
    assert read_json_records(tmp_path / "flat") == [
        {"service": "", "": 0, "Male": 1, "male": 0, "_service": 0},
        {"service": "ECG", "": 1, "Male": 1, "male": 2, "_service": 1},
    ]
    cells_df = read_crosstab(
        spark,
        str(tmp_path / "flat"),
        report_df.drop("totals").schema,
        "gender",
        "total",
    )
    assert dict(
        cells_df.filter("service = 'ECG'").drop("service").collect()
    ) == multiset(*genders)


def test_age_reports_can_accept_iso_dates(table):
    formats = (DAY_MONTH_YEAR, ISO_DATE)
    assert collect_row_counts(
        ages.age_group_counts(table, *DATE_RANGE, AS_OF, formats)
    ) == multiset((3, 4, 2))
    assert ("Asthma", 34) in collect_row_counts(
        ages.average_age_by_diagnosis(table, *DATE_RANGE, AS_OF, formats)
    )


def test_export_reports_sorts_records_keeps_nulls_and_overwrites_previous_run(
    table, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    publishing.export_reports(table, "2023-01-01", "2024-12-31", str(tmp_path), AS_OF)
    publishing.export_reports(table, *DATE_RANGE, str(tmp_path), AS_OF)
    assert {
        name: [tuple(record.values()) for record in read_json_records(tmp_path / name)]
        for name in REPORTS
    } == EXPECTED


def test_export_records_does_not_overwrite_by_default(table, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        export_records(table, str(tmp_path))


def test_records_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "1500",
        }
    )
    source_df = spark.range(3000, 0, -1)
    export_records(source_df, str(tmp_path / "numbers"), ["id"])
    assert len(list(tmp_path.glob("numbers/part-*"))) > 1
    numbered_df = read_numbered_records(
        spark, [str(tmp_path / "numbers")], source_df.schema
    )
    assert collect_row_counts(numbered_df) == multiset(
        *(("numbers", n, n) for n in range(1, 3001))
    )
