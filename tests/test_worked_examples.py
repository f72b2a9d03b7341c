"""Small examples with hand-computed results, to catch logic errors shared by a query and its reference SQL."""

from datetime import date

import pytest

from tests.building import (
    multiset,
    day,
    document,
    encounter,
    encounters,
    make_df,
    write_landing_file,
    make_line,
    line_log,
    resources,
    collect_row_counts,
)
from wardlight.analytics import ages, diagnoses, hospitals, patients, returns
from wardlight.estimates.orders import frequent_orders
from wardlight.maintenance.queries import disease_rate_from_summary
from wardlight.networks.identities import patient_identity_clusters
from wardlight.operators.bundles import flatten_by_type
from wardlight.operators.lines import parse_lines
from wardlight.quality import fields
from wardlight.quality.roles import role_shift_audit
from wardlight.reports.services import service_counts_from_text
from wardlight.sources.landing import stream_bundles


@pytest.fixture
def table(spark):
    """Return a factory that builds encounters from space-separated column names and rows. `on` is a day offset."""

    def build(columns, *rows):
        records = [dict(zip(columns.split(), row)) for row in rows]
        return encounters(
            spark, [encounter(day(record.pop("on", 0)), **record) for record in records]
        )

    return build


def parse_bundles(spark, *bundles):
    return parse_lines(make_df(spark, [(document(*bundles),)], "json_text string"))


def test_identity_clusters_link_transitively_and_ignore_blank_subscriber_ids(table):
    id_pairs = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("a", "2"),
        ("a", ""),
        ("D", ""),
        ("D", None),
        (None, "1"),
        ("E", "3"),
    ]
    assert collect_row_counts(
        patient_identity_clusters(table("patient_id subscriber_id", *id_pairs))
    ) == multiset(
        ("B", "B", 3, 2),
        ("C", "B", 3, 2),
        ("a", "B", 3, 2),
        ("D", "D", 1, 0),
        ("E", "E", 1, 1),
    )


def test_patient_summary_uses_latest_non_empty_value_per_field(table):
    df = table(
        "on patient_id hospital_name patient_name address diagnosis services",
        (0, "P", "H", "Zed", "Old Road", "Flu", ["ECG", None, "ECG"]),
        (4, "P", "", "Ann", "", "Cold", None),
        (4, "P", None, "Bea", None, "", []),
        (9, "P", "H", "", None, "", ["MRI"]),
        (9, None, "H", "Nobody", None, "Flu", None),
    )
    assert collect_row_counts(patients.patient_summary(df)) == multiset(
        ("P", 4, day(0), day(9), 2, 3, "Bea", "Old Road", None, "Cold")
    )


def test_disease_rate_from_summary_combines_landed_and_stored_encounters(
    spark, table, tmp_path
):
    stored_df = table(
        "on faculty diagnosis",
        (0, "ER", "Flu"),
        (1, "ER", "Cold"),
        (1, None, "Flu"),
        (-200, "ER", "Old"),
    )
    stored_df.write.parquet(str(tmp_path / "encounters.parquet"))
    payload = document(
        resources(faculty="ER"),
        resources(faculty="ER"),
        resources(faculty="Eyes", diagnosis="Stye"),
    )
    landed_df = line_log(
        spark,
        [
            make_line(1, payload),
            make_line(2, "not a document"),
            make_line(3, payload, arrived=24 * 13),
        ],
    )
    landed_df.write.parquet(str(tmp_path / "bundle_lines.parquet"))
    rates = disease_rate_from_summary(spark, str(tmp_path))
    assert collect_row_counts(
        rates, "faculty", "diagnosis", "patient_count", "total_patients", "disease_rate"
    ) == multiset(
        ("ER", "Flu", 3, 4, 0.75),
        ("ER", "Cold", 1, 4, 0.25),
        ("Eyes", "Stye", 1, 1, 1.0),
    )


def test_revisit_rate_includes_last_day_of_window(table):
    revisit_days = {"week": 7, "month": 30, "late": 31, "same day": 0}
    rows = [(0, patient, "H", "ER") for patient in revisit_days] + [
        (offset, patient, None, None) for patient, offset in revisit_days.items()
    ]
    df = table(
        "on patient_id hospital_name faculty",
        *rows,
        (2, "too recent to judge", "H", "ER"),
    )
    assert collect_row_counts(returns.revisit_rate(df)) == multiset(
        ("H", "ER", 4, 1, 2, 0.5)
    )


def test_cohort_retention_is_per_hospital_and_includes_inactive_months(table):
    df = table(
        "on patient_id hospital_name",
        (0, "A", "H"),
        (30, "B", "H"),
        (60, "A", "H"),
        (61, "A", "H"),
        (31, "A", "G"),
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert collect_row_counts(returns.cohort_retention(df)) == multiset(
        *[
            ("H", january, 0, 2, 2, 1.0),
            ("H", january, 1, 2, 0, 0.0),
            ("H", january, 2, 2, 1, 0.5),
        ],
        *[("G", february, 0, 1, 1, 1.0), ("G", february, 1, 1, 0, 0.0)],
    )


def test_doctor_service_intensity_compares_orders_to_global_diagnosis_means(table):
    df = table(
        "hospital_name doctor_name diagnosis services",
        ("H", "A", "Flu", ["x", "x", "y"]),
        ("H", "A", None, None),
        ("H", "B", "Flu", ["x", None]),
        ("H", "C", None, []),
        (None, "D", "Flu", ["x", "y"]),
    )
    assert collect_row_counts(hospitals.doctor_service_intensity(df)) == multiset(
        ("H", "A", 2, 3, 2.0, 1.5, 1),
        ("H", "B", 1, 1, 2.0, 0.5, 2),
        ("H", "C", 1, 0, 0.0, None, 2),
    )


def test_rollup_counts_distinct_patients_and_separates_subtotals_from_null_keys(table):
    df = table(
        "hospital_name faculty room patient_id services",
        *[("H", "ER", "1", "P", ["x"])] * 2,
        ("H", "ER", None, "P", None),
        ("H", None, None, None, ["x", None]),
    )
    assert collect_row_counts(hospitals.hospital_rollup(df)) == multiset(
        *[
            (3, "H", "ER", "1", 2, 1, 2),
            (3, "H", "ER", None, 1, 1, 0),
            (3, "H", None, None, 1, 0, 1),
        ],
        *[(2, "H", "ER", None, 3, 1, 2), (2, "H", None, None, 1, 0, 1)],
        *[(1, "H", None, None, 4, 1, 3), (0, None, None, None, 4, 1, 3)],
    )


def test_previous_rate_is_zero_without_cases_and_null_without_encounters(table):
    df = table(
        "on faculty diagnosis",
        (0, "ER", None),
        (31, "ER", None),
        (31, "ER", "Flu"),
        (91, "ER", "Flu"),
    )
    assert collect_row_counts(
        diagnoses.monthly_disease_trend(df).drop("faculty")
    ) == multiset(
        (None, day(0), 1, 1.0, None),
        (None, day(31), 1, 0.5, 1.0),
        ("Flu", day(31), 1, 0.5, 0.0),
        ("Flu", day(91), 1, 1.0, None),
    )


def test_secondary_diagnoses_count_once_per_bundle(spark):
    def make_resource(*texts):
        return {"reasonCode": [{"text": text} for text in texts]}

    documents = parse_bundles(
        spark,
        [make_resource("Flu", "Cough", ""), make_resource("Cough", "Flu")],
        [make_resource("Flu")],
        [make_resource("", "Cough")],
    )
    assert collect_row_counts(diagnoses.secondary_diagnoses(documents)) == multiset(
        ("Flu", "Cough", 1, 2, 0.5)
    )


def test_top_diagnoses_break_ties_by_name(table):
    cases = [("17", "male", name) for name in ("b", "b", "a", "C", "")]
    df = table(
        "birth_date gender diagnosis",
        *cases,
        ("18", "", "a"),
        ("18", None, "a"),
        ("?", "", "a"),
    )
    assert collect_row_counts(
        ages.top_diagnoses_by_age_and_gender(df, day(0), 2)
    ) == multiset(
        ("child", "male", 1, "b", 2, 0.5),
        ("child", "male", 2, "C", 1, 0.25),
        ("adult", "", 1, "a", 1, 1.0),
    )


def test_expected_cases_reflect_hospital_age_distribution(table):
    # The overall flu rate is 1/4 for children and 1/2 for elderly patients.
    hospital_h_rows = [
        ("H", "5", "Flu"),
        ("H", "5", None),
        ("H", "5", ""),
        ("H", "70", None),
    ]
    other_rows = [
        ("G", "5", None),
        ("G", "70", "Flu"),
        ("G", None, "Flu"),
        (None, "70", "Flu"),
    ]
    df = table("hospital_name birth_date diagnosis", *hospital_h_rows, *other_rows)
    assert collect_row_counts(
        ages.age_standardized_disease_rate(df, day(0))
    ) == multiset(("H", "Flu", 1, 1.25, 1 / 1.25), ("G", "Flu", 1, 0.75, 1 / 0.75))


def test_age_quartiles_are_not_interpolated(table):
    df = table(
        "birth_date diagnosis",
        *((age, "Flu") for age in ("-1", "10", "10", "30", "80", "1700")),
        ("5", ""),
    )
    assert collect_row_counts(ages.age_quartiles_by_diagnosis(df, day(0))) == multiset(
        ("Flu", 5, -1, 10, 10, 30, 80)
    )


def test_frequent_orders_are_ranked_against_all_orders(table):
    df = table(
        "diagnosis services",
        ("Flu", ["y", "y", "x", None]),
        ("Cold", ["z"]),
        ("", ["x"] * 9),
    )
    assert collect_row_counts(frequent_orders(df, 2)) == multiset(
        (1, "Flu", "y", 2, 4), (2, "Cold", "z", 1, 4)
    )


def test_missing_practitioner_shifts_positional_roles_but_not_type_based_roles(spark):
    documents = parse_bundles(
        spark,
        resources(),
        [
            resource
            for resource in resources()
            if resource["resourceType"] != "Practitioner"
        ],
        [],
    )
    assert collect_row_counts(role_shift_audit(documents)) == multiset(
        ("General", 2, 1, 1, 1, 1, 1), (None, 1, 0, 0, 0, 0, 0)
    )
    assert collect_row_counts(
        flatten_by_type(documents), "doctor_name", "hospital_name", "faculty", "room"
    ) == multiset(
        ("Dr A", "General", "Cardio", "R1"),
        (None, "General", "Cardio", "R1"),
        (None, None, None, None),
    )


def test_field_completeness_distinguishes_null_from_blank(table):
    report = fields.field_completeness(
        table("room", (None,), ("",), ("  ",), ("\t",), ("é\U0001f600x",))
    )
    assert report.count() == 13
    assert collect_row_counts(report.filter("field IN ('room', 'id')")) == multiset(
        (None, "room", 5, 1, 2, 4, 3, 0.4), (None, "id", 5, 5, 0, 0, None, 0.0)
    )


def test_classifies_all_birth_date_formats(table):
    samples_by_format = {
        "missing": [" ", None],
        "age": [" +7", "199"],
        "year": ["200"],
        "day_month_year": ["29-2-2024"],
        "iso": ["2024-02-29"],
        "unreadable": ["10000", "2024-2-29", "29-2-2023"],
    }
    report = fields.birth_date_forms(
        table(
            "birth_date",
            *((text,) for texts in samples_by_format.values() for text in texts),
        )
    )
    assert collect_row_counts(report) == multiset(
        *(
            (None, format_name, len(texts), len(texts) / 10, texts[0])
            for format_name, texts in samples_by_format.items()
        )
    )


def test_spellings_normalize_case_whitespace_and_unicode_but_preserve_accents(table):
    names = ["Fièvre q", "Fièvre q", " FIÈVRE\t Q", "Fievre q", " ", None]
    assert collect_row_counts(
        fields.diagnosis_spellings(table("diagnosis", *zip(names)))
    ) == multiset(
        (names[0], "fièvre q", names[0], 2, 3),
        (names[2], "fièvre q", names[0], 1, 3),
        (names[3], "fievre q", names[3], 1, 1),
    )


def test_service_counts_handle_valid_and_malformed_json(spark):
    # The second list is intentionally truncated.
    raw_services = ['["ECG",null,"Blood, full"]', '["ECG","Xr', "ECG", "[]", None]
    rows = [("2024", "01", "09", text) for text in raw_services] + [
        ("2024", "01", "10", '["too late"]')
    ]
    df = make_df(spark, rows, "year string, month string, day string, services string")
    assert collect_row_counts(service_counts_from_text(df, day(0), day(8))) == multiset(
        ("ECG", 3), ("Blood, full", 1), ("Xr", 1), ("", 1)
    )


def test_stream_bundles_processes_each_file_once(spark, tmp_path):
    landing, archive, checkpoint = (
        str(tmp_path / name) for name in ("landing", "archive", "checkpoint")
    )
    for name, bundles in (("first", [[], []]), ("second", [])):
        write_landing_file(
            tmp_path / "landing",
            f"{name}.json",
            document(*bundles, id=name),
            "no document",
        )
        writer = stream_bundles(spark, landing).writeStream.trigger(availableNow=True)
        writer.start(archive, checkpointLocation=checkpoint).awaitTermination()
    archived_df = spark.read.parquet(archive).selectExpr(
        "id", "size(transactions.entry)"
    )
    assert collect_row_counts(archived_df) == multiset(("first", 2), ("second", 0))
