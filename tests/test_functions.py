"""Tests for column functions, using handwritten edge cases and plain Python reference results."""

import json
import unicodedata
from datetime import date, timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df, timestamp_at_hour
from wardlight.functions.ages import (
    age_band,
    age_years,
    date_at_age,
    normalize_birth_date,
)
from wardlight.functions.arrays import non_null_values, nth_item, run_length_encode
from wardlight.functions.dates import (
    DAY_MONTH_YEAR,
    ISO_DATE,
    parse_date_strict,
    utc_date,
)
from wardlight.functions.day_blocks import enclosing_blocks, tiling_blocks
from wardlight.functions.numbers import most_frequent, share, truncated_mean
from wardlight.functions.resources import (
    coding_displays,
    display_name,
    human_name,
    resource_field,
)
from wardlight.functions.services import parse_service_list, service_count, service_set
from wardlight.functions.text import folded

AS_OF = "2024-06-15"

BIRTH_DATES = {
    "45": ("1979-06-15", 45),
    " 45 ": ("1979-06-15", 45),
    "+045": ("1979-06-15", 45),
    "0": ("2024-06-15", 0),
    "-5": ("2029-06-15", -5),
    "-7975": ("9999-06-15", -7975),
    "199": ("1825-06-15", 199),
    "200": ("0200-01-01", None),
    "1824": ("1824-01-01", None),
    "1825": ("1825-01-01", 199),
    "1964": ("1964-01-01", 60),
    "2030": ("2030-01-01", -6),
    "15-06-2006": ("2006-06-15", 18),
    "16-06-2006": ("2006-06-16", 17),
    "5-3-2020": ("2020-03-05", 4),
    **dict.fromkeys(
        [
            "1990-05-17",
            "31-02-1990",
            "29-02-1900",
            "0-1-1990",
            "1-13-1990",
            "05-03-90",
            "01-01-0000",
            "10000",
        ],
        (None, None),
    ),
    **dict.fromkeys(
        [
            "-7976",
            "99999999999",
            "4.5",
            "1_0",
            "45\n",
            "5-3-2020 ",
            "unknown",
            "",
            None,
        ],
        (None, None),
    ),
}


def applied(spark, values, data_type, *columns):
    """Evaluate expressions over a `value` column built from `values`, returning one result per output row."""
    rows = (
        make_df(spark, [(value,) for value in values], f"value {data_type}")
        .select(*columns)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_normalize_birth_date_handles_all_input_formats(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    birth_date = normalize_birth_date("value", AS_OF)
    actual = applied(
        spark,
        BIRTH_DATES,
        "string",
        birth_date.cast("string"),
        age_years(birth_date, AS_OF),
    )
    assert dict(zip(BIRTH_DATES, actual)) == BIRTH_DATES


@pytest.mark.parametrize(
    ("text", "as_of", "age"),
    [
        ("29-02-2000", "2023-02-28", 22),
        ("29-02-2000", "2023-03-01", 23),
        ("45", "2024-02-29", 45),
        ("45", None, 45),
    ],
)
def test_age_years_handles_leap_days(spark, text, as_of, age):
    assert applied(
        spark, [text], "string", age_years(normalize_birth_date("value", as_of), as_of)
    ) == [age]


def test_normalize_birth_date_accepts_custom_formats(spark):
    birth_date = normalize_birth_date(
        "value", AS_OF, (DAY_MONTH_YEAR, ISO_DATE, "dd/MM/yyyy")
    )
    date_strings = ["17-5-1990", "1990-05-17", "17/05/1990", "1990-5-17"]
    assert applied(spark, date_strings, "string", birth_date) == [
        date(1990, 5, 17)
    ] * 3 + [None]


@pytest.mark.parametrize("layout", ["dd-MM-yy", "yyyyMMdd", "d-M/yyyy", "d-d-yyyy", ""])
def test_parse_date_strict_rejects_unsupported_formats(spark, layout):
    with pytest.raises(ValueError, match="layout"):
        parse_date_strict("value", layout)


def test_date_at_age_returns_first_day_at_that_age(spark):
    birthday = date_at_age("value", 18)
    ages = age_years("value", F.date_sub(birthday, 1)), age_years("value", birthday)
    birth_dates = [date(2004, 1, 1) + timedelta(offset) for offset in range(366)]
    assert set(applied(spark, birth_dates, "date", *ages)) == {(17, 18)}


def test_age_bands(spark):
    bands = applied(spark, [-1, 17, 18, 59, 60, None], "int", age_band("value"))
    assert bands == ["child", "child", "adult", "adult", "elder", None]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    dates = applied(
        spark,
        [timestamp_at_hour(-0.001), timestamp_at_hour(23)],
        "timestamp",
        utc_date("value"),
    )
    assert dates == [date(2024, 5, 31), date(2024, 6, 1)]


def test_date_matches_exactly_one_block_only_when_in_range(spark):
    rng = Random(0)
    ordinal_ranges = [
        range(1, 9),
        range(738_000, 738_070),
        range(1, date.max.toordinal() + 1),
    ]
    cases = [
        tuple(date.fromordinal(rng.choice(ordinals)) for _ in range(3))
        for ordinals in ordinal_ranges
        for _ in range(700)
    ]
    cases += [(date.min, date.max, date.min), (date.min, date.max, date.max)]
    match_count = F.size(
        F.array_intersect(tiling_blocks("start", "end"), enclosing_blocks("day"))
    )
    for start, end, day, count in (
        make_df(spark, cases, "start date, end date, day date")
        .select("*", match_count)
        .collect()
    ):
        assert count == (start <= day <= end)


def test_array_functions_handle_nulls_and_empty_arrays(spark):
    arrays = [["b", None, "a", "b"], [None], [], None]
    columns = (
        non_null_values("value"),
        nth_item("value", 2),
        service_count("value"),
        service_set("value"),
    )
    assert applied(spark, arrays, "array<string>", *columns) == [
        (["b", "a", "b"], "a", 3, ["a", "b"]),
        ([], None, 0, []),
        ([], None, 0, []),
        (None, None, 0, []),
    ]


def test_run_length_encode_counts_runs_in_sorted_array(spark):
    runs = applied(
        spark,
        [list("aaabcc"), [""], [], None],
        "array<string>",
        run_length_encode("value"),
    )
    assert runs == [[("a", 3), ("b", 1), ("c", 2)], [("", 1)], [], None]


def test_coding_displays_uses_first_coding(spark):
    resources = [
        {"code": {"coding": [{"display": "ECG"}, {"display": "x"}]}},
        {"code": {"coding": []}},
        None,
    ]
    data_type = "array<struct<code: struct<coding: array<struct<display: string>>>>>"
    columns = coding_displays(resource_field("value", "code")), F.size(
        resource_field("value", "code.coding")
    )
    assert applied(spark, [resources], data_type, *columns) == [
        (["ECG", None, None], 3)
    ]


def test_extracts_human_and_display_names(spark):
    json_arrays = ['[{"text":"Dr A"},{"text":"A"}]', "[{}]", '[{"text":null}]', "[]"]
    names = [*json_arrays, "Cardio", "[1] Ward", '[{"text":"Dr', None]
    assert applied(spark, names, "string", human_name("value")) == ["Dr A", *[None] * 7]
    assert applied(spark, names, "string", display_name("value")) == [
        "Dr A",
        None,
        None,
        None,
        *names[4:],
    ]


def test_parse_service_list_recovers_items_from_malformed_json(spark):
    # These inputs include intentionally malformed JSON.
    cases = {
        '["Blood, full",null,"ECG"]': ["Blood, full", "ECG"],
        "[]": [],
        "": [""],
        "ECG": ["ECG"],
        '["ECG","Xr': ["ECG", "Xr"],
        '["4" roll"," ECG"]': ["4 roll", " ECG"],
        '["4\\" roll","EC': ["4 roll", "EC"],
        "[1,2]": ["1,2"],
        None: None,
    }
    assert applied(spark, cases, "string", parse_service_list("value")) == list(
        cases.values()
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text()), min_size=15), st.booleans())
def test_parse_service_list_round_trips_json(spark, service_lists, ensure_ascii):
    service_lists = [*service_lists, ['a\\"b'] * 20_000]
    encoded = [json.dumps(items, ensure_ascii=ensure_ascii) for items in service_lists]
    decoded = applied(spark, encoded, "string", parse_service_list("value"))
    assert decoded == [
        [item for item in items if item is not None] for items in service_lists
    ]


def test_folded_normalizes_unicode_case_and_whitespace(spark):
    texts = [" Café \t\r\nRASH ", "Café rash", "ΟΔΟΣ", "İz", "ậ", "  "]
    expected = [
        " ".join(unicodedata.normalize("NFC", text).lower().split()) for text in texts
    ]
    assert applied(spark, [*texts, None], "string", folded("value")) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize(
    ("values", "mean"), [([17, 18], 17), ([-1, -2], -1), ([3, None], 3), ([None], None)]
)
def test_truncated_mean_rounds_toward_zero(spark, values, mean):
    assert applied(spark, values, "int", truncated_mean("value")) == [mean]


def test_share_is_null_for_zero_denominator(spark):
    assert applied(spark, [4, 0], "int", share(F.lit(1), "value")) == [0.25, None]


@pytest.mark.parametrize(
    ("counts", "winner"),
    [
        ([("b", 2), ("a", 2), (None, 2)], "a"),
        ([("a", 1), (None, 2)], None),
        ([("", 1), (None, 1)], ""),
    ],
)
def test_most_frequent_breaks_ties_by_lowest_value_nulls_last(spark, counts, winner):
    assert (
        make_df(spark, counts, "value string, n int")
        .agg(most_frequent("value", "n"))
        .first()[0]
        == winner
    )
