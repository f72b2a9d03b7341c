"""Tests for analytics queries on boundary conditions and on inputs too expensive for a naive query plan."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

from tests.building import multiset, day, encounter, encounters, collect_row_counts
from wardlight.analytics.baskets import frequent_service_sets, service_pairs
from wardlight.analytics.diagnoses import diagnosis_spikes
from wardlight.analytics.hospitals import daily_census, hospital_rollup
from wardlight.analytics.patients import care_episodes, coverage_history
from wardlight.analytics.returns import faculty_transfers, repeat_services


def test_census_fills_missing_dates_and_resets_running_total_each_year(spark):
    rows = [encounter(day(offset), hospital_name="H") for offset in (-2, -2, 1)]
    assert collect_row_counts(
        daily_census(encounters(spark, rows)).drop("hospital_name")
    ) == multiset(
        (day(-2), 2, 2.0, 2),
        (day(-1), 0, 1.0, 2),
        (day(0), 0, 2 / 3, 0),
        (day(1), 1, 0.75, 1),
    )


def test_rollup_of_empty_input_returns_grand_total_row(spark):
    assert collect_row_counts(hospital_rollup(encounters(spark, []))) == multiset(
        (0, None, None, None, 0, 0, 0)
    )


def test_count_equal_to_threshold_is_not_a_spike(spark):
    # The counts 1, 2 and 3 have a mean of 2 and a standard deviation of 1, so the threshold is 5.
    counts = {
        "on it": [1, 2, 3, 5],
        "above": [1, 2, 3, 6],
        "too early": [0, 0, 9, 0],
        "sudden": [0, 0, 0, 5],
    }
    rows = [
        encounter(day(n), diagnosis=name)
        for name in counts
        for n in range(4)
        for _ in range(counts[name][n])
    ]
    assert collect_row_counts(
        diagnosis_spikes(encounters(spark, rows), days=3)
    ) == multiset(("above", day(3), 6, 2.0, 1.0), ("sudden", day(3), 5, 0.0, 0.0))


def test_episode_ends_only_when_gap_exceeds_two_weeks(spark):
    rows = [encounter(day(offset), patient_id="P") for offset in (0, 14, 14, 29)]
    episodes = care_episodes(encounters(spark, rows))
    assert collect_row_counts(
        episodes, "episode_no", "start_date", "encounter_count"
    ) == multiset((1, day(0), 3), (2, day(29), 1))


def test_reappearing_subscriber_id_starts_new_coverage_period(spark):
    visits = [(0, "A"), (1, ""), (5, "A"), (9, "A"), (9, "B"), (200, "A")]
    rows = [
        encounter(day(offset), patient_id="P", subscriber_id=subscriber_id)
        for offset, subscriber_id in visits
    ]
    assert collect_row_counts(
        coverage_history(encounters(spark, rows)).drop("patient_id")
    ) == multiset(
        (day(0), day(8), "A", 2), (day(9), day(199), "B", 1), (day(200), None, "A", 1)
    )


def test_repeat_service_window_is_one_to_seven_days(spark):
    rows = [
        encounter(day(offset), patient_id="P", services=["ECG", "ECG"])
        for offset in (0, 0, 7, 15)
    ]
    assert collect_row_counts(repeat_services(encounters(spark, rows))) == multiset(
        ("ECG", 3, 1, 1, 1 / 3)
    )


def test_counts_all_same_day_transfers_for_skewed_patient_id(spark):
    rows = [
        encounter(patient_id="P", medical_record_id=f"{n:05}", faculty=f)
        for n, f in enumerate("AB" * 11_000)
    ]
    transfers = faculty_transfers(encounters(spark, rows))
    assert collect_row_counts(
        transfers, "from_faculty", "to_faculty", "move_count"
    ) == multiset(("A", "B", 11_000), ("B", "A", 10_999))


def test_counts_pairs_in_large_baskets_and_prunes_rare_services(spark):
    rng = Random(0)
    common_services = [f"usual {i}" for i in range(90)]
    baskets = [rng.sample(common_services, rng.choice([2, 30, 80])) for _ in range(30)]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    baskets[0] = baskets[0] + [f"free text {i}" for i in range(30_000)]
    pairs = service_pairs(
        encounters(spark, [encounter(services=items) for items in baskets])
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 5]
    assert collect_row_counts(pairs, "service_a", "service_b", "together") == multiset(
        *expected
    )


def test_finds_itemsets_of_any_size_at_minimum_support(spark):
    baskets = (
        [list("gfedcba")] * 3 + [["x", "y"]] * 2 + [["x", None, "x"]] * 24 + [[], None]
    )
    baskets.append([f"free text {i}" for i in range(30_000)])
    actual = frequent_service_sets(
        encounters(spark, [encounter(services=items) for items in baskets]),
        Fraction(1, 10),
    )
    expected = [
        ("|".join(itemset), 3)
        for size in range(1, 8)
        for itemset in combinations("abcdefg", size)
    ]
    assert collect_row_counts(actual, "services", "basket_count") == multiset(
        *expected, ("x", 26)
    )
