"""Tests for graph jobs, using brute-force references and synthetic graphs with known structure."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from tests.building import (
    multiset,
    day,
    encounter,
    encounters,
    make_df,
    collect_row_counts,
)
from wardlight.networks import teams as team_search
from wardlight.networks.components import connected_components
from wardlight.networks.contacts import contact_trace
from wardlight.networks.duplicates import duplicate_patient_candidates
from wardlight.networks.referrals import referral_rank
from wardlight.networks.teams import care_team_communities
from wardlight.sources.datasets import load


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((node, node + 1) for node in range(300, 500)),
        *((900, node) for node in range(600, 901)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = multiset(
        *(
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        )
    )
    assert (
        collect_row_counts(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def test_duplicate_candidates_include_all_names_within_one_edit(spark):
    names = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("aAé\U0001f600\U0001f601", repeat=length)
    ]
    names_by_id = {f"P{i:03}": name for i, name in enumerate(names)}
    distances = (
        (a, b, edit_distance(names_by_id[a].lower(), names_by_id[b].lower()))
        for a, b in combinations(names_by_id, 2)
    )
    expected = [pair for pair in distances if pair[2] <= 1]

    names_by_id |= {
        "Q1": "xy" * 1500 + "a",
        "Q2": "xy" * 1500 + "b",
        "Q3": "yx" * 1500 + "c",
        "P-WALKIN": "a",
        None: "a",
    }
    rows = [
        encounter(patient_id=patient_id, patient_name=name, birth_date="1980")
        for patient_id, name in names_by_id.items()
    ]
    rows.append(encounter(patient_id="born later", patient_name="a", birth_date="1981"))
    assert collect_row_counts(
        duplicate_patient_candidates(encounters(spark, rows * 2))
    ) == multiset(*expected, ("Q1", "Q2", 1))


def assert_valid_pagerank(encounters_df):
    edges = [
        edge
        for edge in encounters_df.select("requester", "doctor_name").collect()
        if None not in edge.asDict().values()
    ]
    edges = [(a, b) for a, b in edges if a != b]
    index = {
        name: i for i, name in enumerate({name for edge in edges for name in edge})
    }
    adjacency = np.zeros((len(index), len(index)))
    for source, target in edges:
        adjacency[index[target], index[source]] += 1
    out_degree = adjacency.sum(axis=0)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(index)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions, np.full(len(index), 0.15 / len(index))
    )

    ranked = referral_rank(encounters_df).collect()
    assert sorted(row.doctor_name for row in ranked) == sorted(index)
    assert sum(row.score for row in ranked) == pytest.approx(1)
    for name, referrals_out, referrals_in, score in ranked:
        assert (referrals_out, referrals_in) == (
            out_degree[index[name]],
            adjacency[index[name]].sum(),
        )
        assert score == pytest.approx(expected_scores[index[name]], rel=0.001)


def test_referral_rank_with_cycles_hub_and_dangling_nodes(spark):
    edges = [
        *((f"fan {i}", "hub") for i in range(200)),
        *[
            ("hub", "twin"),
            ("twin", "hub"),
            ("a", "b"),
            ("b", "c"),
            ("c", "a"),
            ("d", "a"),
            ("d", "a"),
            ("d", ""),
        ],
        *[("self", "self"), (None, "a"), ("a", None)],
    ]
    assert_valid_pagerank(
        encounters(spark, [encounter(requester=a, doctor_name=b) for a, b in edges])
    )


def test_referral_rank_on_sample_data(spark, medium_dir):
    assert_valid_pagerank(load(spark, medium_dir, "encounters"))


def test_contacts_are_traced_forward_in_time_up_to_three_hops(spark):
    stays = [
        (0, "R1", ["too early", "case"]),
        (15, "R1", ["case", "first", "P-WALKIN"]),
        (16, "R1", ["case", "too late"]),
        (2, "", ["case", "no room"]),
        (15, "R2", ["first", "second b", "second a"]),
        (29, "R2", ["second b", "second a", "third"]),
        (30, "R2", ["third", "fourth"]),
    ]
    rows = [
        encounter(day(offset), hospital_name="H", room=room, patient_id=patient_id)
        for offset, room, patient_ids in stays
        for patient_id in patient_ids
    ]
    rows.append(encounter(day(1), patient_id="case", diagnosis="Pox"))
    assert collect_row_counts(
        contact_trace(encounters(spark, rows), "Pox")
    ) == multiset(
        ("case", 0, day(1), None),
        ("first", 1, day(15), "case"),
        ("second a", 2, day(15), "first"),
        ("second b", 2, day(15), "first"),
        ("third", 3, day(29), "second a"),
    )


def test_community_detection_recovers_known_care_teams(spark):
    rng = Random(0)
    expected_teams = [[f"Dr {team}{member}" for member in range(6)] for team in "ABCD"]
    all_doctors = [name for team in expected_teams for name in team]
    rows = [
        encounter(doctor_name="Dr Alone", patient_id="only"),
        encounter(doctor_name="Dr Unknown"),
        encounter(),
    ]
    for patient in range(300):
        team = rng.choice(expected_teams)
        for offset in range(4):
            doctor = rng.choice(team if rng.random() < 0.9 else all_doctors)
            rows.append(
                encounter(day(offset), patient_id=f"P{patient}", doctor_name=doctor)
            )
    rows += [
        encounter(day(n // 3), patient_id="busy", doctor_name=rng.choice(all_doctors))
        for n in range(600)
    ]

    actual_teams = defaultdict(list)
    for row in (
        care_team_communities(encounters(spark, rows)).orderBy("doctor_name").collect()
    ):
        actual_teams[row.team, row.team_size].append(row.doctor_name)
        assert row.team_share > 0.5 if row.shared_patients else row.team_share is None
    assert actual_teams == {
        (team[0], len(team)): team
        for team in [*expected_teams, ["Dr Alone"], ["Dr Unknown"]]
    }


def test_doctors_with_non_consecutive_encounters_form_a_team(spark):
    doctor_sequences = [
        [f"Dr {team}1", f"Dr Between {i}", f"Dr {team}2"]
        for team in "ABCD"
        for i in range(6)
    ]
    rows = [
        encounter(day(offset), patient_id=f"P{patient}", doctor_name=name)
        for patient, names in enumerate(doctor_sequences)
        for offset, name in enumerate(names)
    ]
    teams = dict(
        care_team_communities(encounters(spark, rows))
        .select("doctor_name", "team")
        .collect()
    )
    assert all(teams[f"Dr {team}1"] == teams[f"Dr {team}2"] for team in "ABCD")
    assert len({teams[f"Dr {team}1"] for team in "ABCD"}) == 4


def test_team_assignments_locally_maximize_modularity(spark):
    rng = Random(1)
    doctors_by_patient = [
        rng.sample(range(30), rng.randint(2, 4)) for _ in range(40)
    ] + [range(30)]
    rows = [
        encounter(patient_id=str(n), doctor_name=f"{doctor:02}")
        for n, doctors in enumerate(doctors_by_patient)
        for doctor in doctors
    ]
    teams = np.array(
        [
            row.team
            for row in sorted(
                care_team_communities(encounters(spark, rows), 3).collect()
            )
        ]
    )
    weights = np.zeros((30, 30))
    for doctors in doctors_by_patient:
        weights[np.ix_(doctors, doctors)] += (1 - np.eye(len(doctors))) / (
            len(doctors) - 1
        )
    modularity_matrix = (
        weights - 3 * np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    ) * (1 - np.eye(30))
    gains = modularity_matrix @ (teams[:, None] == teams)
    assert len(set(teams)) > 8 and (gains.max(axis=1) <= gains.diagonal() + 1e-6).all()


def test_incremental_and_full_recounts_find_same_teams(spark, monkeypatch):
    rng = Random(2)
    doctors_by_patient = [
        rng.sample(range(n % 3 * 4, n % 3 * 4 + 5), 3) for n in range(30)
    ] + [range(13)]
    rows = [
        encounter(patient_id=str(n), doctor_name=str(doctor))
        for n, doctors in enumerate(doctors_by_patient)
        for doctor in doctors
    ]
    results = []
    for recount_share, doctor_threshold in ((0, 1000), (1, 10)):
        monkeypatch.setattr(team_search, "_RECOUNT_SHARE", recount_share)
        monkeypatch.setattr(team_search, "_BUSY_DOCTORS", doctor_threshold)
        results.append(
            collect_row_counts(
                care_team_communities(encounters(spark, rows)), "doctor_name", "team"
            )
        )
    assert results[0] == results[1] and 1 < len({team for _, team in results[0]}) < 13
