from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from dialbook import plans
from dialbook.operators.markov import compute_expected_rewards
from dialbook.sql import prepend_ctes
from tests.support import LARGE_INPUT_CONF, assert_same_rows, database, settings

JOURNEYS_SQL = """
-- uses: journey_calls, statuses
SELECT list((status, coalesce(is_sale, false)) ORDER BY n)
FROM journey_calls LEFT JOIN statuses USING (status)
GROUP BY period, campaign, phone
"""


def solve_by_iteration(folder):
    """Compute each status's sale probability and expected remaining calls by value iteration."""
    visits = Counter()
    transition_counts = defaultdict(int)
    sale_statuses = set()
    for (calls,) in database(folder).sql(prepend_ctes(JOURNEYS_SQL)).fetchall():
        end_index = next((i for i, (_, sold) in enumerate(calls) if sold), len(calls))
        journey = [status for status, _ in calls[: end_index + 1]]
        sale_statuses.update(status for status, sold in calls if sold)
        visits.update(journey)
        for transition in pairwise(journey):
            transition_counts[transition] += 1
    transition_matrix = np.array(
        [
            [transition_counts[src, dst] / visits[src] for dst in visits]
            for src in visits
        ]
    )
    is_sale = np.array([status in sale_statuses for status in visits], dtype=float)
    sale_prob = is_sale
    remaining_calls = np.zeros(len(visits))
    for _ in range(20_000):
        sale_prob = is_sale + transition_matrix @ sale_prob
        remaining_calls = transition_matrix @ (1 + remaining_calls)
    return list(
        zip(visits, visits.values(), sale_prob.tolist(), remaining_calls.tolist())
    )


def test_sale_probability_matches_iterative_solution(spark, folder):
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            plans.outcome_sale_probability(spark, folder), solve_by_iteration(folder)
        )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert plans.outcome_sale_probability(spark, empty_folder).collect() == []


def test_small_chain_matches_closed_form_solution(spark):
    states = [("ring", 10, 0.0, 1.0), ("sale", 1, 1.0, 1.0), ("dead", 4, 0.0, 1.0)]
    transitions = [
        ("ring", "ring", 5),
        ("ring", "sale", 1),
        ("ring", "dead", 2),
        ("dead", "ring", 1),
    ]
    result_df = compute_expected_rewards(
        spark.createDataFrame(
            states, "state string, visits long, sales double, calls double"
        ),
        spark.createDataFrame(transitions, "state string, next string, moves long"),
        ["sales", "calls"],
    )
    assert_same_rows(
        result_df,
        [("ring", 10, 2 / 9, 26 / 9), states[1], ("dead", 4, 1 / 18, 31 / 18)],
    )


def test_slowly_absorbing_chain_with_long_path_and_rare_states_matches_numpy(spark):
    rare_states = [f"rare{n}" for n in range(1500)]
    path_states = [f"line{n}" for n in range(300)]
    transitions = [(src, dst, 100_000) for src in "abcdef" for dst in "abcdef"]
    transitions += [
        edge for state in rare_states for edge in (("a", state, 1), (state, "b", 1))
    ]
    transitions += [(src, dst, 1) for src, dst in pairwise([*path_states, "c"])]
    visits = Counter({"f": 40})
    for state, _, count in transitions:
        visits[state] += count
    state_index = {state: i for i, state in enumerate(visits)}
    coefficients = np.eye(len(visits))
    for state, next_state, count in transitions:
        coefficients[state_index[state], state_index[next_state]] -= (
            count / visits[state]
        )

    states = [(*entry, 1.0) for entry in visits.items()]
    result_df = compute_expected_rewards(
        spark.createDataFrame(states, "state string, visits long, calls double"),
        spark.createDataFrame(transitions, "state string, next string, moves long"),
        ["calls"],
    )
    expected_calls = np.linalg.solve(coefficients, np.ones(len(visits))).tolist()
    assert_same_rows(result_df, list(zip(visits, visits.values(), expected_calls)))
