"""Expected rewards in an absorbing Markov chain estimated from observed transition counts.

Each state has a linear equation: its expected totals are its own rewards plus, for each outgoing
transition, the transition probability times the totals of the ``next`` state. Equations are stored
as one row per term, with the rewards in the row whose ``next`` is null. The system is solved by
substitution, implemented as a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when, xxhash64

from dialbook.errors import DataValidationError
from dialbook.functions.columns import alias_columns
from dialbook.functions.numbers import false_if_null, zero_if_null
from dialbook.operators.joins import lookup_join
from dialbook.operators.rows import filter_not_null, stack
from dialbook.sources.workspace import stage

# The solver has converged once no remaining transition probability exceeds this value.
_CONVERGENCE_TOLERANCE = 1e-15
_MAX_DOUBLINGS = 64
# An elimination pass is only worthwhile if it removes at least this fraction of the states.
_MIN_ELIMINATION_FRACTION = 0.2


def compute_expected_rewards(
    states: DataFrame, transitions: DataFrame, reward_cols: Sequence[str]
) -> DataFrame:
    """Replace each state's rewards with its expected cumulative rewards until absorption.

    ``states`` has ``state``, ``visits`` and the non-negative reward columns. ``transitions`` has
    ``state``, ``next`` and ``moves``; visits with no outgoing transition count as absorbed.

    Low-degree states, such as mistyped codes, are eliminated first so that they are never paired
    with one another. The remaining equations are substituted into themselves until convergence,
    doubling the number of steps covered on each iteration.
    """
    probabilities = lookup_join(
        transitions, states.select("state", "visits"), "state", "inner"
    ).select("state", "next", (col("moves") / col("visits")).alias("chance"))
    equations = _simplify_equations(
        stack(probabilities, states.select("state", *reward_cols))
    )

    eliminated = []
    while (
        to_eliminate := _select_states_to_eliminate(equations, seed=len(eliminated))
    ) is not None:
        eliminated.append(stage(equations.join(to_eliminate, "state", "semi")))
        equations = _substitute_states(
            equations.join(to_eliminate, "state", "anti"), eliminated[-1]
        )

    for _ in range(_MAX_DOUBLINGS):
        if equations.filter(col("chance") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
        equations = _substitute_states(equations, equations)
    else:
        raise DataValidationError("some walks of the chain never end")

    solved = equations.filter(col("next").isNull())
    for batch in reversed(eliminated):
        solved = stack(solved, _substitute_states(batch, solved))
    return states.select("state", "visits").join(
        solved.select("state", *reward_cols), "state"
    )


def _select_states_to_eliminate(equations: DataFrame, seed: int) -> DataFrame | None:
    """Return the states ranked below all their neighbours by degree, or None if too few qualify."""
    transitions = filter_not_null(equations, "next").select("state", "next")
    edges = stack(transitions, transitions.toDF("next", "state"))
    rank = struct(count("*"), xxhash64(lit(seed), "state"), "state")
    ranks = edges.groupBy("state").agg(rank.alias("rank"))
    flagged = stage(
        lookup_join(edges, ranks, {"next": "state"})
        .groupBy("state")
        .agg((rank < F.min("rank")).alias("is_loose"))
    )
    fraction = flagged.agg(avg(col("is_loose").cast("int"))).first()[0] or 0
    return flagged.filter("is_loose") if fraction >= _MIN_ELIMINATION_FRACTION else None


def _substitute_states(equations: DataFrame, substitutions: DataFrame) -> DataFrame:
    """Replace each transition to a state in ``substitutions`` with that state's equation."""
    terms = substitutions.select(
        "state", struct(*substitutions.columns[1:]).alias("term")
    )
    term = col("term")
    value_cols = equations.columns[2:]
    products = alias_columns({name: col("chance") * term[name] for name in value_cols})
    scaled = struct(term["next"].alias("next"), *products)
    row = when(term.isNull(), struct("next", *value_cols)).otherwise(scaled)
    expanded = lookup_join(equations, terms, {"next": "state"}).select(
        "state", row.alias("row")
    )
    return _simplify_equations(expanded.select("state", "row.*"))


def _simplify_equations(terms: DataFrame) -> DataFrame:
    """Combine like terms and rescale each equation to eliminate its self-loop."""
    value_cols = terms.columns[2:]
    is_self_loop = false_if_null(col("state") == col("next"))
    self_loop_prob = zero_if_null(
        F.sum(when(is_self_loop, col("chance"))).over(Window.partitionBy("state"))
    )
    return stage(
        terms.groupBy("state", "next")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns({name: col(name) / (1 - self_loop_prob) for name in value_cols})
        .filter(~is_self_loop)
    )
