"""Check the price-based Spark allocation against an exact optimal transport solver."""

import numpy as np
import pytest

from dialbook import models
from dialbook.models.transport import solve_allocation
from tests.exact_transport import solve_optimal_transport
from tests.support import LARGE_INPUT_CONF, settings


@pytest.mark.parametrize(
    "grades, most_leads", [(3, 20), (3, 300), (10**9, 40), (10**9, 300)]
)
def test_allocation_is_feasible_and_optimal(spark, grades, most_leads):
    rng = np.random.default_rng(most_leads)
    values = rng.integers(0, grades, (60, 5)) / grades
    capacity = np.append(100, rng.integers(1, 7, 59))
    supply = rng.integers(1, most_leads, 5)
    rows = list(zip(range(60), capacity.tolist(), values.tolist()))
    agents_df = spark.createDataFrame(
        rows, "agent_id long, capacity long, values array<double>"
    )
    with settings(spark, LARGE_INPUT_CONF):
        allocations = solve_allocation(agents_df, supply.tolist()).collect()

    assigned_leads = [
        (row.kind_no, row.first + n) for row in allocations for n in range(row.size)
    ]
    assert (
        len(assigned_leads)
        == len(set(assigned_leads))
        == min(capacity.sum(), supply.sum())
    )
    assert all(
        0 <= lead_index < supply[lead_type] for lead_type, lead_index in assigned_leads
    )
    leads_per_agent = np.bincount(
        [row.agent_id for row in allocations], [row.size for row in allocations], 60
    )
    assert (leads_per_agent <= capacity).all()
    optimal_value = (values * solve_optimal_transport(values, capacity, supply)).sum()
    assert sum(row.value * row.size for row in allocations) == pytest.approx(
        optimal_value, abs=1e-8
    )


def test_assignment_plan_has_no_pandas_operators(spark, messy_folder, capsys):
    models.lead_agent_assignment(spark, messy_folder).explain()
    assert "InPandas" not in capsys.readouterr().out
