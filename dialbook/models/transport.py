"""Solve the transportation problem of allocating a few lead types to any number of agents.

Each lead type has a dual price. An agent's regret (reduced cost) for a type is the agent's best
net value (value minus price) less the net value of that type. A complete allocation with zero
regret attains the dual bound and is therefore optimal. The prices are found by dual descent.
Agents stay in a DataFrame: each iteration collects only aggregates per set of accepted types.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_repeat,
    broadcast,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    transform,
    zip_with,
)

from dialbook.operators.sequences import RunningAggregate, Sequences
from dialbook.sources.workspace import stage

# Quantize values to integers of this many bits so that ties are exact and the descent terminates.
_VALUE_BITS = 40
_TOLERANCES = [2**bits - 1 for bits in range(_VALUE_BITS + 1)]
_QUOTA_COLUMNS = "accepted array<int>, kind_no int, low long, high long, queued long"


def solve_allocation(agents: DataFrame, supply: Sequence[int]) -> DataFrame:
    """Allocate as many leads as capacity allows, maximizing total value.

    ``agents`` has ``agent_id``, ``capacity`` and ``values``, one per lead type in ``supply``. Each
    output row ``(agent_id, kind_no, value, first, size)`` assigns an agent a contiguous range of
    that type's queue.
    """
    totals = agents.agg(F.sum("capacity"), F.max(array_max("values"))).first()
    spare_capacity = (totals[0] or 0) - sum(supply)
    max_value = totals[1] or 1.0
    # Balance supply and demand: a dummy type absorbs idle capacity, a null agent excess leads.
    balanced_supply = [*supply, max(spare_capacity, 0)]
    dummy_agent = agents.sparkSession.range(1, numPartitions=1).select(
        lit(max(-spare_capacity, 0)).alias("capacity"),
        array_repeat(lit(0.0), len(supply)).alias("values"),
    )
    quantized = transform(
        array_append("values", 0.0),
        lambda value: floor(value / max_value * 2**_VALUE_BITS + 0.5),
    )
    agents = stage(
        agents.unionByName(dummy_agent, allowMissingColumns=True).withColumn(
            "steps", quantized
        )
    )

    prices, flow = _find_clearing_prices(agents, balanced_supply)
    quotas = agents.sparkSession.createDataFrame(
        _flow_to_quotas(flow, len(supply)), _QUOTA_COLUMNS
    )
    real_agents = _with_regrets(agents.filter(col("agent_id").isNotNull()), prices)
    real_agents = real_agents.select(
        "agent_id", "capacity", "values", _accepted_kinds(lit(0), len(balanced_supply))
    )
    real_agents = Sequences(real_agents, ["accepted"], ["agent_id"]).before(
        real_agents, start=RunningAggregate.total("capacity")
    )
    low = greatest("low", "start")
    high = least("high", col("start") + col("capacity"))
    return (
        real_agents.join(broadcast(quotas), "accepted")
        .filter(low < high)
        .select(
            "agent_id",
            "kind_no",
            get("values", "kind_no").alias("value"),
            (col("queued") + low - col("low")).alias("first"),
            (high - low).alias("size"),
        )
    )


def _find_clearing_prices(
    agents: DataFrame, supply: list[int]
) -> tuple[list[int], Counter]:
    """Return prices at which all supply is allocated with zero regret, and the resulting flow.

    If some types are oversupplied even when agents accept regret up to a tolerance, lowering their
    prices until one more agent prefers them reduces the dual bound by more than that tolerance.
    The largest such tolerance is used, so one step can move past any number of agents.
    """
    prices = [0] * len(supply)
    while True:
        groups = _group_agents_by_tolerance(agents, prices)
        for tolerance in reversed(_TOLERANCES):
            capacities = {
                tuple(group.accepted): group.capacity for group in groups[tolerance]
            }
            flow, oversupplied = _max_flow(capacities, supply)
            if oversupplied:
                break
        else:
            return prices, flow
        other_groups = (
            group
            for group in groups[tolerance]
            if oversupplied.isdisjoint(group.accepted)
        )
        step = min(
            group.regrets[kind] for group in other_groups for kind in oversupplied
        )
        prices = [
            price - step * (kind in oversupplied) for kind, price in enumerate(prices)
        ]


def _group_agents_by_tolerance(
    agents: DataFrame, prices: list[int]
) -> dict[int, list[Row]]:
    """Collect total capacity and minimum regrets per tolerance and set of accepted lead types."""
    min_regrets = array(*(F.min(col("regrets")[kind]) for kind in range(len(prices))))
    totals = (
        _with_regrets(agents, prices)
        .select(
            "capacity",
            "regrets",
            explode(_long_array_literal(_TOLERANCES)).alias("tolerance"),
        )
        .select("*", _accepted_kinds(col("tolerance"), len(prices)))
        .groupBy("tolerance", "accepted")
        .agg(F.sum("capacity").alias("capacity"), min_regrets.alias("regrets"))
    )
    groups = defaultdict(list)
    for group in totals.collect():
        groups[group.tolerance].append(group)
    return groups


def _with_regrets(agents: DataFrame, prices: list[int]) -> DataFrame:
    return (
        agents.withColumn(
            "net", zip_with("steps", _long_array_literal(prices), lambda a, b: a - b)
        )
        .withColumn("best", array_max("net"))
        .withColumn("regrets", transform("net", lambda net: col("best") - net))
    )


def _accepted_kinds(tolerance: Column, num_kinds: int) -> Column:
    indices = sequence(lit(0), lit(num_kinds - 1))
    return F.filter(indices, lambda kind: get("regrets", kind) <= tolerance).alias(
        "accepted"
    )


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")


def _max_flow(
    capacities: dict[tuple, int], supply: list[int]
) -> tuple[Counter, set[int]]:
    """Return a maximum flow keyed by ``(group, kind)`` and the jointly oversupplied lead types.

    Each group is identified by the types it accepts. Shortest augmenting paths are used first; a
    path may follow reverse edges, reassigning a group's capacity from one type to another.
    """
    flow, remaining, capacities = (
        Counter(),
        list(supply),
        dict(sorted(capacities.items())),
    )
    groups_by_kind = [
        [group for group in capacities if kind in group]
        for kind in range(len(remaining))
    ]
    while True:
        reachable = [kind for kind, amount in enumerate(remaining) if amount]
        paths = {kind: (kind, [], []) for kind in reachable}
        for kind in reachable:
            source, forward_edges, reverse_edges = paths[kind]
            if sink := next(
                (group for group in groups_by_kind[kind] if capacities[group]), None
            ):
                break
            for group in groups_by_kind[kind]:
                for other in group:
                    if other not in paths and flow[group, other]:
                        paths[other] = (
                            source,
                            [*forward_edges, (group, kind)],
                            [*reverse_edges, (group, other)],
                        )
                        reachable.append(other)
        else:
            return +flow, set(reachable)
        amount = min(
            remaining[source], capacities[sink], *(flow[edge] for edge in reverse_edges)
        )
        flow.update(dict.fromkeys([*forward_edges, (sink, kind)], amount))
        flow.subtract(dict.fromkeys(reverse_edges, amount))
        remaining[source] -= amount
        capacities[sink] -= amount


def _flow_to_quotas(flow: Counter, num_kinds: int) -> list[tuple]:
    """Convert a flow to a capacity range and a queue offset for each group and lead type."""
    quotas = []
    group_offsets = Counter()
    queue_offsets = Counter()
    for (group, kind), amount in sorted(flow.items()):
        if kind < num_kinds:
            quotas.append(
                (
                    list(group),
                    kind,
                    group_offsets[group],
                    group_offsets[group] + amount,
                    queue_offsets[kind],
                )
            )
            group_offsets[group] += amount
            queue_offsets[kind] += amount
    return quotas
