"""An exact solver for small transportation problems, used as a reference for testing plans."""

import numpy as np

_VALUE_STEPS = 2**40


def solve_optimal_transport(
    values: np.ndarray, capacity: np.ndarray, supply: np.ndarray
) -> np.ndarray:
    """Return the maximum flow from columns to rows that has the highest total value.

    Each iteration augments along the highest-gain path from a column with remaining supply to a
    row with spare capacity. A path may reassign an intermediate row's flow to another column.
    """
    values = np.round(
        values / max(values.max(initial=0), np.finfo(float).tiny) * _VALUE_STEPS
    )
    flow = np.zeros(values.shape, np.int64)
    capacity = capacity.copy()
    supply = supply.copy()
    while capacity.any() and supply.any():
        gain, row_parent, column_parent = _find_augmenting_paths(values, flow, supply)
        rows = [np.where(capacity > 0, gain, -np.inf).argmax()]
        while (row := column_parent[row_parent[rows[-1]]]) >= 0:
            rows.append(row)
        columns = row_parent[rows]
        bottleneck = min(
            capacity[rows[0]], supply[columns[-1]], *flow[rows[1:], columns[:-1]]
        )
        flow[rows, columns] += bottleneck
        flow[rows[1:], columns[:-1]] -= bottleneck
        capacity[rows[0]] -= bottleneck
        supply[columns[-1]] -= bottleneck
    return flow


def _find_augmenting_paths(
    values: np.ndarray, flow: np.ndarray, supply: np.ndarray
) -> tuple:
    """Run Bellman-Ford; return each row's best gain and the predecessor of each row and column."""
    row_gain = np.full(len(values), -np.inf)
    row_parent = np.zeros(len(values), int)
    column_gain = np.where(supply > 0, 0, -np.inf)
    column_parent = np.full(len(supply), -1)
    while True:
        _relax_gains(row_gain, row_parent, column_gain + values)
        reverse_gain = np.where(flow > 0, row_gain[:, None] - values, -np.inf)
        if not _relax_gains(column_gain, column_parent, reverse_gain.T):
            return row_gain, row_parent, column_parent


def _relax_gains(gain: np.ndarray, parent: np.ndarray, candidates: np.ndarray) -> bool:
    improved = candidates.max(axis=1) > gain
    gain[improved], parent[improved] = candidates[improved].max(axis=1), candidates[
        improved
    ].argmax(axis=1)
    return improved.any()
