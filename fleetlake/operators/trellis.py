"""Exact minimum-cost paths through hidden-state sequences that are split into segments.

Each segment is summarized by its transfer matrix: the minimum cost from each state of its first
step to each state of its last. Min-plus products of these small matrices give the entry and exit
costs of every segment, which can then be solved independently. Costs are integers, so the result
does not depend on the summation order or on where a sequence is split.
"""

from collections.abc import Callable, Iterator

import numpy as np

from fleetlake.operators.sequences import first_true_indices, concat_ranges

_UNREACHABLE_COST = 2**60
_TRANSITIONS_PER_BATCH = 2**20


class Trellis:
    """A vectorized trellis over concatenated segments. ``opens`` marks each segment's first step.

    ``state_counts`` gives the number of states per step, and states are indexed consecutively
    across steps. ``transition_cost`` takes the states of two consecutive steps, the earlier first.
    """

    def __init__(
        self,
        opens: np.ndarray,
        state_counts: np.ndarray,
        state_cost: np.ndarray,
        transition_cost: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        self._sizes = state_counts
        self._first_state = np.cumsum(state_counts) - state_counts
        self._state_cost = state_cost
        self._move_cost = transition_cost
        self._firsts = np.flatnonzero(opens)
        self._lasts = np.append(self._firsts[1:], len(opens)) - 1

    def transfers(self) -> list[np.ndarray]:
        """Return each segment's transfer matrix, running one forward pass (a lane) per row."""
        row_counts = self._sizes[self._firsts]
        column_counts = self._sizes[self._lasts]
        segment_ids = np.repeat(np.arange(len(row_counts)), row_counts)
        source_states, _ = self._states_at(self._firsts)
        row_starts = np.cumsum(column_counts[segment_ids]) - column_counts[segment_ids]
        cells = np.empty(column_counts[segment_ids].sum(), np.int64)

        max_states = np.maximum.reduceat(self._sizes, self._firsts)[segment_ids].astype(
            np.int64
        )
        batch_ids = np.cumsum(max_states**2) // _TRANSITIONS_PER_BATCH
        for lanes in np.split(
            np.arange(len(segment_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            starts = self._firsts[segment_ids[lanes]]
            ends = self._lasts[segment_ids[lanes]]
            is_source = self._states_at(starts)[0] == np.repeat(
                source_states[lanes], self._sizes[starts]
            )
            for lane, states, costs in self._sweep(
                starts, ends, ~is_source * _UNREACHABLE_COST, 1
            ):
                column = states - self._first_state[ends[lane]]
                cells[(row_starts[lanes[lane]] + column)[column >= 0]] = costs[
                    column >= 0
                ]
        flat_matrices = np.split(cells, np.cumsum(row_counts * column_counts)[:-1])
        return [
            matrix.reshape(num_rows, -1)
            for matrix, num_rows in zip(flat_matrices, row_counts)
        ]

    def best_states(
        self, entry_costs: np.ndarray, exit_costs: np.ndarray
    ) -> np.ndarray:
        """Return each step's first state that lies on a minimum-cost path.

        The entry and exit costs come from ``compute_boundary_costs``.
        """
        path_costs = -self._state_cost
        for _, states, costs in self._sweep(self._firsts, self._lasts, entry_costs, 1):
            path_costs[states] += costs
        for _, states, costs in self._sweep(self._lasts, self._firsts, exit_costs, -1):
            path_costs[states] += costs
        min_costs = np.minimum.reduceat(path_costs, self._first_state)
        return first_true_indices(
            path_costs == np.repeat(min_costs, self._sizes), self._first_state
        )

    def _sweep(
        self, starts: np.ndarray, ends: np.ndarray, costs: np.ndarray, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's lanes, states and minimum cumulative costs, including the state cost."""
        lanes, steps = np.arange(len(starts)), starts
        states, offsets = self._states_at(steps)
        while True:
            costs = costs + self._state_cost[states]
            yield np.repeat(lanes, self._sizes[steps]), states, costs
            is_active = steps != ends[lanes]
            if not is_active.any():
                return
            lanes = lanes[is_active]
            steps = steps[is_active] + direction
            state_counts = self._sizes[steps]
            prev_counts = np.repeat(self._sizes[steps - direction], state_counts)
            prev_indices, group_starts = concat_ranges(
                np.repeat(offsets[is_active], state_counts), prev_counts
            )
            next_states, offsets = self._states_at(steps)
            transitions = (states[prev_indices], np.repeat(next_states, prev_counts))[
                ::direction
            ]
            costs = np.minimum.reduceat(
                costs[prev_indices] + self._move_cost(*transitions), group_starts
            )
            states = next_states

    def _states_at(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return concat_ranges(self._first_state[steps], self._sizes[steps])


def compute_boundary_costs(
    transfer_matrices: list[np.ndarray],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Compute the entry and exit costs of one sequence's segments from their transfer matrices.

    Each segment after the first must start with a copy of the previous step, with zero state costs.
    """

    def propagate_costs(matrices: list[np.ndarray]) -> list[np.ndarray]:
        costs = [np.zeros(len(matrices[0]), np.int64)]
        for matrix in matrices[:-1]:
            costs.append((costs[-1][:, None] + matrix).min(axis=0))
        return costs

    return (
        propagate_costs(transfer_matrices),
        propagate_costs([matrix.T for matrix in reversed(transfer_matrices)])[::-1],
    )
