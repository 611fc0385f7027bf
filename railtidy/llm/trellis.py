"""Find the lexicographically smallest minimum-cost path through a layered graph.

Dynamic programming computes each node's cost to a goal, which identifies the arcs on minimum-cost
paths. Prefix doubling, as in the suffix sorting of Karp, Miller and Rosenberg (STOC 1972), then
ranks the nodes by the first 1, 2, 4, ... labels of their best path, so paths are never compared
label by label. The computation is vectorised over a batch of graphs stored in the same arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from railtidy.llm.arrays import lengths_to_bounds, run_start_mask

UNREACHABLE = 1 << 60


class Arcs(NamedTuple):
    """Graph arcs as parallel arrays.

    Labels must be positive and must determine whether an arc stays within its layer. Arcs within
    a layer must have a positive cost.
    """

    source: np.ndarray
    target: np.ndarray
    label: np.ndarray
    cost: np.ndarray


class Trellis:
    """A batch of layered graphs with ``width`` nodes per layer.

    An arc either stays within its layer or leads to the next. Node ids are
    ``layer * width + state``, ``bounds`` holds each graph's layer offsets, and ``goal_mask`` marks
    the accepting states of each graph's last layer. For each node, ``costs`` holds the minimum
    cost to a goal and ``ranks`` the lexicographic rank of its best path.
    """

    def __init__(self, bounds: np.ndarray, goal_mask: np.ndarray, arcs: Arcs) -> None:
        self._bounds = bounds
        self._width = goal_mask.shape[1]
        self._arcs = arcs
        self.costs = self._costs_to(goal_mask)
        cost_via_arc = arcs.cost + self.costs[arcs.target]
        is_optimal = (cost_via_arc == self.costs[arcs.source]) & (
            cost_via_arc < UNREACHABLE
        )
        self._optimal = np.flatnonzero(is_optimal)
        self.ranks = self._ranked(*(column[self._optimal] for column in arcs[:3]))

    def _costs_to(self, goal_mask: np.ndarray) -> np.ndarray:
        width = self._width
        arcs = self._arcs
        states = np.arange(self._width)
        # Costs from each node to the nodes of its own layer, followed by those of the next layer.
        step_costs = np.full((self._bounds[-1], width, 2 * width), UNREACHABLE)
        step_costs[:, states, states] = 0
        layer, state = np.divmod(arcs.source, width)
        np.minimum.at(
            step_costs, (layer, state, arcs.target - layer * width), arcs.cost
        )
        for via in states:
            np.minimum(
                step_costs,
                step_costs[:, :, via, None] + step_costs[:, None, via],
                out=step_costs,
            )

        costs = np.empty((len(step_costs), width), np.int64)
        first_layers = self._bounds[:-1]
        layers = self._bounds[1:] - 1
        costs[layers] = np.where(
            goal_mask[:, None], step_costs[layers, :, :width], UNREACHABLE
        ).min(axis=2)
        while (is_active := layers > first_layers).any():
            first_layers = first_layers[is_active]
            layers = layers[is_active] - 1
            candidate_costs = step_costs[layers, :, width:] + costs[layers + 1, None]
            costs[layers] = candidate_costs.min(axis=2, initial=UNREACHABLE)
        return costs.ravel()

    def _ranked(
        self, source: np.ndarray, target: np.ndarray, label: np.ndarray
    ) -> np.ndarray:
        """Rank nodes by their best path, doubling the prefix length until every path has ended.

        Several paths may tie on the smallest prefix. Those prefixes end in the same layer, so each
        jump pointer is a layer plus a bitmask of the states reached. Rank 0 is the empty path.
        """
        n_nodes = len(self.costs)
        states = np.arange(self._width)
        ranks = np.zeros(n_nodes, np.int64)
        ranks[source] = label
        np.minimum.at(ranks, source, label)
        is_min_label = label == ranks[source]
        layers = np.arange(n_nodes) // self._width
        state_masks = 1 << np.arange(n_nodes) % self._width
        layers[source[is_min_label]], state_masks[source] = (
            target[is_min_label] // self._width,
            0,
        )
        np.bitwise_or.at(
            state_masks, source[is_min_label], 1 << target[is_min_label] % self._width
        )
        while True:
            mid_nodes = layers[:, None] * self._width + states
            suffix_ranks = np.where(
                state_masks[:, None] >> states & 1, ranks[mid_nodes], UNREACHABLE
            )
            min_suffix_rank = suffix_ranks.min(axis=1)
            if not min_suffix_rank.any():
                return ranks
            state_masks = np.bitwise_or.reduce(
                state_masks[mid_nodes] * (suffix_ranks == min_suffix_rank[:, None]),
                axis=1,
            )
            layers = layers[layers * self._width + suffix_ranks.argmin(axis=1)]
            _, ranks = np.unique(
                ranks * (min_suffix_rank.max() + 1) + min_suffix_rank,
                return_inverse=True,
            )

    def paths(self, start_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc indices and bounds of each graph's best path from its start state.

        Start states are in the first layer. If several arcs give the same label sequence, the one
        listed first is used.
        """
        source, target, label, _ = (column[self._optimal] for column in self._arcs)
        order = np.lexsort((self.ranks[target], label, source))
        best_arcs = order[run_start_mask(source[order])]
        next_arc = np.full(len(self.costs), -1)
        jump = np.arange(len(self.costs))
        next_arc[source[best_arcs]], jump[source[best_arcs]] = (
            self._optimal[best_arcs],
            target[best_arcs],
        )

        # Pointer jumping: advancing a path's first `stride` nodes by `stride` arcs gives its next
        # `stride` nodes.
        graph_ids = np.arange(len(start_states))
        visited = np.stack(
            [graph_ids, 0 * graph_ids, self._bounds[:-1] * self._width + start_states]
        )
        visited = visited[:, next_arc[visited[2]] >= 0]
        stride = 1
        while (has_next := next_arc[jump[visited[2]]] >= 0).any():
            graph, step, node = visited[:, has_next]
            visited = np.hstack([visited, [graph, step + stride, jump[node]]])
            jump, stride = jump[jump], 2 * stride
        graph, step, node = visited
        bounds = lengths_to_bounds(np.bincount(graph, minlength=len(start_states)))
        path = np.empty(len(node), np.int64)
        path[bounds[graph] + step] = next_arc[node]
        return path, bounds
