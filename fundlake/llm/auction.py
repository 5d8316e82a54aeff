"""Find shortest paths through a layered lattice using the auction algorithm.

Based on Bertsekas, "An Auction Algorithm for Shortest Paths" (1991). Each node's price is at most
the cost of any outgoing arc plus the price of that arc's target; an arc is tight when the two are
equal. The algorithm extends a single path along tight arcs. If a node has no tight arc, its price
is raised until it has one and the path is contracted by one node. Once the path reaches the goal,
the prices solve the dual problem and the shortest paths are exactly those made of tight arcs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from fundlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class Arc(NamedTuple):
    """A weighted, labelled state transition across one layer, or a path across several layers.

    Labels on a state's outgoing arcs must be prefix-free, except in the last layer.
    """

    entry: int
    label: str
    exit: int
    cost: int


# Per-layer mappings from each state to its outgoing arcs (sorted by label) and to its price.
_Layer = dict[int, list[Arc]]
_Prices = dict[int, int]


def find_shortest_paths(
    layers: Sequence[Sequence[Arc]], start_states: Collection[int]
) -> list[Arc]:
    """Return the minimum-cost path from each start state to each reachable final state.

    Ties are broken by the lexicographically smallest label. The result is sorted and can itself be
    used as a layer. Node prices are shared by all start states for a given final state.
    """
    paths = []
    for goal in {arc.exit for arc in layers[-1]}:
        lattice, prices = _prune_to_goal(goal, layers)
        for start in prices[0].keys() & set(start_states):
            run_auction(lattice, prices, start)
            paths.append(
                Arc(start, _trace_path(lattice, prices, start), goal, prices[0][start])
            )
    return sorted(paths)


def run_auction(lattice: list[_Layer], prices: list[_Prices], start: int) -> None:
    """Extend and contract a path from ``start`` to the goal, updating ``prices`` in place."""
    path = [start]
    while (depth := len(path) - 1) < len(lattice):
        state, next_prices = path[-1], prices[depth + 1]
        arcs = lattice[depth][state]
        bids = [arc.cost + next_prices[arc.exit] for arc in arcs]
        if prices[depth][state] == (min_bid := min(bids)):
            path.append(arcs[bids.index(min_bid)].exit)
        else:
            prices[depth][state] = min_bid
            if depth:
                path.pop()


def _prune_to_goal(
    goal: int, layers: Sequence[Sequence[Arc]]
) -> tuple[list[_Layer], list[_Prices]]:
    """Return the arcs that can reach ``goal`` and the initial node prices.

    A node's initial price is the sum of the minimum arc costs of the remaining layers.
    """
    lattice, prices, lower_bound = [], [{goal: 0}], 0
    for layer in reversed(layers):
        feasible_arcs = [arc for arc in sorted(layer) if arc.exit in prices[-1]]
        lower_bound += min((arc.cost for arc in feasible_arcs), default=0)
        lattice.append({})
        for arc in feasible_arcs:
            lattice[-1].setdefault(arc.entry, []).append(arc)
        prices.append(dict.fromkeys(lattice[-1], lower_bound))
    return lattice[::-1], prices[::-1]


def _trace_path(lattice: list[_Layer], prices: list[_Prices], state: int) -> str:
    """Follow the first tight arc out of each node and return the concatenated labels.

    No backtracking is needed: the auction tried arcs in the same order and prices only increase,
    so any arc it skipped or backtracked from is not tight.
    """
    labels = []
    for layer, layer_prices, next_prices in zip(lattice, prices, prices[1:]):
        tight_arc = next(
            arc
            for arc in layer[state]
            if arc.cost + next_prices[arc.exit] == layer_prices[state]
        )
        labels.append(tight_arc.label)
        state = tight_arc.exit
    return "".join(labels)
