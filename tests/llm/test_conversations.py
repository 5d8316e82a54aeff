"""Test the auction algorithm and conversation repair against brute force, using synthetic chats."""

import random
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from fundlake.llm.auction import Arc, find_shortest_paths
from fundlake.llm.conversations import (
    EditCosts,
    repair_conversations,
    explode_repaired_turns,
    report,
)
from tests.comparing import tuples
from tests.llm.plain_repair import (
    TURNS_SCHEMA,
    find_min_cost_repair,
    in_order,
    build_reference_reports,
)
from tests.llm.texts import VERY_LONG_TEXT

ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "agent",
    "User",
    "éa",
    "",
    None,
]
ENDINGS = [".", "!", "?\t\n", ".", "", ". \N{NO-BREAK SPACE}"]


def generate_conversations(lengths, seed=0):
    rng = random.Random(seed)
    for conv_id, length in lengths.items():
        for _ in range(length):
            turn = rng.choice([None, *range(-2, 2 * length)])
            text = f"é{rng.randrange(length)}{rng.choice(ENDINGS)}"
            yield conv_id, turn, rng.choice(ROLES), rng.choice(
                [text] * 12 + [None, "", " \v\r"]
            )


@pytest.mark.parametrize("seed", range(30))
def test_auction_finds_shortest_paths_and_breaks_ties_by_label(seed):
    rng, expected = random.Random(seed), {}
    layers = [
        [
            Arc(state, label, rng.randrange(3), rng.randrange(4))
            for state in range(3)
            for label in "ba"
        ]
        for _ in range(rng.randint(1, 5))
    ]
    for arcs in product(*layers):
        if all(first.exit == second.entry for first, second in pairwise(arcs)):
            endpoints = arcs[0].entry, arcs[-1].exit
            path = sum(arc.cost for arc in arcs), "".join(arc.label for arc in arcs)
            expected[endpoints] = min(expected.get(endpoints, path), path)
    actual = find_shortest_paths(layers, range(3))
    assert {
        (path.entry, path.exit): (path.cost, path.label) for path in actual
    } == expected


def test_repairs_match_hand_computed_examples(frame):
    examples = [
        [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")],
        [("user", "Hi."), ("user", "Hello!")],
        [("user", "Hi."), ("user", "Hi."), ("assistant", "Hel")],
        [("assistant", "Hello!"), ("user", " ")],
        [("system", "Be brief.")],
    ]
    rows = [
        (conv_id, 2 * i, *message)
        for conv_id, chat in enumerate(examples)
        for i, message in enumerate(chat)
    ]
    assert tuples(
        report(repair_conversations(frame(rows, TURNS_SCHEMA))).drop("repaired_sha256")
    ) == [
        (0, 2, 0, 0, 0, 0, 0, "KKK"),
        (1, 1, 0, 0, 0, 1, 3, "KR"),
        (2, 2, 0, 1, 1, 1, 7, "KDK"),
        (3, 1, 1, 0, 0, 0, 7, "IKD"),
        (4, 0, 0, 0, 0, 0, 4, "D"),
    ]


@pytest.mark.parametrize(
    ("costs", "part_turns"), [(EditCosts(), 4), (EditCosts(2, 3, 1, 1), 64)]
)
def test_edge_case_repairs_match_reference_regardless_of_part_size(
    cluttered, costs, part_turns
):
    rows = [
        *generate_conversations(
            {n: 1 + n % 9 for n in range(300)} | {None: 20, -1: 150}
        )
    ]
    rows += [
        *rows[:40],
        (-2, 0, "user", VERY_LONG_TEXT),
        *[(-3, 1, "user", "Again.")] * 9,
    ]
    rows += [*((-4, n, "user", "") for n in range(9)), (-4, 9, "system", "Late.")]
    rows += [(-4, 10, "user", "Hi."), (-4, 11, "assistant", "Hello!")]
    parts_df = repair_conversations(
        cluttered(rows, TURNS_SCHEMA), costs, part_turns
    ).checkpoint()
    assert parts_df.agg(F.max(size("turns"))).first()[0] == part_turns
    assert sorted(tuples(report(parts_df)), key=repr) == sorted(
        build_reference_reports(rows, costs), key=repr
    )
    assert set(tuples(explode_repaired_turns(parts_df))) == {
        (conv_id, turn, *message)
        for conv_id, _, messages in in_order(rows)
        for turn, message in enumerate(find_min_cost_repair(messages, costs)[2])
    }


def test_empty_table(frame):
    parts_df = repair_conversations(frame([], TURNS_SCHEMA))
    assert report(parts_df).isEmpty() and explode_repaired_turns(parts_df).isEmpty()
