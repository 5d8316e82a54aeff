"""Pure-Python reference implementation of conversation repair, applying one edit at a time."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def find_violations(messages):
    for index, (role, text) in enumerate(messages):
        stripped = text.strip(" \t\n\v\f\r")
        if not stripped:
            yield "blank"
        elif (role, text) in messages[:index]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def find_min_cost_repair(messages, costs=(3, 4, 3, 3)):
    """Find a repair by uniform-cost search over edit sequences, breaking ties by audit string."""
    role_change_cost, delete_cost, insert_cost, truncation_cost = costs
    violations = list(find_violations(messages))
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or " " for role, _ in repaired)
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, list(repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_initials)
            or (index, role_initials[-1:]) in visited
        ):
            continue
        visited.add((index, role_initials[-1:]))
        edits = [("I", insert_cost, 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(messages):
            edits.append(("D", delete_cost, 1, []))
        if index < len(messages) and violations[index] not in ("blank", "duplicate"):
            penalty, text = (
                truncation_cost * bool(violations[index]),
                messages[index][1],
            )
            edits.append(("K", penalty, 1, [messages[index]]))
            edits += [
                ("R", role_change_cost + penalty, 1, [(role, text)])
                for role in ("user", "assistant")
            ]
        for op, edit_cost, consumed, added in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + op, index + consumed, (*repaired, *added)),
            )


def in_order(rows):
    """Yield each conversation's ID, non-null turn numbers and (role, text) pairs in turn order."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        yield conv_id, {turn[1] for turn in turns} - {None}, [
            turn[2:] for turn in sorted(turns)
        ]


def build_reference_reports(rows, costs=(3, 4, 3, 3)):
    for conv_id, turn_numbers, messages in in_order(rows):
        cost, audit, repaired = find_min_cost_repair(messages, costs)
        role_pairs = (
            role[:1] + next_role[:1] for (role, _), (next_role, _) in pairwise(messages)
        )
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(
                list(find_violations(messages)).count,
                ("blank", "duplicate", "truncated"),
            ),
            sum(pair not in ("su", "ua", "au") for pair in role_pairs),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
