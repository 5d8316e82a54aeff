"""Repair conversations so that user and assistant turns alternate after an optional system turn.

A turn's fault is the first that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same
role and text as an earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). The edit
operations are keep (K), reassign the role (R), delete (D) and insert an empty turn (I). Blank and
duplicate turns are always deleted. Roles are identified by their first character.

Each turn is a layer in a lattice whose states track the last speaker. The minimum-cost edit
sequence is the shortest path, found with the auction algorithm. Long conversations are split into
parts, whose shortest paths between all states form the layers of a smaller lattice. This is applied
recursively, so no task has to hold more than one part.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    rpad,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from fundlake.llm.auction import Arc, find_shortest_paths
from fundlake.llm.batches import sanitize_text
from fundlake.llm.corpus import add_global_position
from fundlake.operators.frames import prepare_lookup, join_lookup
from fundlake.runtime import checkpoint, checkpoint_counting, register_pickle_by_value

register_pickle_by_value(__name__)

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
MAX_TURNS_PER_PART = 64

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT, _END = range(5)
# Maps each state to (expected role, next state).
_EXPECTED_TRANSITIONS = {
    _START: ("user", _AFTER_USER),
    _AFTER_SYSTEM: ("user", _AFTER_USER),
    _AFTER_USER: ("assistant", _AFTER_ASSISTANT),
    _AFTER_ASSISTANT: ("user", _AFTER_USER),
}
_VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

_PART_KEYS = ["conversation", "part"]
_PATHS_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "label": pa.string(),
            "exit": pa.int32(),
            "cost": pa.int64(),
        }
    )
)
# In a lattice of parts, an arc's label is its index in the part's paths, encoded as a letter.
_FIRST_LETTER = ord("a")
_REPORTS_PER_BATCH = 4096


class EditCosts(NamedTuple):
    """Integer cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation, returning one row per part.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Each output row has a zero-based
    ``part``, up to ``turns_per_part`` ``turns`` with their ``fault``, the edit codes as ``audit``,
    their ``cost``, and the ``repaired`` roles and texts. ``whole`` is true for single-part
    conversations. Cost ties are broken by the conversation's lexicographically smallest audit.

    Turns are ordered by ``turn`` with nulls first, then by role and text, so a repeated row counts
    as a duplicate. A null role or text is treated as empty, and rows with a null id form one
    conversation. Texts are never truncated. Other columns are ignored; empty input yields no rows.
    """
    if turns_per_part < 2 or min(costs) < 1:
        raise ValueError("A part needs at least two turns, and costs must be positive")
    normalized_turns = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    turn_counts = normalized_turns.groupBy("conversation").count()
    multipart_ids, has_multipart = prepare_lookup(
        turn_counts.where(col("count") > turns_per_part).drop("count")
    )
    single_part_turns = (
        normalized_turns.join(multipart_ids, "conversation", "anti")
        .repartition("conversation")
        .withColumns(
            {"part": lit(0).cast("long"), "last": lit(True), "said_before": lit(False)}
        )
    )
    single_part = _add_candidate_paths(
        _group_turns_by_part(single_part_turns), costs
    ).withColumn("path", col("paths")[0])
    if not has_multipart:
        return _apply_edits(single_part, whole=True)
    parts = checkpoint(
        _group_turns_by_part(
            _assign_parts(
                normalized_turns.join(multipart_ids, "conversation", "semi"),
                turns_per_part,
            )
        )
    )
    best_paths = _select_best_paths(
        _add_candidate_paths(parts, costs).select(*_PART_KEYS, "paths"), turns_per_part
    )
    multipart = join_lookup(parts, best_paths, _PART_KEYS, "inner")
    return _apply_edits(single_part, whole=True).unionByName(
        _apply_edits(multipart, whole=False)
    )


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output to its input schema, renumbering ``turn`` from 0."""
    preceding_parts = Window.partitionBy("conversation").orderBy("part")
    preceding_parts = preceding_parts.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("conversation", struct("conv_id"))
    multipart = parts.where("NOT whole")
    part_offsets = multipart.select(
        *_PART_KEYS, F.sum(size("repaired")).over(preceding_parts).alias("start")
    )
    return (
        parts.where("whole")
        .unionByName(multipart.join(part_offsets, _PART_KEYS), allowMissingColumns=True)
        .select("conv_id", "start", posexplode("repaired").alias("place", "said"))
        .selectExpr("conv_id", "coalesce(start, 0) + place AS turn", "said.*")
    )


def report(parts: DataFrame) -> DataFrame:
    """Summarise the output of ``repair_conversations`` as one row per conversation.

    Each row has the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``. ``gaps`` counts missing
    turn numbers and ``illegal`` counts invalid role transitions, both before the repair. The digest
    covers the ``role:text`` lines. Partial digests cannot be merged, so a long conversation's parts
    are streamed through a single task in order.
    """
    lines = transform(
        "repaired", lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    part_details = parts.select(
        "conv_id",
        "part",
        "whole",
        "cost",
        "audit",
        array_compact("turns.turn").alias("numbers"),
        array_compact("turns.fault").alias("faults"),
        transform("turns.role", lambda role: left(role, lit(1))).alias("initials"),
        array_join(lines, "\n").cast("binary").alias("lines"),
    )
    multipart = part_details.where("NOT whole").repartition("conv_id")
    sorted_parts = part_details.where("whole").unionByName(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    count_exprs = (f"0L AS {name}" for name in COUNT_COLUMNS)
    schema = parts.selectExpr(
        "conv_id", *count_exprs, "'' AS audit", "'' AS repaired_sha256"
    ).schema

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id"))
        reports = (
            {"conv_id": conv_id, **_summarise_conversation(conv_parts)}
            for conv_id, conv_parts in conversations
        )
        while report_batch := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(report_batch, to_arrow_schema(schema))

    return sorted_parts.mapInArrow(summarise_partition, schema)


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part``.

    ``last`` flags the final part, and ``said_before`` flags duplicates of turns in earlier parts.
    """
    turns, _ = add_global_position(turns, "conversation", "turn", "role", "text")
    bounds = turns.groupBy("conversation").agg(
        F.min("position").alias("first"), F.max("position").alias("final")
    )
    turns = join_lookup(turns, bounds, "conversation", "inner").selectExpr(
        "*",
        f"(position - first) DIV {turns_per_part} AS part",
        f"(final - first) DIV {turns_per_part} = part AS last",
        "unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest",
    )
    cross_part_duplicates = (
        turns.groupBy("conversation", "digest")
        .agg(F.min("part").alias("first_part"), F.max("part").alias("last_part"))
        .where("first_part < last_part")
    )
    turns = join_lookup(
        turns, cross_part_duplicates, ["conversation", "digest"], "left"
    )
    in_earlier_part = (col("first_part") < col("part")).eqNullSafe(True)
    return turns.withColumn("said_before", in_earlier_part).repartition(*_PART_KEYS)


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect each part's sorted ``turns`` and their faults into one row, with no extra shuffle."""
    duplicate_window = Window.partitionBy(*_PART_KEYS, "role", "text").orderBy("turn")
    is_duplicate = col("said_before") | (row_number().over(duplicate_window) > 1)
    last_char = right(rtrim("text", lit(" \t\n\v\f\r")), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("repeated"), DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    turn = struct("turn", "role", "text", "repeated", fault.alias("fault"))
    return (
        turns.withColumn("repeated", is_duplicate)
        .groupBy(*_PART_KEYS, "last")
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )


def _add_candidate_paths(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's shortest ``paths``.

    Only the part's shape, which encodes each turn as its role and fault initials, is sent to Python.
    """

    def compute_paths(shapes: pa.Array) -> pa.Array:
        encoded_shapes = shapes.dictionary_encode()
        paths = [
            _shortest_paths_for_shape(shape, costs)
            for shape in encoded_shapes.dictionary.to_pylist()
        ]
        return pa.array(paths, _PATHS_TYPE).take(encoded_shapes.indices)

    def encode_turn(turn: Column) -> Column:
        return concat(
            *(rpad(sanitize_text(turn[name]), 1, " ") for name in ("role", "fault"))
        )

    shape = concat(
        when(col("part") == 0, "^").otherwise("~"),
        array_join(transform("turns", encode_turn), ""),
        when(col("last"), "$").otherwise("~"),
    )
    return parts.withColumn(
        "paths", arrow_udf(compute_paths, from_arrow_type(_PATHS_TYPE))(shape)
    )


def _shortest_paths_for_shape(shape: str, costs: EditCosts) -> list[Arc]:
    """Find the shortest paths through the lattice for a part with this shape.

    Each path's label lists the edit codes and their new roles, with a space after each turn's edits.
    """
    turns = list(zip(shape[1:-1:2], shape[2:-1:2]))
    layers = {turn: list(_build_turn_arcs(*turn, costs)) for turn in set(turns)}
    final_layer = [
        Arc(_START, "", _END, 0),
        Arc(_AFTER_SYSTEM, "IuserIassistant", _END, 2 * costs.insert),
        Arc(_AFTER_USER, "Iassistant", _END, costs.insert),
        Arc(_AFTER_ASSISTANT, "", _END, 0),
    ]
    lattice = [*map(layers.get, turns)] + [final_layer] * shape.endswith("$")
    return find_shortest_paths(
        lattice, [_START] if shape.startswith("^") else _EXPECTED_TRANSITIONS
    )


def _build_turn_arcs(
    role_initial: str, fault_initial: str, costs: EditCosts
) -> Iterator[Arc]:
    """Yield the arcs of one turn's lattice layer.

    Consecutive insertions only help at the end, and an insertion before a deletion costs the same
    as one after it, which sorts first. An insertion is therefore always followed by a retained turn.
    """
    for entry, (inserted_role, state_after_insert) in _EXPECTED_TRANSITIONS.items():
        yield Arc(entry, "D ", entry, costs.delete)
        if fault_initial in (BLANK[0], DUPLICATE[0]):
            continue
        for label, state, cost in (
            ("", entry, 0),
            (f"I{inserted_role}", state_after_insert, costs.insert),
        ):
            cost += costs.truncated * (fault_initial == TRUNCATED[0])
            expected_role, next_state = _EXPECTED_TRANSITIONS[state]
            if role_initial == expected_role[0]:
                yield Arc(entry, f"{label}K ", next_state, cost)
            else:
                yield Arc(
                    entry, f"{label}R{expected_role} ", next_state, cost + costs.rerole
                )
            if role_initial == "s" and state == _START:
                yield Arc(entry, "K ", _AFTER_SYSTEM, cost)


def _select_best_paths(parts: DataFrame, fan_in: int) -> DataFrame:
    """Select the ``path`` from each part's ``paths`` that belongs to the optimal overall repair.

    Groups of ``fan_in`` consecutive parts are merged recursively until each conversation has one.
    """

    def merge_paths(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_merge_part_paths(group) for group in groups.to_pylist()], _PATHS_TYPE
        )

    members = sort_array(collect_list(struct("part", "paths"))).alias("members")
    groups = parts.groupBy("conversation", expr(f"part DIV {fan_in}").alias("run")).agg(
        members
    )
    groups = groups.withColumn(
        "paths", arrow_udf(merge_paths, from_arrow_type(_PATHS_TYPE))("members.paths")
    )
    groups, num_extra_groups = checkpoint_counting(
        groups.withColumnRenamed("run", "part"), col("part") > 0
    )
    if num_extra_groups:
        groups = groups.join(
            _select_best_paths(groups.select(*_PART_KEYS, "paths"), fan_in), _PART_KEYS
        )
    else:
        groups = groups.withColumn("path", col("paths")[0])
    path_expr = f"member.paths[ascii(substring(path.label, place + 1, 1)) - {_FIRST_LETTER}] AS path"
    exploded_members = groups.select(
        "conversation", "path", posexplode("members").alias("place", "member")
    )
    return exploded_members.selectExpr("conversation", "member.part", path_expr)


def _merge_part_paths(part_paths: list[list[dict]]) -> list[Arc]:
    layers = [
        [
            Arc(**path | {"label": chr(code_point)})
            for code_point, path in enumerate(paths, _FIRST_LETTER)
        ]
        for paths in part_paths
    ]
    return find_shortest_paths(layers, _EXPECTED_TRANSITIONS)


def _apply_edits(parts: DataFrame, whole: bool) -> DataFrame:
    """Apply the edits in each part's ``path``."""

    def apply_turn_edits(edits: Column, turn: Column) -> Column:
        def build_repaired_turn(edit: Column) -> Column:
            role = when(edit == "K", turn["role"]).otherwise(substr(edit, lit(2)))
            text = when(edit.startswith("I"), "").otherwise(turn["text"])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            regexp_extract_all(edits, lit("([IKR][a-z]*)")), build_repaired_turn
        )

    return parts.select(
        "conversation.conv_id",
        "part",
        lit(whole).alias("whole"),
        "turns",
        regexp_replace("path.label", "[a-z ]+", "").alias("audit"),
        "path.cost",
        flatten(zip_with(split("path.label", " "), "turns", apply_turn_edits)).alias(
            "repaired"
        ),
    )


def _summarise_conversation(parts: Iterable[dict]) -> dict:
    """Aggregate one conversation's parts, carrying over only the last turn number and role."""
    counts = Counter(dict.fromkeys(COUNT_COLUMNS, 0))
    audits = []
    digest = hashlib.sha256()
    turn_numbers, role_initials, separator = [], [], b""
    for part in parts:
        turn_numbers, role_initials = (
            turn_numbers[-1:] + part["numbers"],
            role_initials[-1:] + part["initials"],
        )
        counts["gaps"] += sum(
            max(high - low - 1, 0) for low, high in pairwise(turn_numbers)
        )
        counts["illegal"] += sum(
            pair not in _VALID_ROLE_PAIRS for pair in pairwise(role_initials)
        )
        counts["cost"] += part["cost"]
        counts.update(part["faults"])
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
