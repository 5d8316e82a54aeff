"""Distributed connected components, computed without collecting the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from fundlake.operators.frames import column, join_lookup, lookup
from fundlake.runtime import checkpoint_counting


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum id, given edges between ``node`` and ``target``.

    Returns each ``node`` with that id as its ``target``; the root nodes themselves are omitted.
    Each iteration relinks every node and its other smaller neighbours to its grandparent, halving
    path lengths. It uses only partial aggregates and joins whose skewed keys can be split, and
    converges when every component is a star.
    """
    endpoints = col("node"), col("target")
    edges, num_changed = checkpoint_counting(
        input_edges.filter(endpoints[0] != endpoints[1]).select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("target")
        )
    )
    while num_changed:
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        with_ancestors = lookup(edges, parents, "node")
        with_ancestors = lookup(
            with_ancestors, parents.toDF("parent", "grandparent"), "parent", "left"
        )
        is_parent_edge = col("target") == col("parent")
        relinked_edges = with_ancestors.groupBy(
            when(is_parent_edge, col("node")).otherwise(col("target")).alias("node"),
            coalesce("grandparent", "parent").alias("target"),
        ).agg(bool_or(~is_parent_edge | col("grandparent").isNotNull()).alias("moved"))
        edges, num_changed = checkpoint_counting(relinked_edges, col("moved"))
    return edges.select("node", "target")


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per component.

    ``components`` holds each row's ``doc_id`` and its component's minimum id. All rows with a null
    id are kept. ``docs`` is joined only once unless it contains duplicate ids.
    """
    ids = components.toDF("doc_id", "least").dropna().groupBy("doc_id")
    ids = ids.agg(
        (F.min("least") == col("doc_id")).alias("leads"), count("*").alias("rows")
    )
    duplicate_ids, num_duplicate_roots = checkpoint_counting(
        ids.filter("NOT leads OR rows > 1"), col("leads")
    )
    deduplicated = join_lookup(docs, duplicate_ids.select("doc_id"), "doc_id", "anti")
    if num_duplicate_roots:
        duplicate_roots = join_lookup(
            docs, duplicate_ids.filter("leads").select("doc_id"), "doc_id", "semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_roots.dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*map(column, docs.columns))
