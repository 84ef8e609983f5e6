"""Connected groups of linked rows, found by joins alone."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymart.sinks.staging import materialize

#: Ordered pairs of nodes in different groups, per row of a key, that are few enough to compare.
FEW_PAIRS = 8
#: Links for each partition, so that small sets of links don't make many nearly empty files.
PART_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two long columns ``a`` and ``b``; nulls and self-links are ignored. Returns
    ``node`` and ``component`` for every id in a link but the smallest of each group. Every
    round points each id's larger neighbours, then its smaller ones, at its smallest
    neighbour, until only stars remain, which takes few rounds even for long chains.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(edges)
    before, parts = None, 1
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, parts = state, max(parts, 1 + state[0] // PART_LINKS)
        # Once dealt by u, neither the grouping nor the join by u moves rows again.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).repartition(parts, "u")
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).repartition(parts, "u")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(lowest).repartition(parts, "u", "v").distinct())


def _with_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of keys whose nodes are still in different groups, with the ``component`` of each."""
    labelled = rows.join(connected_components(links), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = labelled.join(mixed.where("low < high").select("key"), "key", "left_semi")
    return materialize(rest.dropDuplicates(["key", "node"]))


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def linked_groups(
    members: DataFrame,
    may_link: Callable[[str, str], Column],
    verify: Callable[[DataFrame], DataFrame],
    rank: str,
    few_pairs: int = FEW_PAIRS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Connected groups among rows that share a ``key``, without listing all pairs of a group.

    ``members`` has ``key``, ``node`` (rows may repeat) and whatever ``may_link(a, b)`` needs to
    rule out pairs of rows under two aliases. ``verify`` gets distinct pairs ``a < b`` of nodes
    and returns the linked ones. First each node is held against one pivot, the row first by
    ``rank`` in most of its keys. While a key then holds many pairs from different groups, one
    member of each of its groups is held against one of its largest group, which joins groups
    that had different pivots. At last only pairs that are still in different groups are held
    against each other, so that a large group of copies costs a few comparisons a member. No
    link between groups is lost. ``few_pairs`` for each row of a key are left to that last step; the
    cheaper ``verify`` is, the more are worth it. Nodes linked by ``known``, pairs ``a`` and ``b``, aren't
    compared again. Returns ``node`` and ``component`` as `connected_components`.
    """
    row = F.struct(rank, "node", *[c for c in members.columns if c not in ("key", "node", rank)])
    ends = members.groupBy("key").agg(F.min(row).alias("low"), F.max(row).alias("high"), F.count("*").alias("rows"))
    ends = ends.where((F.col("low.node") != F.col("high.node")) & ((F.col("rows") > 2) | may_link("low", "high")))
    shared = materialize(members.join(ends.select("key"), "key"))
    pivots = shared.groupBy("key").agg(F.min(row).alias("pivot"))
    nearest = (
        shared.join(pivots, "key")
        .alias("x")
        .where((F.col("x.node") != F.col("x.pivot.node")) & may_link("x", "x.pivot"))
        .groupBy("node", F.col("x.pivot.node").alias("other"))
        .count()
        .groupBy("node")
        .agg(F.max_by("other", F.struct("count", "other")).alias("other"))
    )
    tried = materialize(nearest.select(*_ordered("node", "other")).distinct())
    links = materialize(verify(tried))
    links = links if known is None else links.union(known)
    busy, calm = shared, []
    while True:
        rest = _with_components(busy, links)
        groups = materialize(rest.groupBy("key", "component").agg(F.count("*").alias("size"), F.min(row).alias("member")))
        keys = groups.groupBy("key").agg(
            F.max(F.struct("size", "member")).alias("largest"),
            F.sum("size").alias("rows"),
            (F.pow(F.sum("size"), F.lit(2)) - F.sum(F.col("size") * F.col("size"))).alias("apart"),
        )
        many = F.col("apart") > few_pairs * F.col("rows")
        keys = materialize(keys.select("key", "rows", "apart", many.alias("many"), F.when(many, F.col("largest.member")).alias("pivot")))
        if (keys.agg(F.sum("apart") - few_pairs * F.sum("rows")).first()[0] or 0) <= 0:
            calm.append(rest)
            break
        calm.append(rest.join(keys.where("not many").select("key"), "key", "left_semi"))
        keys = keys.where("many").select("key", "pivot")
        busy = rest.join(keys.select("key"), "key", "left_semi").drop("component")
        both = groups.join(keys, "key").alias("x")
        other = (F.col("x.member.node") != F.col("x.pivot.node")) & may_link("x.member", "x.pivot")
        pairs = both.where(other).select(*_ordered("x.member.node", "x.pivot.node")).distinct()
        pairs = materialize(pairs.join(tried, ["a", "b"], "left_anti"))
        found = materialize(verify(pairs))
        tried, links = tried.union(pairs), links.union(found)
        if found.isEmpty():
            calm.append(rest.join(keys.select("key"), "key", "left_semi"))
            break
    rest = reduce(DataFrame.union, calm)
    x, y = rest.alias("x"), rest.alias("y")
    apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    pairs = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & apart & may_link("x", "y"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    return connected_components(links.union(verify(materialize(pairs))))
