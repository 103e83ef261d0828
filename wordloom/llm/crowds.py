"""Candidate pruning for large groups of near-duplicates, without pairwise comparison.

A group's consensus set (``centre``) holds the shingles found in most of its members. A member's
deviations are the symmetric difference between its shingles and the consensus set. Two members
differ in exactly the deviations they do not share, so at a threshold of a/b they match if and only
if

    excess(x) + excess(y) <= 2 (a + b) * shared deviations

where excess(x) = (a + b) * deviations of x - (b - a) * size of x. This gives three exact steps.

1. A member with a match that needs no shared deviation also matches the hub, the member with the
   lowest excess. One sum per member finds everything connected to the hub, and those members need
   not be compared with each other.
2. A deviation unique to one member always counts as a difference. Members with the same excess and
   the same remaining deviations are equivalent (``twins``): they match the same members, so one
   representative replaces them all.
3. Every other match is found in the posting list of the rarest deviation the pair shares, and can
   only rely on deviations that are at least as common. A member is pruned from a list if those
   cannot reach the threshold even with the list's best candidate.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordloom.llm.columns import identity
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.reuse import materialize, shared


class PruningResult(NamedTuple):
    """The edges resolved by pruning and the candidates that still need verification.

    ``members`` flags those that match their hub as ``is_connected``. ``links`` holds confirmed
    edges, and ``twins`` holds edges that apply only if their ``linked_member`` turns out to have a
    match. Both endpoints of any edge still needed share a posting list in ``lists (key, member)``.
    """

    members: DataFrame
    links: DataFrame
    twins: DataFrame
    lists: DataFrame


def prune_candidates(shingle_sets: DataFrame, threshold: Fraction) -> PruningResult:
    """Prune each group of the materialized ``(member, doc_id, shingles, group, n_members, ...)``."""
    a, b = threshold.as_integer_ratio()
    excess = (a + b) * size("deviations").cast("long") - (b - a) * size(
        "shingles"
    ).cast("long")
    members = materialize(
        _with_deviations(shingle_sets).withColumn("excess", excess).drop("shingles")
    )
    hubs = members.groupBy("group").agg(
        F.min(struct("excess", "member", "doc_id")).alias("hub")
    )
    members = join_size_aware(members, hubs, "group").withColumn(
        "is_connected", col("excess") + col("hub.excess") <= 0
    )
    candidates = materialize(_with_representative(_find_shared_deviations(members)))
    is_representative = col("member") == col("first_twin.member")
    matches_representative = col("excess") <= (a + b) * size("keys").cast("long")
    return PruningResult(
        members,
        _build_edges(members.filter("is_connected"), "hub").union(
            _build_edges(candidates.filter(matches_representative), "first_twin")
        ),
        _build_edges(candidates.filter(~matches_representative), "first_twin"),
        materialize(
            _filter_candidate_entries(candidates.filter(is_representative), 2 * (a + b))
        ),
    )


def expand_duplicate_edges(
    conditional_edges: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the ``conditional_edges`` whose representative is in the posting-list ``matches``."""
    endpoints = matches.select(
        explode(array("member", "linked_member")).alias("linked_member")
    )
    return attach(
        conditional_edges, endpoints.distinct(), "linked_member", "left_semi"
    ).select(*conditional_edges.columns)


def _with_deviations(shingle_sets: DataFrame) -> DataFrame:
    """Add each member's ``deviations`` from its group's consensus set.

    The consensus set has fewer than twice as many shingles as an average member.
    """
    consensus_sets = (
        shingle_sets.select("group", "n_members", explode("shingles").alias("shingle"))
        .groupBy("group", "n_members", "shingle")
        .count()
        .filter(2 * col("count") > col("n_members"))
        .groupBy("group")
        .agg(collect_list("shingle").alias("centre"))
    )
    consensus = coalesce("centre", array())
    deviations = concat(
        array_except("shingles", consensus), array_except(consensus, "shingles")
    )
    with_consensus = join_size_aware(shingle_sets, consensus_sets, "group")
    return with_consensus.withColumn("deviations", deviations).drop("centre")


def _find_shared_deviations(members: DataFrame) -> DataFrame:
    """Return members with shared deviations, listing their ``keys`` by descending frequency."""
    member_cols = ["member", "doc_id", "excess", "is_connected"]
    exploded = members.select(
        *member_cols, "group", explode("deviations").alias("shingle")
    )
    exploded = exploded.select(*member_cols, xxhash64("group", "shingle").alias("key"))
    counts = exploded.groupBy("key").count().filter(col("count") > 1)
    keys = sort_array(collect_list(struct("count", "key")), asc=False)["key"]
    return (
        attach(exploded, counts, "key", "inner")
        .groupBy(*member_cols)
        .agg(keys.alias("keys"))
    )


def _with_representative(members: DataFrame) -> DataFrame:
    members = shared(members.withColumn("kind", identity(col("excess"), col("keys"))))
    representatives = members.groupBy("kind").agg(
        F.min(struct("member", "doc_id")).alias("first_twin")
    )
    return attach(members, representatives, "kind").drop("kind")


def _filter_candidate_entries(members: DataFrame, overlap_weight: int) -> DataFrame:
    """Return ``(key, member)`` entries that could match with ``key`` as the rarest shared deviation.

    ``least`` is a lower bound: the excess left if this and all more common deviations are shared.
    """
    entries = members.select(
        "member",
        "excess",
        "is_connected",
        posexplode("keys").alias("n_commoner", "key"),
    ).withColumn(
        "least", col("excess") - overlap_weight * (col("n_commoner") + 1).cast("long")
    )
    is_connected = col("is_connected")

    def min_bounds(condition: Column) -> Column:
        return struct(
            *[F.min(when(condition, col(n))).alias(n) for n in ("excess", "least")]
        )

    bounds_by_key = entries.groupBy("key").agg(
        min_bounds(lit(True)).alias("of_all"),
        min_bounds(~is_connected).alias("of_open"),
    )
    bounds = when(is_connected, col("of_open")).otherwise(col("of_all"))
    return (
        attach(entries, bounds_by_key, "key")
        .filter(col("least") + bounds["excess"] <= 0)
        .filter(col("excess") + bounds["least"] <= 0)
        .select("key", "member")
    )


def _build_edges(members: DataFrame, target_col: str) -> DataFrame:
    target = col(target_col)
    return members.filter(col("member") != target["member"]).select(
        "doc_id",
        target["doc_id"].alias("linked_id"),
        "member",
        target["member"].alias("linked_member"),
    )
