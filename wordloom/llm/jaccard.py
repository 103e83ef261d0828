"""Exact Jaccard similarity self-join on word shingles, using partition-based filtering.

Implements Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Similar sets differ in at most H shingles. Within a range of set sizes, all shingles are
hash-partitioned into the same segments, more than H of them. A segment in which two sets differ
accounts for one difference, or two if no single deletion makes them equal. A set that issues H + 1
probes for such matches therefore finds every similar set, and can choose the cheapest probes.

1. Identical sets are linked by digest and deduplicated to one representative.
2. A set with H + 1 segments that no other set has is pruned, since its probes would find nothing.
   This eliminates most of a corpus with one aggregation.
3. The remaining candidates index their segments and one-deletion neighbourhoods, and allocate
   their probes by posting list length.
4. Sets matched by probes form a group, so candidate pairs are never materialized. Each group is
   verified exactly in tiles of one or two size-bounded blocks of texts, which return spanning edges.
5. A group with more than a few blocks is oversized (``is_crowd``). :mod:`wordloom.llm.crowds`
   resolves most of its members without pairwise comparison, and only the remaining members are
   regrouped and have their texts shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from wordloom.llm.contraction import find_components
from wordloom.llm.crowds import prune_candidates, expand_duplicate_edges
from wordloom.llm.shingles import (
    ENTRY_SCHEMA,
    LINK_SCHEMA,
    SEGMENT_SCHEMA,
    SET_SCHEMA,
    ShingleScheme,
)
from wordloom.naming import make_unique_name
from wordloom.plans.joins import attach, join_size_aware
from wordloom.plans.ranking import top_k_per_group
from wordloom.plans.reuse import materialize, materialize_with_metric, shared

_MAX_TEXTS_PER_BLOCK = 256
# Up to this many blocks, replicating every text to each block is cheaper than pruning the group.
_MAX_UNPRUNED_BLOCKS = 4
# A pruning pass is used only if it leaves at most this fraction of the texts to shuffle.
_MAX_REMAINING_FRACTION = 0.75
# An empty segment's posting list matches sets with nothing in common, so probe it as a last resort.
_EMPTY_SEGMENT_PENALTY = 1e12
_DIGEST_COLUMNS = ["n_shingles", "high", "low"]
_POSTING_KEY_COLUMNS = ["key", "is_deletion"]


class _CandidateGroups(NamedTuple):
    """Group and block assignments, and the total number of texts in the oversized groups' tiles."""

    members: DataFrame
    crowd_cost: int


def cluster_similar_documents(
    docs: DataFrame,
    *,
    n_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``(doc_id, text, ...)``.

    Text is split on ASCII whitespace, and A-Z is lower-cased. Each text is represented by its set of
    ``n_words``-word shingles, or by its whole word sequence if it is shorter. Two documents are
    linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id
    in the connected component. ``block_bytes`` limits the text per task and never affects the result.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. Unlike
    clustering alone, this requires comparing every pair of distinct texts in an oversized group.

    Null, empty and blank texts have no shingles and no links. Texts are never truncated, and one
    larger than ``block_bytes`` counts as a full block. Rows that share an id are treated as one
    document with the links of all its texts. Rows with a null id have no links and no component.
    Other columns are ignored, and empty input returns no rows.
    """
    if n_words < 1 or not 0.5 <= threshold <= 1:
        raise ValueError("n_words must be at least 1, and threshold from 0.5 to 1")
    scheme = ShingleScheme(n_words, Fraction(threshold).limit_denominator(1_000_000))
    texts = docs.select(col("doc_id").cast("long"), "text")
    sets = materialize(texts.mapInArrow(scheme.describe_sets, SET_SCHEMA))
    sets = _with_duplicate_stats(sets)
    candidates = _find_candidates(texts.filter(col("doc_id").isNotNull()), sets, scheme)
    if count_links:
        candidates = _deduplicate_candidates(candidates, sets, scheme)
    matches = materialize(
        _compare_candidates(candidates, scheme, block_bytes, every_pair=count_links)
    )

    edges = matches.select("doc_id", "linked_id").union(
        sets.select("doc_id", "first_id")
    )
    clusters = attach(sets, find_components(edges).toDF("doc_id", "root"), "doc_id")
    output_cols = [
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
    ]
    if not count_links:
        return clusters.select(*output_cols)
    link_counts = (
        matches.join(candidates, "member")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.sum("n_links").alias("n"))
    )
    n_links = when(col("first_id").isNull(), 0).otherwise(col("n_copies") - 1)
    n_links = (n_links + zeroifnull("n")).alias("n_links")
    return attach(clusters, link_counts, _DIGEST_COLUMNS).select(*output_cols, n_links)


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_similar_documents`.

    Ties on id are broken by text order. All columns, and all rows with a null id, are preserved.
    """
    is_first_col = make_unique_name("is_first")
    clusters = cluster_similar_documents(docs, **options).filter(
        col("doc_id").isNotNull()
    )
    duplicate_flags = materialize(
        clusters.groupBy(
            "doc_id", (col("doc_id") == col("component_id")).alias(is_first_col)
        )
        .count()
        .filter(~col(is_first_col) | (col("count") > 1))
        .select(col("doc_id").cast(docs.schema["doc_id"].dataType), is_first_col)
    )
    flagged = join_size_aware(docs, duplicate_flags, "doc_id")
    deduplicated = flagged.filter(col(is_first_col).isNull()).drop(is_first_col)
    if not duplicate_flags.filter(is_first_col).isEmpty():
        tied_rows = (
            flagged.filter(is_first_col)
            .drop(is_first_col)
            .select("doc_id", struct("*").alias("row"))
        )
        order = [asc_nulls_last("row.text"), to_json("row")]
        deduplicated = deduplicated.union(
            top_k_per_group(tied_rows, ["doc_id"], order, 1).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())


def _with_duplicate_stats(sets: DataFrame) -> DataFrame:
    """Add each set's ``n_copies`` and smallest id, ``first_id`` (null for rows that cannot link)."""
    stats = sets.filter(col("n_shingles") > 0).groupBy(*_DIGEST_COLUMNS)
    stats = stats.agg(
        F.min("doc_id").alias("first_id"), count("doc_id").alias("n_copies")
    )
    first_id = when(col("doc_id").isNotNull(), col("first_id"))
    return materialize(
        attach(sets, stats, _DIGEST_COLUMNS).withColumn("first_id", first_id)
    )


def _find_candidates(
    texts: DataFrame, sets: DataFrame, scheme: ShingleScheme
) -> DataFrame:
    """Return ``(member, doc_id, text)`` for distinct sets with too few unique segments to prune."""
    doc_stats = sets.filter(col("first_id").isNotNull()).groupBy("doc_id")
    doc_stats = doc_stats.agg(
        bool_or(col("doc_id") == col("first_id")).alias("is_first"),
        count("*").alias("n_rows"),
        F.max("need_even").alias("need_even"),
        F.max("need_odd").alias("need_odd"),
    )
    duplicate_ids = doc_stats.filter(~col("is_first")).select("doc_id")
    is_odd = col("key").bitwiseAND(1) == 1
    unique_segment_counts = (
        join_size_aware(texts, duplicate_ids, "doc_id", "left_anti")
        .mapInArrow(scheme.filled_segments, SEGMENT_SCHEMA)
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_sets"))
        .filter(col("n_sets") == 1)
        .groupBy("doc_id")
        .agg(count_if(~is_odd).alias("even"), count_if(is_odd).alias("odd"))
    )
    # Never prune an id with multiple rows, because its counts combine segments from all of them.
    is_pruned = (
        (col("n_rows") == 1)
        & (zeroifnull("even") >= col("need_even"))
        & (zeroifnull("odd") >= col("need_odd"))
    )
    candidate_ids = (
        doc_stats.filter("is_first")
        .join(unique_segment_counts, "doc_id", "left")
        .filter(~is_pruned)
    )
    candidates = join_size_aware(
        texts, candidate_ids.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    return materialize(candidates.withColumn("member", monotonically_increasing_id()))


def _deduplicate_candidates(
    suspects: DataFrame, sets: DataFrame, scheme: ShingleScheme
) -> DataFrame:
    """Keep one candidate per shingle set, adding its digest and ``n_copies``."""
    member_texts = suspects.select(col("member").alias("doc_id"), "text")
    digests = member_texts.mapInArrow(scheme.describe_sets, SET_SCHEMA)
    representatives = digests.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("member")
    )
    copy_counts = representatives.join(
        sets.select(*_DIGEST_COLUMNS, "n_copies").distinct(), _DIGEST_COLUMNS
    )
    return materialize(suspects.join(copy_counts, "member"))


def _compare_candidates(
    suspects: DataFrame, scheme: ShingleScheme, block_bytes: int, every_pair: bool
) -> DataFrame:
    """Verify all similar pairs if ``every_pair`` is set, otherwise enough to connect each cluster."""
    entries = _build_shared_index_entries(suspects, scheme)
    probes = materialize(_allocate_probes(entries))
    candidate_edges = _join_first_readers(
        probes, probes.union(entries.select(*probes.columns)), _POSTING_KEY_COLUMNS
    )
    block_fraction = least(
        octet_length("text") / block_bytes + 1 / _MAX_TEXTS_PER_BLOCK, lit(1.0)
    )
    members = suspects.select(
        "member", block_fraction.alias("share"), lit(False).alias("is_connected")
    )
    groups = _assign_groups_and_blocks(members, candidate_edges)
    if every_pair:
        return _verify(_assign_tiles(groups.members), suspects, scheme)
    return _find_spanning_edges(groups, suspects, scheme)


def _find_spanning_edges(
    groups: _CandidateGroups, suspects: DataFrame, scheme: ShingleScheme
) -> DataFrame:
    """Return edges spanning each cluster, pruning oversized groups while it cuts enough cost."""
    if groups.crowd_cost:
        oversized = groups.members.filter("is_crowd").select(
            "member", "share", "group", "n_members"
        )
        texts = join_size_aware(suspects, oversized, "member", "inner")
        sets = texts.withColumn("shingles", scheme.shingle_hashes("text")).drop("text")
        pruned = prune_candidates(materialize(sets), scheme.threshold)
        remaining = _assign_groups_and_blocks(
            pruned.members, _join_first_readers(pruned.lists, pruned.lists, ["key"])
        )
        if remaining.crowd_cost <= _MAX_REMAINING_FRACTION * groups.crowd_cost:
            remaining_edges = materialize(
                _find_spanning_edges(remaining, suspects, scheme)
            )
            small_group_edges = _verify(
                _assign_tiles(groups.members.filter("NOT is_crowd")), suspects, scheme
            )
            resolved_edges = pruned.links.union(
                expand_duplicate_edges(pruned.twins, remaining_edges)
            )
            return small_group_edges.union(remaining_edges).unionByName(
                resolved_edges, allowMissingColumns=True
            )
    return _verify(_assign_tiles(groups.members), suspects, scheme)


def _build_shared_index_entries(
    suspects: DataFrame, scheme: ShingleScheme
) -> DataFrame:
    """Return the index entries that can match two sets, with their key's posting list lengths."""
    entries = suspects.select("member", "text").mapInArrow(
        scheme.index_entries, ENTRY_SCHEMA
    )
    posting_counts = entries.groupBy("key").agg(
        count_if(~col("is_deletion")).alias("n_whole"),
        count_if("is_deletion").alias("n_deletions"),
    )
    can_match = (col("n_whole") > 0) & (col("n_whole") + col("n_deletions") > 1)
    return materialize(
        attach(entries, posting_counts.filter(can_match), "key", "inner")
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Return each set's probes as ``(member, key, is_deletion)``, minus the ``spare`` costliest.

    A segment's first probe finds sets with an identical segment. Its second probe, which is only
    useful after the first, finds those with one shingle more or one fewer. Probes without an index
    entry have zero cost, so they count as issued and match nothing.
    """

    def make_probe(step: int, is_deletion: bool, cost: Column) -> Column:
        cost *= 1 + col("key").bitwiseAND(1) * _EMPTY_SEGMENT_PENALTY
        fields = {"step": lit(step), "is_deletion": lit(is_deletion), "cost": cost}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def sum_step_cost(step: int) -> Column:
        row_cost = when(col("step") == step, col("cost")).otherwise(0)
        return F.sum(row_cost).over(Window.partitionBy("member", "segment"))

    n_whole = col("n_whole")
    probe_options = when(
        col("is_deletion"), array(make_probe(2, False, n_whole))
    ).otherwise(
        array(
            make_probe(1, False, n_whole - 1), make_probe(2, True, col("n_deletions"))
        )
    )
    probes = (
        entries.filter(col("spare").isNotNull())
        .repartition("member")
        .select("member", "key", "segment", "spare", inline(probe_options))
    )
    # Average a cheap second probe with its expensive first probe so it is never selected alone.
    first_cost = sum_step_cost(1)
    second_cost = sum_step_cost(2)
    mean_cost = (first_cost + second_cost) / 2
    amortized_cost = when(col("step") == 1, least(first_cost, mean_cost)).otherwise(
        greatest(second_cost, mean_cost)
    )
    cost_desc_window = Window.partitionBy("member").orderBy(
        desc("price"), "segment", desc("step")
    )
    return (
        probes.withColumn("price", amortized_cost)
        .withColumn("rank", dense_rank().over(cost_desc_window))
        .filter((col("rank") > col("spare")) & (col("cost") > 0))
        .select("member", *_POSTING_KEY_COLUMNS)
    )


def _join_first_readers(
    probes: DataFrame, postings: DataFrame, key: list[str]
) -> DataFrame:
    """Return ``(member, reader)``, pairing each posting with the smallest member probing its key."""
    first_readers = probes.groupBy(*key).agg(F.min("member").alias("reader"))
    return attach(postings, first_readers, key, "inner").select("member", "reader")


def _assign_groups_and_blocks(members: DataFrame, edges: DataFrame) -> _CandidateGroups:
    """Group ``members`` by connected component of ``edges`` and hash them into blocks.

    A group's block count is based on ``share``, the fraction of a block each member occupies.
    Already connected members get separate blocks, numbered after the open (unresolved) blocks.
    """
    endpoints = explode(array("node", "root")).alias("member")
    groups = (
        find_components(edges).select(endpoints, col("root").alias("group")).distinct()
    )
    members = shared(
        members.select("member", "share", "is_connected").join(groups, "member")
    )
    is_connected = col("is_connected")
    n_open = col("n_open")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(col("share") * condition.cast("int")))

    group_sizes = members.groupBy("group").agg(
        count("*").alias("n_members"),
        count_blocks(~is_connected).alias("n_open"),
        count_blocks(is_connected).alias("n_connected"),
    )
    member_hash = xxhash64("member")
    block_cols = {
        "block": when(
            is_connected, n_open + pmod(member_hash, "n_connected")
        ).otherwise(pmod(member_hash, n_open)),
        "n_tiles": when(is_connected, n_open).otherwise(n_open + col("n_connected")),
        "is_crowd": n_open > _MAX_UNPRUNED_BLOCKS,
    }
    assigned = attach(
        members, group_sizes.filter(n_open > 0), "group", "inner"
    ).withColumns(block_cols)
    oversized_cost = F.sum(when(col("is_crowd"), col("n_tiles")))
    return _CandidateGroups(*materialize_with_metric(assigned, oversized_cost))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return ``(member, tile, side)``, pairing each open block with every block in its group."""
    block = col("block")
    other_block = col("other")
    replicated = members.withColumn(
        "other", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    tile = xxhash64("group", least(block, other_block), greatest(block, other_block))
    side = (block > other_block).cast("int") - (block < other_block).cast("int")
    return replicated.select("member", tile.alias("tile"), side.alias("side"))


def _verify(visits: DataFrame, suspects: DataFrame, scheme: ShingleScheme) -> DataFrame:
    n_copies = (
        col("n_copies") if "n_copies" in suspects.columns else lit(1).cast("long")
    )
    texts = suspects.select("member", "doc_id", "text", n_copies.alias("n_copies"))
    tiles = visits.join(texts, "member").groupBy("tile")
    return tiles.applyInArrow(lambda tile: scheme.verify_tile(tile), LINK_SCHEMA)
