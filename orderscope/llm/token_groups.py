"""Exact Jaccard similarity self-join using a token-group matrix (after Li, Yu and Koudas, 2021).

1. Partition similar sets into `families`, and families into groups of bounded size.
2. Materialise each group with the union of its members' tokens, which is its column of the matrix.
3. A set's overlap with that union is an upper bound on its overlap with any member. Groups without
   any of the set's prefix (rarest) tokens cannot match, so only those tokens' rows are looked up.
4. Compute the bound from the unions alone. Fetch a group's members afterwards, and only if the
   bound meets the threshold for at least one set.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from orderscope.llm.arrays import counts_to_offsets, offsets_to_parent_indices
from orderscope.llm.columns import ceil_div
from orderscope.llm.families import (
    find_families,
    find_followers,
    is_unsettled,
    prefix_tokens,
    assign_follower_families,
    leader_rank,
)
from orderscope.llm.stored import broadcast_if_small, store
from orderscope.operators.joins import find_hot_keys, join_dimension, salted_lookup

# Target group size in sets and in tokens; whichever limit is reached first applies.
GROUP_SETS = 256
GROUP_TOKENS = 2**18

# Families that share a token are self-joined in tiles of about this many families per side.
TILE_FAMILIES = 512

# Overlaps are computed in float32, in chunks of this many tokens.
_COLUMN_CHUNK_SIZE = 4096

EdgeSelector = Callable[
    [np.ndarray, np.ndarray, np.ndarray, bool], dict[str, np.ndarray]
]


def prepare_joinable_sets(
    shared_tokens_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Materialise the `find_shared_tokens` rows that share enough tokens to meet the threshold.

    Each set gets a unique `node` id. Tokens are globally ordered, so two matching sets must share a
    token within their prefixes of length `probed`. `load` is the fraction of a group's capacity
    that a set uses.
    """
    min_overlap = ceil_div(
        col("size").cast("long") * threshold.numerator, threshold.denominator
    )
    sets = shared_tokens_df.withColumn(
        "probed", (size("tokens") - min_overlap + 1).cast("int")
    )
    return store(
        sets.filter(col("probed") > 0).select(
            # xxhash64 is injective on 64-bit integers, so node ids cannot collide.
            xxhash64(monotonically_increasing_id()).alias("node"),
            "set_id",
            "size",
            "tokens",
            "probed",
            leader_rank().alias("rank"),
            greatest(size("tokens") / GROUP_TOKENS, lit(1 / GROUP_SETS)).alias("load"),
        )
    )


def find_similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matching pair once, as `node`, `other` and `similarity`.

    `sets` is the output of `prepare_joinable_sets`.
    """
    comparisons = _build_comparison_batches(sets, find_families(sets), threshold)
    return _links(
        comparisons,
        threshold,
        _select_all_edges,
        "node long, other long, similarity double",
    )


def find_spanning_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(node, other)` edges with the same connected components as `find_similar_pairs`.

    Followers of the same leader are already connected and are not compared with each other. This
    keeps the cost linear for large clusters of near-duplicates.
    """
    families = find_families(sets)
    followers = find_followers(sets, families, threshold)
    comparisons = _build_comparison_batches(
        sets, assign_follower_families(families, followers), threshold
    )
    return _links(
        comparisons, threshold, _select_star_edges, "node long, other long"
    ).unionByName(followers)


def _build_comparison_batches(
    sets: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each group's `members` and `tokens` with batches of `queries`.

    A null `queries` means that the members are compared with each other.
    """
    groups = _build_groups(sets, families)
    query_batches = _qualified(
        _find_candidate_groups(groups, threshold), sets, groups, threshold
    )
    cross_group_df = join_dimension(
        query_batches, _filter_referenced_groups(query_batches, groups), "group"
    )
    # A group's union contains all its members' tokens, so they are compared in place, unpruned.
    within_group_df = groups.filter(is_unsettled("family") & (size("members") > 1))
    return within_group_df.unionByName(cross_group_df, allowMissingColumns=True).select(
        "queries", "members", "tokens"
    )


def _build_groups(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Materialise each `group` with its `members`, union of `tokens` and `smallest` member size."""
    batched_df = _batch_sets(families.select("node", "load", "family"), sets, "family")
    summary_cols = {
        "group": array_min("members.node"),
        "tokens": sort_array(array_distinct(flatten("members.tokens"))),
        "smallest": array_min("members.size"),
    }
    return store(batched_df.withColumns(summary_cols))


def _filter_referenced_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the groups that `rows` reference.

    The join keys are broadcast if they are few enough, so unreferenced groups are not shuffled.
    """
    return groups.join(
        broadcast_if_small(rows.select("group").distinct()), "group", "left_semi"
    )


def _qualified(
    candidates: DataFrame, sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Batch the `queries` that pass each `group`'s overlap bound, without reading its members."""

    def prune_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, query_list, tokens, min_size in zip(*batch.columns):
                token_union = tokens.values.to_numpy()
                queries = _prune_queries(
                    query_list.values, token_union, min_size.as_py(), threshold
                )
                if len(queries):
                    queries_array = pa.ListArray.from_arrays([0, len(queries)], queries)
                    yield pa.record_batch(
                        {"group": [group.as_py()], "queries": queries_array}
                    )

    queries_df = _batch_sets(candidates, sets, "group").toDF("group", "queries")
    unions_df = _filter_referenced_groups(
        candidates, groups.select("group", "tokens", "smallest")
    )
    return store(
        join_dimension(queries_df, unions_df, "group").mapInArrow(
            prune_batches, queries_df.schema.simpleString()
        )
    )


def _batch_sets(nodes: DataFrame, sets: DataFrame, key: str) -> DataFrame:
    """Group the sets of the materialised `nodes` by `key`, split into `members` batches by load."""
    batch_counts = nodes.groupBy(key).agg(ceil(F.sum("load")).alias("batches"))
    batch_assignments = salted_lookup(
        nodes, batch_counts, key, spread_by="node"
    ).select("node", key, pmod(xxhash64("node", key), "batches").alias("batch"))
    members = collect_list(struct("node", "size", "tokens", "probed", "load")).alias(
        "members"
    )
    return (
        join_dimension(batch_assignments, sets, "node")
        .groupBy(key, "batch")
        .agg(members)
        .drop("batch")
    )


def _entries(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and prefix token, with `cell` as the hashed (token, family) key.

    If a token is the first that two sets share, their overlap is limited to the suffix starting at
    that token. `reach` is the maximum size of another set that this suffix could still match.
    """
    entries = groups.select("family", "group", inline("members")).select(
        "*",
        size("tokens").alias("shared"),
        posexplode(prefix_tokens()).alias("place", "token"),
    )
    suffix_length = (col("shared") - col("place")).cast("long")
    max_combined_size = call_function(
        "div",
        suffix_length * (threshold.numerator + threshold.denominator),
        lit(threshold.numerator),
    )
    return entries.select(
        *("node", "load", "size", "family", "group", "token"),
        (max_combined_size - col("size")).alias("reach"),
        xxhash64("token", "family").alias("cell"),
    )


def _size_bound_aggregates() -> list[Column]:
    """Return aggregates for the loosest `size` and `reach`, so no possible match is pruned."""
    return [F.min("size").alias("size"), F.max("reach").alias("reach")]


def _passes_size_filter() -> Column:
    return (col("reach") >= col("other_size")) & (col("other_reach") >= col("size"))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _self_join_on_token(cells: DataFrame) -> DataFrame:
    """Self-join the materialised cells on token, tiling frequent tokens to limit skew."""
    tile_counts = cells.groupBy("token").agg(
        ceil_div(count("*"), TILE_FAMILIES).alias("sides")
    )
    hot_tokens = broadcast_if_small(tile_counts.filter(col("sides") > 1))
    tiled_cells = join_dimension(cells, hot_tokens, "token", "left").fillna(
        {"sides": 1}
    )
    salt = pmod(xxhash64("family"), "sides")
    all_salts = explode(sequence(lit(0), col("sides") - 1))
    left_df = tiled_cells.withColumn("row", salt).withColumn("column", all_salts)
    right_df = tiled_cells.withColumn("column", salt).withColumn("row", all_salts)
    same_tile = [
        col(name) == col(f"other_{name}") for name in ("token", "row", "column")
    ]
    return left_df.join(_with_other_prefix(right_df), same_tile)


def _candidate_cell_pairs(entries: DataFrame) -> DataFrame:
    """Pair each `cell` with the cells of the same token that its sets must probe for matches.

    Each pair of families is probed in one direction only: an unsettled family probes a settled one,
    and otherwise the less typical family is the probe side.
    """
    cells = entries.groupBy("token", "family").agg(
        *_size_bound_aggregates(),
        (F.min("group") < F.max("group")).alias("in_several_groups"),
    )
    priority, other_priority = (
        struct(
            is_unsettled(family_col).alias("unsettled"), col(family_col).alias("family")
        )
        for family_col in ("family", "other_family")
    )
    should_probe = (priority > other_priority) | (
        (priority == other_priority) & is_unsettled("family") & col("in_several_groups")
    )
    cell_pairs = _self_join_on_token(store(cells))
    return store(
        cell_pairs.filter(should_probe & _passes_size_filter()).select(
            xxhash64("token", "family").alias("cell"),
            xxhash64("token", "other_family").alias("other_cell"),
            "other_size",
            "other_reach",
        )
    )


def _find_candidate_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's `node` and `load` with every other `group` it must probe for matches.

    Candidates are narrowed in stages: family to family, set to family, then set to group. A token
    shared by a large near-duplicate cluster therefore fans out to that cluster's groups only for
    sets that could match there.
    """
    entries = _entries(groups, threshold)
    cell_pairs = _candidate_cell_pairs(entries)
    join_entries = partial(
        salted_lookup, entries, spread_by="node", hot=find_hot_keys(entries, "cell")
    )
    probe_entries = join_entries(cell_pairs, "cell").filter(_passes_size_filter())
    probes = store(
        probe_entries.select(
            "node", "load", "size", "reach", "cell", "group", "other_cell"
        )
    )
    target_cells = store(cell_pairs.select(col("other_cell").alias("cell")).distinct())
    target_groups = (
        join_entries(target_cells, "cell")
        .groupBy("cell", "group")
        .agg(*_size_bound_aggregates())
    )
    joined_df = salted_lookup(
        probes, _with_other_prefix(target_groups), "other_cell", spread_by="node"
    )
    is_canonical_pair = (col("cell") != col("other_cell")) | (
        col("group") > col("other_group")
    )
    candidates = joined_df.filter(is_canonical_pair & _passes_size_filter()).select(
        "node", "load", "other_group"
    )
    return store(candidates.toDF("node", "load", "group").distinct())


def _links(
    visits: DataFrame, threshold: Fraction, pick: EdgeSelector, schema: str
) -> DataFrame:
    def compute_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_list, member_list, tokens in zip(*batch.columns):
                members, token_union = member_list.values, tokens.values.to_numpy()
                queries = query_list.values if query_list.is_valid else members
                query_nodes, member_nodes = (
                    side.field("node").to_numpy() for side in (queries, members)
                )
                similarity = _jaccard_similarities(
                    queries, members, token_union, threshold
                )
                yield pa.record_batch(
                    pick(query_nodes, member_nodes, similarity, not query_list.is_valid)
                )

    return visits.mapInArrow(compute_edges, schema)


def _prune_queries(
    queries: pa.StructArray, token_union: np.ndarray, smallest: int, threshold: Fraction
) -> pa.StructArray:
    """Keep the queries whose Jaccard upper bound for the group meets the threshold.

    The bound assumes that the smallest member contains every token the query shares with the group.
    """
    max_overlap = np.bincount(
        _incidence_indices(queries, token_union)[0], minlength=len(queries)
    )
    union_size = queries.field("size").to_numpy() + np.maximum(
        smallest - max_overlap, 0
    )
    return queries.filter(
        max_overlap * threshold.denominator >= union_size * threshold.numerator
    )


def _jaccard_similarities(
    queries: pa.StructArray,
    members: pa.StructArray,
    token_union: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return the query-by-member Jaccard matrix, with values below the threshold set to 0."""
    overlap = np.zeros((len(queries), len(members)), np.int64)
    for query_chunk, member_chunk in zip(
        _iter_incidence_chunks(queries, token_union),
        _iter_incidence_chunks(members, token_union),
    ):
        overlap += (query_chunk @ member_chunk.T).astype(np.int64)
    union_size = (
        queries.field("size").to_numpy()[:, None]
        - overlap
        + members.field("size").to_numpy()
    )
    is_match = overlap * threshold.denominator >= union_size * threshold.numerator
    return np.where(is_match, overlap / union_size, 0)


def _incidence_indices(
    sets: pa.StructArray, token_union: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (set, token) indices of the incidence matrix over the sorted `token_union`."""
    token_lists = sets.field("tokens")
    tokens = token_lists.flatten().to_numpy()
    rows = offsets_to_parent_indices(
        counts_to_offsets(token_lists.value_lengths().to_numpy())
    )
    columns = np.minimum(np.searchsorted(token_union, tokens), len(token_union) - 1)
    in_union = token_union[columns] == tokens
    return rows[in_union], columns[in_union]


def _iter_incidence_chunks(
    sets: pa.StructArray, token_union: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-token incidence matrix over the sorted `token_union`."""
    rows, columns = _incidence_indices(sets, token_union)
    chunk_ids = columns // _COLUMN_CHUNK_SIZE
    for chunk_id, start in enumerate(range(0, len(token_union), _COLUMN_CHUNK_SIZE)):
        chunk = np.zeros(
            (len(sets), min(_COLUMN_CHUNK_SIZE, len(token_union) - start)), np.float32
        )
        in_chunk = chunk_ids == chunk_id
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        yield chunk


def _select_all_edges(
    nodes: np.ndarray, others: np.ndarray, similarity: np.ndarray, own_group: bool
) -> dict[str, np.ndarray]:
    is_canonical_pair = nodes[:, None] < others if own_group else True
    row, column = np.nonzero((similarity > 0) & is_canonical_pair)
    return {
        "node": nodes[row],
        "other": others[column],
        "similarity": similarity[row, column],
    }


def _select_star_edges(
    nodes: np.ndarray, others: np.ndarray, similarity: np.ndarray, own_group: bool
) -> dict[str, np.ndarray]:
    """Connect each set to the smallest node in its connected component within this batch."""
    adjacency = similarity > 0
    sentinel = np.iinfo(np.int64).max
    query_labels = nodes
    member_labels = others
    previous_labels = None
    while not np.array_equal(query_labels, previous_labels):
        member_labels = np.minimum(
            member_labels,
            np.where(adjacency, query_labels[:, None], sentinel).min(axis=0),
        )
        previous_labels = query_labels
        query_labels = np.minimum(
            query_labels, np.where(adjacency, member_labels, sentinel).min(axis=1)
        )
    # In a within-group comparison, every query is also a member.
    node_ids = others if own_group else np.append(nodes, others)
    labels = member_labels if own_group else np.append(query_labels, member_labels)
    return {"node": node_ids[node_ids != labels], "other": labels[node_ids != labels]}
