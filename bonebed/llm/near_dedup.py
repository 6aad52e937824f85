"""Near-duplicate detection using MinHash LSH with tensored banding. Every match is verified on the full shingle sets.

Documents with identical shingle sets form one node. Nodes that share an LSH key are candidates, but a bucket's pairs
are never enumerated. Each bucket has a well-connected leader, and buckets with the same leader form a candidate group.
Each node is first compared with a single leader, which connects a duplicate cluster of any size in linear time. Only
groups that still span several components are then searched for connecting edges, block by block with a bitmap filter.
As a result, every matching candidate pair ends up in the same connected component.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from bonebed.llm import frames
from bonebed.llm.frames import Batches, join_results, restore_columns, stored
from bonebed.llm.minhash import MinHashConfig, fold_bitmaps, parity_bitmap
from bonebed.llm.ranking import DuplicateKeyRanks
from bonebed.operators.graphs import connected_components
from bonebed.operators.joins import lookup_join
from bonebed.operators.ordering import first_per_key, top_k_per_group
from bonebed.session import get_shuffle_partitions
from bonebed.sources.scratch import release

_SIGNED_DOCS_SCHEMA = "row_key binary, doc_id long, n_shingles long, set_key binary, halves array<long>, bitmap binary"
_SIGNATURE_TYPE = pa.struct(
    {
        "n_shingles": "int64",
        "set_key": "binary",
        "halves": pa.list_(pa.int64()),
        "bitmap": "binary",
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "bound": pa.float64()}
)

# Initial limit on candidates per node. The search is repeated with a higher limit as long as any node reaches it.
_FIRST_QUOTA = 16


def mark_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` (whether that is the row's id).

    A null text or one without words never matches. ``component_id`` is null only if all ids in the component are null.
    Rows with the same id but different texts are separate documents. ``block_rows`` bounds the number of nodes on each
    side of a block comparison and does not affect the result.
    """
    marked = join_results(
        docs,
        _compute_dedup_results(docs, resemblance, block_rows),
        doc_id=col("doc_id"),
    )
    return restore_columns(
        marked, docs, "n_shingles", "component_id", kept=expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and breaking ties by row content."""
    canonical_keys = (
        _compute_dedup_results(docs, resemblance, block_rows)
        .filter("row_key = winner")
        .select("row_key")
    )
    canonical_docs = join_results(docs, canonical_keys, "semi")
    tiebreakers = [
        col(alias).cast("string")
        for alias, name in frames.stashed_column_names(docs).items()
        if name != "text"
    ]
    return restore_columns(
        top_k_per_group(canonical_docs, tiebreakers, 1, by=["row_key"]), docs
    )


def _compute_dedup_results(
    docs: DataFrame, resemblance: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return n_shingles, component_id and ``winner`` (the key of the component's canonical row) for each row_key."""
    keyed_texts = frames.build_keyed_texts(docs)
    signatures = stored(
        frames.map_batches(
            keyed_texts,
            partial(_compute_signatures, resemblance=resemblance),
            _SIGNED_DOCS_SCHEMA,
        )
    )
    distinct_sets = first_per_key(
        signatures.filter("n_shingles > 0"), ["set_key"], ["doc_id", "row_key"]
    )
    nodes = stored(distinct_sets.withColumn("node", monotonically_increasing_id()))

    members = _build_candidate_groups(nodes, resemblance)
    candidate_nodes = nodes.select("node", "row_key").join(
        members.select("node").distinct(), "node"
    )
    texts = stored(
        keyed_texts.join(candidate_nodes, "row_key").select("node", "text").distinct()
    )
    labels = _find_components(members, nodes, texts, resemblance, block_rows)

    labelled = stored(
        nodes.select("node", "set_key", "doc_id", "row_key").transform(
            _with_component, labels
        )
    )
    canonical = first_per_key(
        labelled.select("component", "doc_id", "row_key"),
        ["component"],
        ["doc_id", "row_key"],
    )
    canonical = canonical.toDF("component", "component_id", "winner")
    canonical_by_set = lookup_join(
        labelled.select("set_key", "component"), canonical, ["component"]
    )
    joined = lookup_join(
        signatures.select("row_key", "doc_id", "n_shingles", "set_key"),
        canonical_by_set,
        ["set_key"],
    )
    id_cols = coalesce("component_id", "doc_id").alias("component_id"), coalesce(
        "winner", "row_key"
    ).alias("winner")
    results = stored(joined.select("row_key", "n_shingles", *id_cols).distinct())
    release(signatures, nodes, members, texts, labelled)
    return results


def _compute_signatures(batches: Batches, resemblance: MinHashConfig) -> Batches:
    def compute_signature(text: bytes) -> tuple:
        hashes = resemblance.shingle_hashes(text)
        if len(hashes) == 0:
            return 0, None, None, None
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            resemblance.half_keys(hashes),
            parity_bitmap(hashes),
        )

    for batch in batches:
        signatures = pa.array(
            [compute_signature(text.as_py()) for text in batch["text"]], _SIGNATURE_TYPE
        ).flatten()
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *signatures],
            [*passthrough.column_names, *_SIGNATURE_TYPE.names],
        )


def _build_candidate_groups(nodes: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return each (leader, node) pair that shares a multi-node bucket, and the number of ``tables`` in which it does.

    A bucket's leader is the node with the most shared half keys, typically the original of a duplicate cluster, and is
    also paired with itself. A cluster forms nearly the same bucket in every table but is listed only once per leader.
    """
    half_keys = nodes.select("node", posexplode("halves").alias("half_no", "half"))
    is_left = (col("half_no") < resemblance.halves_per_collection).alias("is_left")
    # An LSH key can collide only if both of its halves do, so skip generating the other keys.
    shared_halves = DuplicateKeyRanks(
        half_keys.select("half", "node", is_left), ["half"], "node"
    )
    halves_by_node = (
        shared_halves.rows.repartition("node")
        .groupBy("node")
        .agg(
            collect_list(when(col("is_left"), col("rank"))).alias("lefts"),
            collect_list(when(~col("is_left"), col("rank"))).alias("rights"),
            F.count("*").alias("shared_halves"),
        )
    )
    keys = halves_by_node.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    shared_keys = DuplicateKeyRanks(
        keys.select("left", "right", "node", "shared_halves"), ["left", "right"], "node"
    )

    members = shared_keys.rows.withColumnRenamed("rank", "bucket")
    leader_priority = shiftleft("shared_halves", 48) + shiftrightunsigned(
        xxhash64("node"), 16
    )
    leaders = members.groupBy("bucket").agg(
        max_by("node", leader_priority).alias("leader")
    )
    with_leader = lookup_join(members, leaders, ["bucket"], "inner", row_id=["node"])
    result = stored(
        with_leader.groupBy("leader", "node").agg(F.count("*").alias("tables"))
    )
    shared_halves.release()
    shared_keys.release()
    return result


def _find_components(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    resemblance: MinHashConfig,
    block_rows: int,
) -> DataFrame:
    """Return (node, component) for every node with a verified match."""
    non_leaders = members.filter("node <> leader").groupBy(col("node").alias("src"))
    leader_pairs = non_leaders.agg(max_by("leader", "tables").alias("dst"))
    labels = connected_components(
        _verify_pairs(stored(leader_pairs), texts, resemblance)
    )

    limit, exhausted = _FIRST_QUOTA, False
    while not exhausted:
        candidates = _generate_candidate_pairs(
            members, labels, nodes, resemblance, block_rows, limit
        )
        if candidates.isEmpty():
            break
        edges = stored(_verify_pairs(candidates, texts, resemblance))
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels))
        exhausted = candidates.filter(col("rank_no") == limit).isEmpty()
        limit *= limit
        release(candidates, edges)
    return labels


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Return the (src, dst) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batch(src_texts: pa.Array, dst_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                resemblance.links(a.as_py(), b.as_py())
                for a, b in zip(src_texts, dst_texts)
            ],
            pa.bool_(),
        )

    joined = pairs.select("src", "dst")
    for side in ("src", "dst"):
        joined = lookup_join(
            joined,
            texts.toDF(side, f"{side}_text"),
            [side],
            keys_like=pairs,
            row_id=["src", "dst"],
        )
    is_match = frames.make_arrow_udf(
        pairs.sparkSession, verify_batch, "boolean"
    ).asNondeterministic()
    return (
        joined.withColumn("is_link", is_match("src_text", "dst_text"))
        .filter("is_link")
        .select("src", "dst")
    )


def _generate_candidate_pairs(
    members: DataFrame,
    labels: DataFrame,
    nodes: DataFrame,
    resemblance: MinHashConfig,
    block_rows: int,
    limit: int,
) -> DataFrame:
    """Return each node's top ``limit`` candidates from other components in its groups, ranked by similarity bound.

    Every such pair has a node outside its group's largest component, so only those nodes are used as queries. A large
    group is partitioned into a grid, where each cell pairs a block of query nodes with a block of all its nodes.
    """
    labelled = stored(_with_component(members.select("leader", "node"), labels))
    grids = (
        labelled.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / block_rows).alias("rows"),
            ceil(F.sum("count") / block_rows).alias("columns"),
        )
    )
    unresolved = lookup_join(
        labelled, grids.filter("rows > 0"), ["leader"], "inner", row_id=["node"]
    )
    grid_nodes = unresolved.join(nodes.select("node", "n_shingles", "bitmap"), "node")
    query_flags = expr("array_distinct(array(false, component <> largest))")
    grid_nodes = grid_nodes.withColumn("searches", explode(query_flags))
    for axis, count, is_hashed in (
        ("row", "rows", "searches"),
        ("column", "columns", "NOT searches"),
    ):
        block_ids = expr(
            f"if({is_hashed}, array(pmod(xxhash64(node), {count})), sequence(0, {count} - 1))"
        )
        grid_nodes = grid_nodes.withColumn(axis, explode(block_ids))
    # The comparisons are CPU-bound, so AQE must not coalesce these partitions based on their small input size.
    cell_keys = ["leader", "row", "column"]
    cells = grid_nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), *cell_keys
    ).groupBy(cell_keys)
    pairs = cells.applyInArrow(
        lambda cell: _search_cell(cell, resemblance, limit),
        "src long, dst long, bound double",
    )
    candidates = stored(
        top_k_per_group(pairs.distinct(), [desc("bound"), "dst"], limit, by=["src"])
    )
    release(labelled)
    return candidates


def _search_cell(cell: pa.Table, resemblance: MinHashConfig, limit: int) -> pa.Table:
    nodes, components, sizes = (
        cell[name].to_numpy() for name in ("node", "component", "n_shingles")
    )
    bitmaps = cell["bitmap"].to_pylist()
    src_by_length = defaultdict(list)
    dst_by_length = defaultdict(list)
    for index, is_query in enumerate(cell["searches"].to_pylist()):
        (src_by_length if is_query else dst_by_length)[len(bitmaps[index])].append(
            index
        )

    pairs = []
    for src_len, dst_len in product(src_by_length, dst_by_length):
        src_rows, dst_rows = src_by_length[src_len], np.array(dst_by_length[dst_len])
        src_bits, dst_bits = (
            fold_bitmaps([bitmaps[index] for index in side], min(src_len, dst_len))
            for side in (src_rows, dst_rows)
        )
        dst_nodes = nodes[dst_rows]
        dst_components = components[dst_rows]
        dst_sizes = sizes[dst_rows]
        for src_row, bits in zip(src_rows, src_bits):
            hamming_dist = np.bitwise_count(dst_bits ^ bits).sum(axis=1, dtype=np.int64)
            intersection = dst_sizes + sizes[src_row] - hamming_dist
            union = dst_sizes + sizes[src_row] + hamming_dist
            hits = np.flatnonzero(
                resemblance.is_reached(intersection, union)
                & (dst_components != components[src_row])
            )
            if len(hits):
                candidates, bounds = dst_nodes[hits], intersection[hits] / union[hits]
                top_hits = np.lexsort((candidates, -bounds))[:limit]
                pairs += [
                    {
                        "src": nodes[src_row],
                        "dst": candidates[hit],
                        "bound": bounds[hit],
                    }
                    for hit in top_hits
                ]
    return pa.Table.from_pylist(pairs, _CANDIDATE_SCHEMA)


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
