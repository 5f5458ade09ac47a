"""Near-duplicate document clustering with MinHash LSH.

1. Sketch every text in one pass. Documents with the same shingle set become one node.
2. Bucket nodes by signature band. Each node's full shingle set is compared only with that of the
   bucket's centre, so a bucket of n nodes yields n - 1 candidate pairs. All buckets with the same
   centre form one star graph.
3. Resolve stars that still span several connected components exactly, since two nodes may be
   similar to each other but not to their centre. Nodes with too many shingles unique to their own
   component cannot match and are pruned, including most that share only a passage. The rest are
   compared pairwise within block pairs of bounded size, emitting only edges that merge components.

No match within a bucket is missed, regardless of bucket size, and every edge is verified exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whatif.llm.corpus import (
    document_key,
    fetch_texts,
    deduplicate_by_group,
    read_table,
    get_shuffle_partitions,
    prefiltered_join,
    text_or_empty,
)
from whatif.llm.graph import merge_components, star_components
from whatif.llm.minhash import band_keys, shingle_sets
from whatif.llm.tasks import lengths_to_offsets, iter_chunks
from whatif.operators.partitioning import lookup_join, split_by_bloom_filter
from whatif.sources.scratch import materialize

# Per-node overhead added to its shingle count, so that blocks of tiny sets stay bounded too.
_MEMBER_LOAD = 64


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching documents with a Jaccard similarity of at least ``min_percent``.

    The number of bands, each of ``band_rows`` rows, is chosen so that a pair at the threshold
    shares no bucket with probability at most ``miss_rate``. Exact comparison runs on pairs of
    blocks with about ``cell_shingles`` shingles each.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    cell_shingles: int = 200_000

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def _minhash_sketch(settings: NearDuplicateSettings) -> Column:
    def sketch_chunk(texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, settings.shingle_words)
        bands = band_keys(sets, settings.n_bands, settings.band_rows)
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.array(list(bands), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    @F.arrow_udf("size bigint, digest binary, buckets array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch_chunk(chunk) for chunk in iter_chunks(texts)])

    return sketch(text_or_empty())


def _shingles(settings: NearDuplicateSettings) -> Column:
    def shingle_chunk(texts: pa.Array) -> pa.ListArray:
        sets = shingle_sets(texts, settings.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([shingle_chunk(chunk) for chunk in iter_chunks(texts)])

    return shingles("text")


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``centre`` of each bucket it shares, including both set sizes.

    The centre is the member with the highest total bucket size (``company``). Among near-duplicates
    that is the copy with the fewest edits, so most bands pick it and most members match it.
    """
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    candidates, _ = split_by_bloom_filter(entries, shared_buckets, "bucket")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = materialize(
        lookup_join(candidates, shared_buckets, ["bucket"]).select(
            "*", total_bucket_size
        )
    )

    top_member = F.max(F.struct("company", "node", "size")).alias("best")
    centres = members.groupBy("bucket").agg(top_member)
    edges = lookup_join(members, centres, ["bucket"]).select(
        "node",
        "size",
        F.col("best.node").alias("centre"),
        F.col("best.size").alias("centre_size"),
    )
    return materialize(edges.filter(F.col("node") != F.col("centre")).distinct())


def _find_candidates(
    nodes: DataFrame, edges: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the endpoints of the star edges, each with the ``centres`` that pass the size filter.

    A node has at most one centre per band. Storing the list with its shingle set avoids a join.
    """
    size = F.col("size")
    centre_size = F.col("centre_size")
    can_match = settings.links(F.least(size, centre_size), size, centre_size)
    members = edges.select("node", F.when(can_match, F.col("centre")).alias("centre"))
    endpoints = members.union(edges.select("centre", F.lit(None)))
    centres = endpoints.groupBy("node").agg(F.collect_set("centre").alias("centres"))
    return materialize(nodes.select("node", "digest", "key").join(centres, "node"))


def _verify_star_edges(
    edges: DataFrame, node_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the star edges whose exact Jaccard similarity meets the threshold."""
    renamed_sets = node_sets.select("node", "shingles").toDF(
        "centre", "centre_shingles"
    )
    centre_sets, _ = split_by_bloom_filter(renamed_sets, edges, "centre")
    member_sets = node_sets.select(
        "node", "shingles", F.explode("centres").alias("centre")
    )
    pairs = lookup_join(member_sets, centre_sets, ["centre"], keys_as_in=edges)
    arrays_to_count = {
        "overlap": F.array_intersect("shingles", "centre_shingles"),
        "size": F.col("shingles"),
        "centre_size": F.col("centre_shingles"),
    }
    count_cols = [
        F.size(shingles).cast("bigint").alias(name)
        for name, shingles in arrays_to_count.items()
    ]
    pair_stats = materialize(pairs.select("node", "centre", *count_cols))
    matches = pair_stats.filter(
        settings.links(F.col("overlap"), F.col("size"), F.col("centre_size"))
    )
    return matches.select(F.col("node").alias("a"), F.col("centre").alias("b"))


def _add_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's ``component``, defaulting to the node's own id if it is isolated."""
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_edges(
    edges: DataFrame, node_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the edges whose node could still match a node of another component in the same star."""
    spans_components = (F.min("component") != F.max("component")).alias("is_open")
    stars = edges.groupBy("centre").agg(
        spans_components, F.min("size").alias("smallest")
    )
    edges = materialize(lookup_join(edges, stars.filter("is_open"), ["centre"]))

    nodes = edges.select("node", "component").distinct()
    unresolved_sets = materialize(prefiltered_join(node_sets, nodes, key="node"))
    shingles = unresolved_sets.select(
        *nodes.columns, F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(spans_components).filter("is_open")
    )
    shared_occurrences = lookup_join(
        shingles.drop("component"), shared_shingles, ["shingle"], "left_semi"
    )
    overlap_bounds = shared_occurrences.groupBy("node").agg(F.count("*").alias("bound"))

    # Upper bound on similarity: all shared shingles overlap with the smallest possible set.
    max_overlap = F.col("bound")
    can_match = settings.links(
        max_overlap, F.col("size"), F.greatest(max_overlap, "smallest")
    )
    unresolved_edges = edges.join(overlap_bounds, "node").filter(can_match)
    return materialize(unresolved_edges.select("centre", "node", "size", "component"))


def _assign_block_pairs(
    unresolved_edges: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Split stars into blocks and replicate each node to every block pair that includes its block.

    A star's largest component gets dedicated blocks, which need not be compared with each other.
    """
    load = F.sum(F.col("size") + _MEMBER_LOAD).alias("load")
    components = unresolved_edges.groupBy("centre", "component").agg(load)
    stars = components.groupBy("centre").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(F.max("load") / settings.cell_shingles).alias("largest_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / settings.cell_shingles).alias(
            "other_blocks"
        ),
    )

    in_largest = F.col("component") == F.col("largest")
    n_other_blocks = F.col("other_blocks")
    n_blocks = F.when(in_largest, F.col("largest_blocks")).otherwise(n_other_blocks)
    block = F.when(in_largest, n_other_blocks).otherwise(0) + F.pmod(
        F.xxhash64("node"), n_blocks
    )
    n_pairs = F.when(in_largest, n_other_blocks).otherwise(
        n_other_blocks + F.col("largest_blocks")
    )
    assignments = lookup_join(
        unresolved_edges, stars.filter(n_other_blocks > 0), ["centre"]
    ).select(
        *unresolved_edges.columns,
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_pairs - 1)).alias("partner"),
    )
    pair_cols = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return materialize(assignments.withColumns(pair_cols).drop("partner"))


def _remaining_links(
    unresolved_edges: DataFrame, node_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Find enough cross-component edges ``a, b`` to connect each star's matching unresolved nodes."""

    def compare_block_pair(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        size = table["size"].to_numpy()
        component = table["component"].to_numpy().copy()
        offsets = lengths_to_offsets(size)
        shingles = table["shingles"].combine_chunks().flatten().dictionary_encode()
        shingle_ids = shingles.indices.to_numpy().astype(np.intp)
        in_high_block = block == table["high"][0].as_py()
        edges = []
        for i in np.flatnonzero(block == table["low"][0].as_py()):
            if (is_candidate := in_high_block & (component != component[i])).any():
                shingle_mask = np.zeros(len(shingles.dictionary), np.int64)
                shingle_mask[shingle_ids[offsets[i] : offsets[i + 1]]] = 1
                overlap = np.add.reduceat(shingle_mask[shingle_ids], offsets[:-1])
                matched = np.unique(
                    component[is_candidate & settings.links(overlap, size, size[i])]
                )
                edges += [{"a": other, "b": component[i]} for other in matched]
                component[np.isin(component, matched)] = component[i]
        return pa.Table.from_pylist(
            edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    group_keys = ["centre", "low", "high"]
    members = prefiltered_join(
        node_sets, _assign_block_pairs(unresolved_edges, settings), key="node"
    )
    block_pairs = members.repartition(
        get_shuffle_partitions(members), *group_keys
    ).groupBy(*group_keys)
    return block_pairs.applyInArrow(compare_block_pair, "a bigint, b bigint").distinct()


def _find_components(
    docs: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ``digest``, ``key`` and ``component`` of every node that shares a bucket."""
    edges = _build_star_edges(nodes)
    candidates = _find_candidates(nodes, edges, settings)
    texts = fetch_texts(docs, candidates)
    sets_with_centres = materialize(
        texts.select("node", "centres", _shingles(settings).alias("shingles"))
    )
    node_sets = sets_with_centres.drop("centres")

    labels = star_components(_verify_star_edges(edges, sets_with_centres, settings))
    unresolved_edges = _find_unresolved_edges(
        materialize(_add_component_labels(edges, labels)), node_sets, settings
    )
    components = _add_component_labels(candidates.drop("centres"), labels)
    if not unresolved_edges.isEmpty():
        merges = star_components(
            _remaining_links(unresolved_edges, node_sets, settings)
        )
        components = merge_components(components, merges)
    return materialize(components)


def _assign_canonical_keys(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and its group's minimum key (``keeper``)."""
    sketched = docs.select(document_key(), _minhash_sketch(settings).alias("sketch"))
    sketches = materialize(sketched.select("key", "sketch.*"))
    nodes = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("key").alias("key"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(docs, nodes, settings)
    min_keys = components.groupBy("component").agg(F.min("key").alias("keeper"))
    component_keys = lookup_join(components, min_keys, ["component"]).select(
        "digest", "keeper"
    )
    canonical_keys = nodes.join(component_keys, "digest", "left").select(
        "digest", F.coalesce("keeper", "key").alias("keeper")
    )
    joined = lookup_join(sketches.drop("buckets"), canonical_keys, ["digest"], "left")
    return joined.select("key", "size", F.coalesce("keeper", "key").alias("keeper"))


def near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and
    ``kept`` (whether the row has that id). Full texts are compared as sets of 64-bit shingle hashes.

    Texts that are null or have no words have no shingles and match nothing. ``component_id`` is
    null only if all ids in the group are null. Rows with the same id are compared like any others,
    and duplicate rows get the same result. Empty input returns an empty result. Other columns are
    ignored.
    """
    doc_id = F.col("key.doc_id")
    component_id = F.col("keeper.doc_id")
    return _assign_canonical_keys(docs, settings).select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id. If several rows have that id, only one is kept.
    """
    return deduplicate_by_group(docs, _assign_canonical_keys(docs, settings))


def group_near_copies(spark: SparkSession, data: str) -> DataFrame:
    """Group the rows of ``documents`` using three-word shingles and an 85% Jaccard threshold."""
    settings = NearDuplicateSettings(shingle_words=3, min_percent=85)
    return near_duplicate_groups(read_table(spark, data, "documents"), settings)
