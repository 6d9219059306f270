"""Near-duplicate clustering by weighted Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle bags.
2. Split BagMinHash signatures into LSH bands and bucket the documents that share a band.
3. Assign each candidate to one primary bucket (``home``), keyed by the smallest id in any of its
   buckets, and verify it against the other documents there. The work needed to link a group is
   linear in its size.
4. Exhaustively verify, tile by tile, the buckets that still contain uncompared clusters.

Verification computes the exact multiset overlap and emits cluster merges, never document pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from txrisk.llm.arrays import lengths_to_offsets, mix64, ranges
from txrisk.llm.bag_minhash import ShingleBags, build_shingle_bags, compute_signatures
from txrisk.llm.corpus import (
    iter_chunks,
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    scratch_work,
)
from txrisk.operators.graph import find_connected_components
from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import materialize, overwrite_table

# Minimum load per document, in shingles. This also caps the number of documents per block.
_MIN_DOCUMENT_LOAD = 250

# Primary buckets with more documents than this are split into small blocks to balance the tasks.
_LARGE_PRIMARY_BUCKET_SIZE = 200
_SMALL_BLOCK = 20

# Merged buckets (pools) use blocks that are smaller than regular blocks by this factor.
_POOL_SPLIT = 8

_MAX_BAND_SLOTS = 8

_MEMBER_COLUMNS = ("doc_id", "load", "home", "home_blocks", "class_id")


@dataclass(frozen=True)
class Similarity:
    """Threshold, LSH and partitioning settings for near-duplicate detection.

    With the default bands, a pair exactly at the threshold shares no bucket with a probability of
    3 in a million. ``block_shingles`` only affects task size: a task compares at most two blocks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_shingles: int = 400_000

    @classmethod
    def at(cls, threshold: float, shingle_words: int = 5) -> "Similarity":
        """Build settings for ``threshold``, with bands that keep the default false negative rate."""
        if not 0 < threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        default_match_prob = cls.threshold**cls.band_slots
        band_slots = min(
            max(round(math.log(default_match_prob, threshold)), 1), _MAX_BAND_SLOTS
        )
        bands = math.ceil(
            cls.bands * math.log(1 - default_match_prob, 1 - threshold**band_slots)
        )
        return cls(threshold, shingle_words, bands, band_slots)


def cluster_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, class_id)``, labelling each document with the smallest id in its cluster.

    Clusters are connected components of near duplicates, ignoring case and whitespace. A text
    shorter than one shingle only matches texts with the same words, so null, empty and blank texts
    form one cluster. Rows with a null id are dropped, and rows are deduplicated by id, keeping the
    text that sorts last. Other columns are ignored.
    """
    documents = deduplicate_by_id(select_id_and_text(documents))
    with scratch_work(documents.sparkSession, "near-duplicates") as path:
        sketch_fn = partial(_compute_sketches, similarity=similarity)
        schema = "bag binary, load long, buckets array<long>"
        sketches = materialize(
            map_texts(documents, sketch_fn, schema, ["doc_id"]), "sketches"
        )
        representatives = sketches.groupBy("bag").agg(F.min("doc_id").alias("original"))
        sketches = materialize(
            join_lookup(sketches, representatives, ["bag"]).drop("bag"), "originals"
        )

        members = _find_candidate_buckets(
            sketches.where(col("doc_id") == col("original"))
        )
        roots = _find_verified_roots(
            materialize(members, "buckets"), documents, similarity
        )
        id_mapping = sketches.select("doc_id", "original")
        return overwrite_table(
            _with_cluster_id(id_mapping, roots, "original").drop("original"), path
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from ``cluster_near_duplicates``."""
    documents = deduplicate_by_id(documents)
    clusters = cluster_near_duplicates(documents, similarity)
    duplicates = clusters.where(col("doc_id") != col("class_id")).select("doc_id")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _compute_sketches(texts: pa.Array, similarity: Similarity) -> list:
    bags = build_shingle_bags(texts, similarity.shingle_words)
    signatures = compute_signatures(bags, similarity.bands * similarity.band_slots)
    buckets = mix64(np.arange(1, similarity.bands + 1, dtype=np.uint64))
    for slot_values in np.split(signatures, similarity.band_slots, axis=1):
        buckets = mix64(buckets + slot_values)
    bag_entries = np.column_stack([bags.shingles, bags.weights.view(np.uint64)])
    digests = [
        xxhash.xxh3_128_digest(bag) for bag in np.split(bag_entries, bags.bounds[1:-1])
    ]
    bucket_lists = pa.FixedSizeListArray.from_arrays(
        buckets.view(np.int64).ravel(), similarity.bands
    )
    return [digests, np.maximum(bags.sizes, _MIN_DOCUMENT_LOAD), bucket_lists]


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, least_id, doc_id, load)``, deduplicating buckets with identical members."""
    band_entries = sketches.select("doc_id", "load", explode("buckets").alias("band"))
    shared_bands = (
        band_entries.groupBy("band")
        .agg(
            F.min("doc_id").alias("least_id"),
            bit_xor(xxhash64("doc_id")).alias("bucket"),
            count("*").alias("members"),
        )
        .where(col("members") > 1)
    )
    members = join_lookup(band_entries, shared_bands, ["band"], "inner")
    return members.select("bucket", "least_id", "doc_id", "load").distinct()


def _find_verified_roots(
    members: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, root)`` for each document connected to one with a smaller id."""
    primary_buckets = members.groupBy("doc_id", "load").agg(
        F.min("least_id").alias("home")
    )
    small_blocks = when(
        count("*") > _LARGE_PRIMARY_BUCKET_SIZE, ceil(count("*") / _SMALL_BLOCK)
    )
    primary_blocks = greatest(_block_count(F.sum("load"), similarity), small_blocks)
    block_counts = primary_buckets.groupBy("home").agg(
        primary_blocks.alias("home_blocks")
    )
    primary_buckets = join_lookup(primary_buckets, block_counts, ["home"]).drop("load")
    candidates = materialize(documents.join(primary_buckets, "doc_id"), "candidates")

    # Hash each document to up to two blocks of its primary bucket to link clusters across blocks.
    block_ids = [
        pmod(xxhash64("doc_id", lit(salt)), "home_blocks") for salt in range(2)
    ]
    block_members = candidates.withColumn(
        "block", explode(array_distinct(array(*block_ids)))
    )
    block_members = block_members.withColumn("class_id", col("doc_id"))
    roots = find_connected_components(
        _find_merge_edges(block_members, ["home", "block"], similarity)
    )

    clustered = _with_cluster_id(candidates.drop("text"), roots, "doc_id")
    unresolved = materialize(
        _unsettled(members.join(clustered, "doc_id"), similarity), "unsettled"
    )
    texts = candidates.select("doc_id", "text")
    unresolved = _merge_buckets(
        _prune_isolated_documents(unresolved, texts, similarity), similarity
    )
    tiles = _assign_tiles(unresolved).join(texts, "doc_id")
    edges = materialize(
        _find_merge_edges(tiles, ["bucket", "low", "high"], similarity), "links"
    )
    return roots if edges.isEmpty() else find_connected_components(roots.union(edges))


def _with_cluster_id(df: DataFrame, roots: DataFrame, join_key: str) -> DataFrame:
    joined = join_lookup(df, roots.withColumnRenamed("node", join_key), [join_key])
    return joined.withColumn("class_id", coalesce("root", join_key)).drop("root")


def _block_count(load: Column, similarity: Similarity) -> Column:
    return ceil(load / similarity.block_shingles)


def _unsettled(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return members of multi-cluster buckets not already covered by one primary bucket block.

    Adds each bucket's block count as ``blocks``. The first ``mixed_blocks`` hold everything outside
    the largest cluster (``main_class``), whose members need not be compared with each other.
    ``main_class`` is null for small buckets. The fewer documents lie outside the main cluster, the
    cheaper they are to replicate, so the more finely that cluster is split.
    """
    members = members.select("bucket", *_MEMBER_COLUMNS)
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.sum("load").alias("load"),
        count("*").alias("members"),
        F.min("home").alias("first_home"),
        F.max("home").alias("last_home"),
        F.max("home_blocks").alias("home_blocks"),
    )
    is_large = (F.sum("load") > similarity.block_shingles) | (
        F.max("members") > _LARGE_PRIMARY_BUCKET_SIZE
    )
    main_load = when(is_large, F.max("load")).otherwise(0)
    mixed_load = F.sum("load") - main_load
    mixed_blocks = _block_count(mixed_load, similarity)
    fine_blocks = ceil(
        main_load / greatest(mixed_load, lit(_SMALL_BLOCK * _MIN_DOCUMENT_LOAD))
    )
    main_blocks = greatest(_block_count(main_load, similarity), fine_blocks)
    spans_blocks = (F.min("first_home") < F.max("last_home")) | (
        F.max("home_blocks") > 1
    )
    buckets = cluster_stats.groupBy("bucket").agg(
        ((count("*") > 1) & spans_blocks).alias("is_unsettled"),
        when(is_large, max_by("class_id", struct("load", "class_id"))).alias(
            "main_class"
        ),
        mixed_blocks.alias("mixed_blocks"),
        (mixed_blocks + main_blocks).alias("blocks"),
    )
    return join_lookup(
        members, buckets.where("is_unsettled").drop("is_unsettled"), ["bucket"], "inner"
    )


def _prune_isolated_documents(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Remove documents from oversized buckets if they cannot have a near duplicate there.

    Shared boilerplate can put unrelated documents in the same bucket. Documents with too many
    unique shingles cannot reach the threshold, and a single shingle frequency count finds them.
    """
    is_oversized = col("mixed_blocks") > 1
    oversized_members = members.where(is_oversized)
    if oversized_members.isEmpty():
        return members

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bags = build_shingle_bags(chunk["text"], similarity.shingle_words)
            weight_fractions = bags.weights / bags.sizes[bags.owners]
            columns = [
                bags.shingles.view(np.int64),
                chunk["doc_id"].take(bags.owners),
                weight_fractions,
            ]
            yield pa.record_batch(columns, names=["shingle", "doc_id", "share"])

    isolated_docs = (
        texts.join(oversized_members, "doc_id", "left_semi")
        .mapInArrow(explode_shingles, "shingle long, doc_id long, share double")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(c).alias(c) for c in ("doc_id", "share")),
        )
        .where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.sum("share").alias("own_share"))
        .where(col("own_share") > 1 - similarity.threshold + 1e-6)
    )
    remaining = members.where(~is_oversized).unionByName(
        oversized_members.join(isolated_docs, "doc_id", "left_anti")
    )
    return _unsettled(materialize(remaining, "sociable"), similarity)


def _merge_buckets(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Merge buckets that share a main cluster if all their other members fit in one block.

    A large cluster fills a bucket in every band, so its texts would otherwise be shuffled per band.
    """
    non_main_members = members.where(col("class_id") != col("main_class"))
    if non_main_members.isEmpty():
        return members
    pools = (
        non_main_members.dropDuplicates(["main_class", "doc_id", "load"])
        .groupBy("main_class")
        .agg(F.sum("load").alias("load"))
        .where(col("load") <= similarity.block_shingles)
        .select("main_class", xxhash64("main_class").alias("pool"))
    )
    members = materialize(join_lookup(members, pools, ["main_class"]), "pooled")
    pooled = members.where(isnotnull("pool")).select(
        col("pool").alias("bucket"), *_MEMBER_COLUMNS
    )
    pool_config = replace(
        similarity, block_shingles=max(similarity.block_shingles // _POOL_SPLIT, 1)
    )
    unpooled = members.where(isnull("pool")).drop("pool")
    return unpooled.unionByName(_unsettled(pooled.distinct(), pool_config))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members to ``(bucket, low, high)`` tiles covering a bucket's cross-cluster pairs."""
    doc_hash = xxhash64("doc_id")
    mixed_blocks = col("mixed_blocks")
    blocks = col("blocks")
    is_main = col("class_id").eqNullSafe(col("main_class"))
    block = when(
        is_main, mixed_blocks + pmod(doc_hash, blocks - mixed_blocks)
    ).otherwise(pmod(doc_hash, mixed_blocks))
    partner_blocks = sequence(lit(0), when(is_main, mixed_blocks).otherwise(blocks) - 1)
    paired = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    return paired.select(
        "bucket", low.alias("low"), high.alias("high"), "doc_id", "class_id"
    )


def _find_merge_edges(
    members: DataFrame, tile_keys: list[str], similarity: Similarity
) -> DataFrame:
    """Verify each tile and return ``(node, root)`` edges merging cluster ``node`` into ``root``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        old_ids = tile["class_id"].to_numpy()
        new_ids = _merge_similar_clusters(bags, old_ids, similarity.threshold)
        nodes, first_indices = np.unique(old_ids[old_ids != new_ids], return_index=True)
        return pa.table(
            {"node": nodes, "root": new_ids[old_ids != new_ids][first_indices]}
        )

    tiles = members.select(*tile_keys, "class_id", "text").groupBy(*tile_keys)
    return tiles.applyInArrow(verify_tile, "node long, root long")


def _merge_similar_clusters(
    bags: ShingleBags, cluster_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Return cluster ids after merging the clusters of bags whose exact similarity meets ``threshold``."""
    _, codes, doc_freqs = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    codes = codes[is_shared]
    weights = bags.weights[is_shared]
    bag_indices = bags.owners[is_shared]
    lengths = np.bincount(bag_indices, minlength=len(cluster_ids))
    offsets = lengths_to_offsets(lengths)
    max_overlap = np.bincount(bag_indices, weights, len(cluster_ids))

    def meets_threshold(
        overlap: np.ndarray, bag: int, others: np.ndarray
    ) -> np.ndarray:
        return overlap / (bags.sizes[bag] + bags.sizes[others] - overlap) >= threshold

    cluster_ids = cluster_ids.copy()
    weight_lookup = np.zeros(len(doc_freqs), np.int64)
    candidates = np.flatnonzero(
        (max_overlap > 0) & (max_overlap / bags.sizes >= threshold)
    )
    for i, bag in enumerate(candidates):
        others = candidates[i + 1 :]
        others = others[cluster_ids[others] != cluster_ids[bag]]
        others = others[
            meets_threshold(
                np.minimum(max_overlap[bag], max_overlap[others]), bag, others
            )
        ]
        if len(others):
            bag_slice = slice(*offsets[bag : bag + 2])
            other_entries = ranges(offsets[others], lengths[others])
            weight_lookup[codes[bag_slice]] = weights[bag_slice]
            min_weights = np.minimum(
                weight_lookup[codes[other_entries]], weights[other_entries]
            )
            weight_lookup[codes[bag_slice]] = 0
            overlap = np.add.reduceat(
                min_weights, lengths_to_offsets(lengths[others])[:-1]
            )
            ids_to_merge = cluster_ids[
                np.append(others[meets_threshold(overlap, bag, others)], bag)
            ]
            cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return cluster_ids
