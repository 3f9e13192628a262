"""Near-duplicate grouping with MinHash LSH, without enumerating all pairs within a group.

1. Documents with identical shingle sets are deduplicated.
2. Documents that share a band are joined into candidate *clusters*, using one star graph per band.
3. Each cluster is partitioned into *tiles* of bounded size, and each tile is compared within one task: by bands, then
   signatures, then exact sets. Nearly all clusters fit in one tile. In larger clusters, the most central document is
   replicated to every tile, so that a very large group of duplicates is connected in linear time.
4. Documents still outside their cluster's largest component are compared with the other tiles, unless too many of
   their shingles occur in no other component. Only this step can take quadratic time, and it is distributed over
   tasks of bounded size; no candidate is dropped.

Clusters and the final groups are connected components, found by alternating large-star and small-star steps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.llm.frames import (
    columns_except,
    select_texts_with_id,
    checkpoint_and_clean_shuffles,
    text_or_empty,
    with_arrow_columns,
)
from linegauge.llm.minhash import MinHash
from linegauge.operators.components import connected_components
from linegauge.operators.lookup import lookup
from linegauge.sources.scratch import materialize, temporary_steps, generate_unique_name

# Approximate number of shingles per tile, including a fixed overhead per document.
TILE_SHINGLES = 200_000
_SHINGLES_PER_DOCUMENT = 200
_COMPARISON_COLUMNS = ("cluster", "doc_id", "component", "text", "signature", "bands")


def _tile_count(tile_shingles: int, condition: Column | None = None) -> Column:
    weight = F.col("n_shingles") + _SHINGLES_PER_DOCUMENT
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight).otherwise(0))
        / tile_shingles
    )


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(tile_count_col))


def _find_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).toDF("doc_id", "component"))


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents that share a band, with their ``cluster`` and the sum of their bucket sizes (``company``)."""
    doc_bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared_bands = (
        doc_bands.groupBy("band")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    star_edges = checkpoint_and_clean_shuffles(
        lookup(doc_bands, materialize(shared_bands), "band", "inner").drop("band")
    )
    clusters = connected_components(star_edges.select("doc_id", "first")).toDF(
        "doc_id", "cluster"
    )
    return (
        star_edges.groupBy("doc_id")
        .agg(F.sum("size").alias("company"))
        .join(clusters, "doc_id")
    )


def _compare_tiles(df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return near-duplicate edges between the ``probing`` and ``probed`` tiles within each ``cluster``."""

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        group = (
            table.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        n_probes = pc.equal(group["tile"], group["probing"]).true_count
        candidate_start = 0 if group["probing"][0] == group["probed"][0] else n_probes
        pairs = np.array(
            list(minhash.links(group, n_probes, candidate_start)), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "doc_id": group["doc_id"].take(pairs[:, 0]),
                "other": group["doc_id"].take(pairs[:, 1]),
            }
        )

    tile_pairs = df.select(*_COMPARISON_COLUMNS, "tile", "probing", "probed").groupBy(
        "cluster", "probing", "probed"
    )
    return checkpoint_and_clean_shuffles(
        tile_pairs.applyInArrow(compare_tile_pair, "doc_id long, other long")
    )


def _links_within_tiles(
    members: DataFrame, large_clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    all_tiles = F.sequence(F.lit(0), F.col("tiles") - 1)
    assigned_tile = F.array(F.coalesce(_assign_tile("tiles"), F.lit(0)))
    tiled_df = lookup(members, large_clusters, "cluster").withColumn(
        "tile",
        F.explode(
            F.when(F.col("doc_id") == F.col("centre"), all_tiles).otherwise(
                assigned_tile
            )
        ),
    )
    return _compare_tiles(
        tiled_df.withColumns({"probing": tiled_df.tile, "probed": tiled_df.tile}),
        minhash,
    )


def _filter_linkable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep members that share enough shingles with other components for their best-case similarity to be a match."""
    is_split = (F.min("component") < F.max("component")).alias("is_split")
    split_clusters = (
        members.groupBy("cluster")
        .agg(is_split, F.min("n_shingles").alias("smallest"))
        .filter("is_split")
    )
    members = lookup(members, materialize(split_clusters), "cluster", "inner")
    shingle_sets = with_arrow_columns(
        members.select("doc_id", "component", "text"),
        minhash.shingle_hashes,
        "shingles array<long>",
    )
    doc_shingles = materialize(shingle_sets.select("doc_id", "component", "shingles"))
    doc_shingles = doc_shingles.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    overlap_counts = (
        lookup(
            doc_shingles,
            materialize(shingle_flags.filter("is_common")),
            "shingle",
            "left_semi",
        )
        .groupBy("doc_id")
        .count()
    )
    (numerator, denominator), overlap, size = (
        minhash.ratio.as_integer_ratio(),
        F.col("count"),
        F.col("n_shingles"),
    )
    min_union = size + F.greatest("smallest", overlap) - overlap
    return (
        members.join(overlap_counts, "doc_id")
        .filter(denominator * overlap >= numerator * min_union)
        .drop("count")
    )


def _links_across_tiles(
    members: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Compare documents outside their cluster's largest component with each other and with that component."""
    members = materialize(_filter_linkable_members(members, minhash))
    component_sizes = members.groupBy("cluster", "component").count()
    largest_components = component_sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    members = lookup(members, materialize(largest_components), "cluster")
    is_outside_largest = F.col("component") != F.col("largest")
    tile_counts = members.groupBy("cluster").agg(
        _tile_count(tile_shingles, is_outside_largest).alias("stray_tiles"),
        _tile_count(tile_shingles, ~is_outside_largest).alias("other_tiles"),
    )
    members = lookup(
        members, materialize(tile_counts.filter("stray_tiles > 0")), "cluster", "inner"
    )
    tile = F.when(is_outside_largest, _assign_tile("stray_tiles")).otherwise(
        F.col("stray_tiles") + _assign_tile("other_tiles")
    )
    last_paired_tile = (
        F.col("stray_tiles")
        - 1
        + F.when(is_outside_largest, F.col("other_tiles")).otherwise(0)
    )
    paired_df = members.select(
        "*",
        tile.alias("tile"),
        F.explode(F.sequence(F.lit(0), last_paired_tile)).alias("partner"),
    )
    pair_columns = {
        "probing": F.least("tile", "partner"),
        "probed": F.greatest("tile", "partner"),
    }
    return _compare_tiles(paired_df.withColumns(pair_columns), minhash)


def _find_duplicate_groups(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return the ``doc_id`` and ``component`` of each sketched document that has a near-duplicate."""
    key_columns = ["doc_id", "text_hash"]
    candidates = materialize(
        sketches.join(_find_candidates(sketches), "doc_id").dropDuplicates(key_columns)
    )
    members = materialize(
        texts.join(candidates, key_columns).dropDuplicates(key_columns)
    )
    centre = F.max_by("doc_id", F.struct("company", "doc_id")).alias("centre")
    large_clusters = (
        members.groupBy("cluster")
        .agg(_tile_count(tile_shingles).alias("tiles"), centre)
        .filter("tiles > 1")
    )
    large_clusters = materialize(large_clusters)
    groups = _find_components(
        _links_within_tiles(
            members.withColumn("component", members.doc_id), large_clusters, minhash
        )
    )
    if large_clusters.isEmpty():
        return groups
    large_cluster_docs = lookup(
        members, large_clusters.select("cluster"), "cluster", "left_semi"
    ).join(groups, "doc_id", "left")
    large_cluster_docs = materialize(
        large_cluster_docs.withColumn("component", F.coalesce("component", "doc_id"))
    )
    cross_tile_edges = _links_across_tiles(large_cluster_docs, minhash, tile_shingles)
    return (
        groups
        if cross_tile_edges.isEmpty()
        else _find_components(groups.union(cross_tile_edges))
    )


def _text_hash() -> Column:
    """Hash the text to distinguish different texts that share a ``doc_id``."""
    return F.xxhash64(text_or_empty())


def _compute_dedup_results(
    docs: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    """Return ``n_shingles`` and ``component`` (null if unmatched) for each ``doc_id`` and ``text_hash``."""
    hashed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", _text_hash().alias("text_hash")
    )
    schema = "n_shingles long, digest binary, signature binary, bands array<long>"
    sketches = materialize(
        with_arrow_columns(hashed_docs, minhash.sketch, schema).drop("text")
    )

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    ids_by_digest = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = materialize(ids_by_digest.filter("first < last").drop("last"))
    annotated_df = materialize(
        lookup(valid_sketches, duplicate_digests, "digest").drop("digest")
    )
    is_duplicate = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    texts = select_texts_with_id(docs).withColumn("text_hash", _text_hash())
    groups = _find_duplicate_groups(
        texts, annotated_df.filter(~is_duplicate).drop("first"), minhash, tile_shingles
    )
    groups = _find_components(
        groups.union(annotated_df.filter(is_duplicate).select("doc_id", "first"))
    )
    return (
        sketches.select("doc_id", "text_hash", "n_shingles")
        .distinct()
        .join(groups, "doc_id", "left")
    )


def _join_dedup_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    hash_col = generate_unique_name("text_hash")
    result_col = generate_unique_name("verdict")
    result = F.col(result_col)
    doc_id = F.col("doc_id")
    join_condition = doc_id.eqNullSafe(result["doc_id"]) & (
        F.col(hash_col) == result["text_hash"]
    )
    joined_df = docs.withColumn(hash_col, _text_hash()).join(
        results.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    component = F.coalesce(result["component"], doc_id)
    output_columns = {
        "n_shingles": result["n_shingles"],
        "component_id": component,
        "kept": component.eqNullSafe(doc_id),
    }
    return joined_df.select(
        *columns_except(docs, output_columns),
        *[column.alias(name) for name, column in output_columns.items()],
    )


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Group documents whose Jaccard similarity meets the ``minhash`` threshold, and flag one per group to keep.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the document's connected component) and ``kept``
    (whether ``doc_id`` equals ``component_id``). Every match is verified on the exact shingle sets. The false negative
    rate is about 1 in 100,000 for pairs at the threshold, and much lower for more similar pairs.

    Texts without words are never matched. Neither are rows with a null ``doc_id``, which get a null ``component_id``
    and are kept. Rows that share a ``doc_id`` are treated as one document and get the same decision.
    ``tile_shingles`` bounds memory per task and does not affect the results.
    """
    with temporary_steps(docs.sparkSession):
        results = checkpoint_and_clean_shuffles(
            _compute_dedup_results(docs, minhash, tile_shingles)
        )
    return _join_dedup_results(docs, results)
