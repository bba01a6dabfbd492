"""Cluster exact and near-duplicate documents.

Each text is represented as a multiset of word shingles. Two texts share an edge if their weighted Jaccard similarity
meets the threshold, and duplicate classes are the connected components. Signatures only generate candidate pairs;
every candidate is verified exactly.

No step enumerates all pairs within a group of duplicates:

1. Documents with identical words are collapsed into one node.
2. Signature bands assign each node to LSH buckets. Similar nodes share several buckets, so each node can skip its
   largest ones, where it would collide with every document that has the same boilerplate.
3. Bucket members are compared with the bucket's most central node, which connects a group of any size.
4. Nodes in buckets that still span multiple classes go through an exact prefix filter on their shingles, and only
   the cross-class pairs that pass it are compared.
"""

from functools import partial
from itertools import accumulate
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anteroom.llm.arrays import (
    INT64_LIST,
    expand_counts,
    hash_pairs,
    make_row_udf,
    reduce_windows,
)
from anteroom.llm.corpus import (
    KEY,
    document_key,
    stored_result,
    unpack_rows,
    join_document_results,
    word_hashes,
)
from anteroom.llm.darts import dart_signature
from anteroom.scale.graphs import connected_components
from anteroom.scale.lineage import materialize_to_disk, parked_and_counted
from anteroom.scale.ordered import top_n_per_group
from anteroom.scale.sieve import BloomFilter
from anteroom.scale.skew import HeavyKeys, lookup_join

MISS_CHANCE = 1e-5

_BLOCK_NODES = 256


@stored_result
def duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 40,
    band_size: int = 4,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``is_representative``.

    A class's representative is the document with the smallest id, which becomes the ``class_id``. Null ids sort last,
    and ties are broken by text hash. Words are lowercased before comparison. A text shorter than a shingle counts as
    one shingle, and all texts without words, including nulls, form one class. Duplicate rows get the same result,
    texts are not truncated, other columns are ignored, and empty input returns no rows.

    There are no false positive edges. A pair exactly at the threshold is missed with probability below
    ``MISS_CHANCE``, and more similar pairs far less often. Raises ``ValueError`` if ``bands`` is too low for this.
    """
    min_shared = _min_shared_bands(threshold, bands, band_size)
    buckets_udf = make_row_udf(
        partial(
            _lsh_buckets, shingle_words=shingle_words, bands=bands, band_size=band_size
        ),
        INT64_LIST,
    )
    signatures_df = materialize_to_disk(
        docs.select(*document_key(), "doc_id", _words().alias("words")).select(
            F.expr(
                "struct(doc_id IS NULL AS unnamed, doc_id, id_hash, text_hash) AS document"
            ),
            F.expr(
                "struct(xxhash64(words) AS first, xxhash64(0, words) AS second) AS wording"
            ),
            buckets_udf("words").alias("buckets"),
        )
    )
    nodes = materialize_to_disk(
        signatures_df.groupBy("wording")
        .agg(
            F.min("document").alias("first"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members_df = _bucket_members(nodes, min_shared)
    profiles = materialize_to_disk(
        _build_node_profiles(
            docs, nodes.join(members_df, "node", "left_semi"), shingle_words
        )
    )
    verify_pairs = partial(
        _verified, profiles=profiles, threshold=threshold, min_shared=min_shared
    )

    components = connected_components(verify_pairs(_pairs_with_centres(members_df)))
    extra_edges_df = materialize_to_disk(
        verify_pairs(
            _pairs_across_classes(
                _with_component(members_df, components), profiles, threshold
            )
        )
    )
    if not extra_edges_df.isEmpty():
        components = connected_components(
            extra_edges_df.unionByName(
                components.selectExpr("node AS a", "component AS b")
            )
        )
    return _assign_row_classes(
        signatures_df, _with_component(nodes.drop("buckets"), components)
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row per class from ``duplicate_classes``, even if the representative row is duplicated."""
    duplicates_df = materialize_to_disk(
        duplicate_classes(docs, **options)
        .filter("class_size > 1")
        .groupBy(*KEY, "is_representative")
        .count()
        .filter("NOT is_representative OR count > 1")
    )
    rows = join_document_results(docs, duplicates_df)
    deduped_df = rows.filter("is_representative IS NULL").select("row")
    if not duplicates_df.filter("is_representative").isEmpty():
        deduped_df = deduped_df.union(
            top_n_per_group(
                rows.filter("is_representative"), KEY, [F.to_json("row")]
            ).select("row")
        )
    return unpack_rows(deduped_df)


def _words() -> Column:
    return word_hashes(F.lower("text"))


def _min_shared_bands(threshold: float, bands: int, band_size: int) -> int:
    """Return the minimum number of bands two texts at the threshold share, with confidence ``1 - MISS_CHANCE``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    match_prob = threshold**band_size
    cdf = accumulate(
        comb(bands, k) * match_prob**k * (1 - match_prob) ** (bands - k)
        for k in range(bands)
    )
    if not (min_shared := sum(prob <= MISS_CHANCE for prob in cdf)):
        raise ValueError(
            "too many links would be missed: use more bands or smaller ones"
        )
    return min_shared


def _shingle_counts(
    words: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        reduce_windows(words, min(shingle_words, len(words))), return_counts=True
    )


def _lsh_buckets(
    words: np.ndarray, shingle_words: int, bands: int, band_size: int
) -> np.ndarray:
    """Hash each signature band. Each dart maps to a single coordinate, so different bands cannot collide."""
    if not len(words):
        return words
    return reduce_windows(
        dart_signature(*_shingle_counts(words, shingle_words), bands * band_size),
        band_size,
    )[::band_size]


def _numbered_shingles(words: np.ndarray, shingle_words: int) -> np.ndarray:
    """Give each shingle occurrence a distinct hash, so that set similarity equals multiset similarity."""
    shingles, counts = _shingle_counts(words, shingle_words)
    shingle_idx, occurrence = expand_counts(counts)
    return hash_pairs(shingles[shingle_idx], occurrence)


@stored_result
def _bucket_members(nodes: DataFrame, min_shared: int) -> DataFrame:
    """Return each ``node`` with its shared buckets and their ``size``, excluding its ``min_shared - 1`` largest.

    Nodes with ``min_shared`` buckets in common still collide in the smallest of them. A node's ``centrality`` is
    the total size of its buckets, which is highest for the original in a group of edited copies.
    """
    entries_df = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes_df = materialize_to_disk(
        entries_df.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_df = lookup_join(
        BloomFilter(sizes_df, ["bucket"]).filter(entries_df),
        sizes_df,
        ["bucket"],
        "inner",
        ["node"],
    )
    return (
        shared_df.groupBy("node")
        .agg(
            F.expr("sort_array(collect_list(struct(size, bucket))) AS buckets"),
            F.sum("size").alias("centrality"),
        )
        .filter(F.size("buckets") >= min_shared)
        .select(
            "node",
            "centrality",
            F.inline(F.slice("buckets", 1, F.size("buckets") - min_shared + 1)),
        )
    )


def _build_node_profiles(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``buckets`` and ``shingles`` needed to compare the given nodes."""
    node_keys_df = materialize_to_disk(
        nodes.select("first.id_hash", "first.text_hash", "node", "buckets")
    )
    texts_df = (
        BloomFilter(node_keys_df, KEY)
        .filter(docs.select(*document_key(), "text"))
        .dropDuplicates(KEY)
    )
    shingles_udf = make_row_udf(
        partial(_numbered_shingles, shingle_words=shingle_words), INT64_LIST
    )
    return texts_df.join(node_keys_df, KEY).select(
        "node", "buckets", shingles_udf(_words()).alias("shingles")
    )


def _pairs_with_centres(members_df: DataFrame) -> DataFrame:
    centres_df = materialize_to_disk(
        members_df.groupBy("bucket").agg(F.max_by("node", "centrality").alias("centre"))
    )
    pairs = lookup_join(members_df, centres_df, ["bucket"], "inner", ["node"])
    return pairs.filter("node <> centre").selectExpr("centre AS a", "node AS b")


def _pairs_across_classes(
    members_df: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Generate all cross-class candidate pairs among nodes that share a bucket with another class.

    Matching nodes overlap by at least ``threshold / (1 + threshold)`` of their combined size, so both must have that
    many shingles ``remaining`` at their rarest shared shingle. Large shingle groups (``circle``) are joined in blocks.
    """
    members_df = materialize_to_disk(members_df)
    unresolved_df = (
        _filter_multi_class_groups(members_df, "bucket")
        .select("node", "component")
        .distinct()
    )
    min_overlap = threshold / (1 + threshold) * (1 - 1e-9)
    candidates_df = _filter_multi_class_groups(
        _rarest_shingle_groups(
            profiles.join(unresolved_df, "node"), min_overlap * (1 + threshold)
        ),
        "circle",
        F.expr(
            f"min(n_shingles) FILTER (WHERE remaining >= {min_overlap}D * 2 * n_shingles) AS shortest_partner"
        ),
        F.ceil(F.count("*") / _BLOCK_NODES).alias("blocks"),
    )
    candidates_df = materialize_to_disk(
        candidates_df.filter(
            f"remaining >= {min_overlap}D * (n_shingles + shortest_partner)"
        )
    )
    node_struct = F.struct("node", "component", "n_shingles", "remaining")
    left_df = candidates_df.select(
        "circle",
        F.expr("pmod(xxhash64(node), blocks) AS block"),
        node_struct.alias("x"),
    )
    right_df = candidates_df.filter("component > first_component").select(
        "circle",
        F.expr("explode(sequence(0L, blocks - 1)) AS block"),
        node_struct.alias("y"),
    )
    return (
        left_df.join(right_df, ["circle", "block"])
        .filter("x.component < y.component")
        .filter(
            f"least(x.remaining, y.remaining) >= {min_overlap}D * (x.n_shingles + y.n_shingles)"
        )
        .selectExpr("x.node AS a", "y.node AS b")
    )


@stored_result
def _rarest_shingle_groups(profiles: DataFrame, min_share: float) -> DataFrame:
    """Return each node's prefix: its rarest cross-class shingles, while at least ``min_share`` of its shingles remain.

    Shingles that occur in exactly the same nodes, such as those of one passage, are grouped under one ``circle`` id.
    """
    shingles_df = materialize_to_disk(
        profiles.select(
            "node", "component", F.size("shingles").alias("n_shingles"), "shingles"
        )
    )
    shared_df = _filter_multi_class_groups(
        shingles_df.withColumn("shingle", F.explode("shingles")).drop("shingles"),
        "shingle",
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("node")).alias("circle"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "circle")
    return (
        shared_df.groupBy("node", "component", "n_shingles", "frequency", "circle")
        .count()
        .select(
            "node",
            "component",
            "n_shingles",
            "circle",
            F.sum("count").over(frequency_window).alias("remaining"),
        )
        .filter(F.col("remaining") >= min_share * F.col("n_shingles"))
    )


def _filter_multi_class_groups(
    rows: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Keep rows whose group spans multiple classes, adding the group's ``first_component`` and ``agg_exprs``."""
    component_bounds = F.min("component").alias("first_component"), F.max(
        "component"
    ).alias("last_component")
    multi_class_df = (
        rows.groupBy(key)
        .agg(*component_bounds, *agg_exprs)
        .filter("first_component < last_component")
    )
    return lookup_join(
        rows,
        materialize_to_disk(multi_class_df.drop("last_component")),
        [key],
        "inner",
        ["node"],
    )


def _verified(
    pairs: DataFrame, profiles: DataFrame, threshold: float, min_shared: int
) -> DataFrame:
    """Return the pairs that meet the threshold, prefiltering on the compact signatures before joining shingles."""
    pairs, (n_pairs,) = parked_and_counted(pairs.distinct(), "true")
    if not n_pairs:
        return pairs
    candidates_df = materialize_to_disk(
        _compute_overlaps(pairs, profiles, "buckets")
        .filter(F.col("common") >= min_shared)
        .select("a", "b")
    )
    return (
        _compute_overlaps(candidates_df, profiles, "shingles")
        .filter(F.expr("common / either") >= threshold)
        .select("a", "b")
    )


def _compute_overlaps(pairs: DataFrame, profiles: DataFrame, column: str) -> DataFrame:
    """Compute the intersection size (``common``) and union size (``either``) of ``column`` for each node pair."""
    side_profiles = {
        side: profiles.select(
            F.col("node").alias(side), F.col(column).alias(f"of_{side}")
        )
        for side in "ab"
    }
    with_a_df = HeavyKeys(pairs, ["a"]).join(pairs, side_profiles["a"], "inner", ["b"])
    joined_df = HeavyKeys(pairs, ["b"]).join(
        with_a_df, side_profiles["b"], "inner", ["a"]
    )
    # Use a generator (explode) so that pushdown of the callers' filters does not recompute the intersection.
    overlaps_df = joined_df.selectExpr(
        "*", "explode(array(size(array_intersect(of_a, of_b)))) AS common"
    )
    return overlaps_df.selectExpr(
        "a", "b", "common", "size(of_a) + size(of_b) - common AS either"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _assign_row_classes(signatures_df: DataFrame, nodes: DataFrame) -> DataFrame:
    nodes = materialize_to_disk(nodes)
    classes_df = materialize_to_disk(
        nodes.groupBy("component").agg(
            F.min("first").alias("head"), F.sum("n_rows").alias("class_size")
        )
    )
    class_lookup_df = lookup_join(
        nodes.select("wording", "component"),
        classes_df,
        ["component"],
        "inner",
        ["wording"],
    )
    return lookup_join(
        signatures_df.drop("buckets"),
        class_lookup_df,
        ["wording"],
        "inner",
        ["document"],
    ).selectExpr(
        "document.id_hash",
        "document.text_hash",
        "document.doc_id",
        "head.doc_id AS class_id",
        "class_size",
        "document = head AS is_representative",
    )
