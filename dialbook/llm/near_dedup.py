"""Group near-duplicate documents by the weighted Jaccard similarity of their word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    row_number,
    struct,
    unhex,
    when,
)

from dialbook.llm.bagminhash import WeightedBags
from dialbook.llm.corpus import (
    left_join_as_struct,
    document_key,
    make_text_udf,
    prefilter_by_key,
    small_batches,
    unique_column_name,
)
from dialbook.llm.words import to_list_array
from dialbook.operators.graph import connected_components
from dialbook.operators.joins import lookup_join
from dialbook.sources.workspace import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two bags meet the Jaccard threshold, using integer arithmetic."""
        min_jaccard = Fraction(self.threshold).limit_denominator(10_000)
        overlap = overlap.cast("long")
        total = size.cast("long") + other_size
        return (
            overlap * min_jaccard.denominator
            >= (total - overlap) * min_jaccard.numerator
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(key, doc_id, group_id, group_size, kept, n_rows)`` for each document.

    Two documents share an edge if their bags of lowercased shingles are similar, and each group is
    a connected component. The document with the smallest ``doc_id`` is marked ``kept`` and
    provides the ``group_id``.

    Identical bags are deduplicated first. Bags in an LSH bucket are compared only with its leader
    (the most central bag), so the cost is linear in the bucket size. If a bucket's members end up
    in several groups, an exact search finds the edges between them. Every edge is verified against
    the full bags; nothing is capped.

    A text shorter than the shingle size is a single shingle. A null text or one without words
    forms its own group. Null ``doc_id`` values sort last. Rows with the same ``doc_id`` and
    ``text`` are treated as one document and counted in ``n_rows``. Other columns are ignored, and
    empty input returns no rows.
    """
    with small_batches(docs.sparkSession):
        signatures = stage(_compute_signatures(docs, similarity))
    first = F.min(struct("key", "buckets")).alias("first")
    bags = stage(signatures.groupBy("bag").agg(first).select("bag", "first.*"))
    members = _bucket_members(bags)
    units = stage(_units(docs, bags.join(members, "bag", "semi"), similarity))

    non_leaders = members.filter("bag != leader")
    leader_pairs = non_leaders.select(col("bag").alias("a"), col("leader").alias("b"))
    groups = _find_duplicate_components(_verified(leader_pairs, units, similarity))
    unresolved = _assign_groups(
        units.join(_find_unresolved_bags(non_leaders, groups), "bag", "semi"),
        groups,
        units,
    )
    missed_edges = _verified(
        _prefix_filter_candidates(stage(unresolved), similarity), units, similarity
    )

    documents = signatures.groupBy("key", "doc_id", "bag").agg(
        count("*").alias("n_rows")
    )
    documents = stage(_assign_groups(documents, groups, signatures))
    if not missed_edges.isEmpty():
        merged = _find_duplicate_components(missed_edges.select("groups.*")).toDF(
            "group", "merged"
        )
        regrouped = lookup_join(documents, merged, "group")
        documents = stage(regrouped.withColumn("group", coalesce("merged", "group")))
    return _mark_representatives(documents)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, similarity)
    affected = stage(groups.filter("NOT kept OR n_rows > 1").select("key", "kept"))
    temp_col = unique_column_name(docs, "_verdict")
    candidates, unaffected = prefilter_by_key(docs, affected)
    flagged = left_join_as_struct(candidates, document_key(), affected, temp_col)
    retained = flagged.filter(col(temp_col).isNull())
    if not affected.filter("kept").isEmpty():
        retained = retained.union(
            flagged.filter(col(temp_col)["kept"]).dropDuplicates(["doc_id", "text"])
        )
    return unaffected.union(retained.drop(temp_col))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's bag fingerprint and LSH band keys as ``(key, doc_id, bag, buckets)``."""

    def hash_texts(texts: pa.Array) -> tuple:
        bags = WeightedBags.of_shingles(texts, similarity.shingle_words)
        keys = bags.band_keys(similarity.bands, similarity.band_rows)
        fingerprints = [fingerprint.tobytes() for fingerprint in bags.fingerprints()]
        buckets = to_list_array(
            keys.ravel(), np.arange(len(texts) + 1) * similarity.bands
        )
        return fingerprints, buckets, np.diff(bags.bounds) > 0

    signature = make_text_udf(
        hash_texts, "bag binary, buckets array<long>, has_words boolean"
    )("text")
    has_words = col("signature.has_words")
    return docs.select(
        document_key().alias("key"), "doc_id", signature.alias("signature")
    ).select(
        "key",
        "doc_id",
        when(has_words, col("signature.bag")).otherwise(col("key")).alias("bag"),
        when(has_words, col("signature.buckets")).alias("buckets"),
    )


def _bucket_members(bags: DataFrame) -> DataFrame:
    """Return ``(bag, bucket, leader)`` for buckets with more than one bag.

    A bucket's leader is the member with the most collisions across all bands.
    """
    entries = bags.select("bag", explode("buckets").alias("bucket"))
    shared_buckets = stage(entries.groupBy("bucket").count().filter("count > 1"))
    collisions = F.sum("count").over(Window.partitionBy("bag")).alias("met")
    members = stage(
        lookup_join(entries, shared_buckets, "bucket", "inner").select(
            "bag", "bucket", collisions
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("met", "bag"))["bag"].alias("leader")
    )
    return stage(lookup_join(members, leaders, "bucket").drop("met"))


def _units(
    docs: DataFrame, target_bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read the texts of ``target_bags`` and expand each bag into ``(bag, units)``."""

    def extract_units(texts: pa.Array) -> tuple:
        return (
            to_list_array(
                *WeightedBags.of_shingles(texts, similarity.shingle_words).units()
            ),
        )

    target_bags = stage(target_bags.select("key", "bag"))
    candidates, _ = prefilter_by_key(docs.select("doc_id", "text"), target_bags)
    texts = candidates.select(document_key().alias("key"), "text")
    units = make_text_udf(extract_units, "units array<long>")("text")["units"]
    return (
        texts.dropDuplicates(["key"])
        .join(target_bags, "key")
        .select("bag", units.alias("units"))
    )


def _verified(
    pairs: DataFrame, units: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the bag pairs ``(a, b, ...)`` whose exact similarity meets the threshold."""
    joined = pairs = stage(pairs.distinct())
    for side in "ab":
        joined = lookup_join(
            joined, units.toDF(side, f"{side}_units"), side, "inner", like=pairs
        )
    overlap = F.size(array_intersect("a_units", "b_units"))
    is_similar = similarity.reached(overlap, F.size("a_units"), F.size("b_units"))
    return stage(joined.filter(is_similar).select(pairs.columns))


def _find_duplicate_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select(F.hex("a").alias("a"), F.hex("b").alias("b"))
    )
    return stage(
        components.select(unhex("node"), unhex("component")).toDF("bag", "group")
    )


def _assign_groups(rows: DataFrame, groups: DataFrame, like: DataFrame) -> DataFrame:
    return lookup_join(rows, groups, "bag", like=like).withColumn(
        "group", coalesce("group", "bag")
    )


def _find_unresolved_bags(non_leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Return non-leader bags that share a bucket with a non-leader from another group."""
    mixed_buckets = (
        _assign_groups(non_leaders, groups, non_leaders)
        .groupBy("bucket")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return lookup_join(non_leaders, mixed_buckets, "bucket", "semi").select("bag")


def _prefix_filter_candidates(
    bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate bag pairs ``(a, b, groups)``, including every similar cross-group pair.

    With units sorted rarest first, the overlap of two bags is bounded by the number of units each
    has remaining (``left``) from their first common unit onward. A passage shared by many documents
    sorts last, so it generates no pairs unless it makes up nearly all of their content. A unit's
    largest group is never self-joined.
    """
    entries = bags.select("bag", explode("units").alias("unit"))
    shared_units = entries.groupBy("unit").count().filter("count > 1")
    frequency_window = Window.partitionBy("bag").orderBy(desc("count"), "unit")
    remaining, size = col("left"), col("size")
    prefixes = stage(
        lookup_join(entries, shared_units, "unit", "inner")
        .select("bag", "unit", row_number().over(frequency_window).alias("left"))
        .join(bags.select("bag", "group", F.size("units").alias("size")), "bag")
        .filter(similarity.reached(remaining, size, remaining))
    )
    cross_group_units = (
        prefixes.groupBy("unit", "group")
        .agg(count("*").alias("bags"), F.min("size").alias("size"))
        .groupBy("unit")
        .agg(
            F.max(struct("bags", "group"))["group"].alias("largest"),
            F.min("size").alias("least_size"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    is_candidate = similarity.reached(remaining, size, col("least_size"))
    candidates = stage(
        lookup_join(prefixes, stage(cross_group_units), "unit", "inner").filter(
            is_candidate
        )
    )
    outside_largest = candidates.filter(col("group") != col("largest"))
    pairs = lookup_join(
        candidates,
        outside_largest.select("unit", struct("*").alias("other")),
        "unit",
        "inner",
    )
    group, other = col("group"), col("other")
    can_meet_threshold = similarity.reached(
        least(remaining, other["left"]), size, other["size"]
    )
    # Pairs with both bags outside the largest group appear in both orders, so keep only one.
    is_canonical_order = (group == col("largest")) | (group < other["group"])
    return pairs.filter(is_canonical_order & can_meet_threshold).select(
        col("bag").alias("a"),
        other["bag"].alias("b"),
        struct(group.alias("a"), other["group"].alias("b")).alias("groups"),
    )


def _mark_representatives(documents: DataFrame) -> DataFrame:
    first = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
    representatives = documents.groupBy("group").agg(
        first, count("*").alias("group_size")
    )
    return lookup_join(documents, stage(representatives), "group").select(
        "key",
        "doc_id",
        col("first.doc_id").alias("group_id"),
        "group_size",
        (col("key") == col("first.key")).alias("kept"),
        "n_rows",
    )
