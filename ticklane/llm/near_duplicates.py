"""Find groups of near-duplicate documents with a multi-index Hamming join of MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Cluster very similar signatures around a centre with a smaller id, and treat each cluster as one
   member from then on. Otherwise a large set of near-identical documents would skew many buckets.
3. Bucket signatures by multi-index key, so that every pair within the Hamming radius shares a
   bucket (see ``minhash``). These pairs connect documents into candidate components.
4. Only then shuffle the texts, each to its one component, and verify links on full shingle sets.

No step materializes all pairs in a group or loads a large group into one task (see ``linking``).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklane.llm import linking, minhash
from ticklane.llm.batches import lengths_to_offsets, to_list_array, map_text_slices
from ticklane.llm.joins import broadcast_if_small, lookup_join, get_shuffle_partitions
from ticklane.operators.components import find_connected_components
from ticklane.sources import scratch

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A task compares at most two blocks, each of about this many documents or shingles.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2**19

_CLUSTERING_CHUNKS = 8


def find_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    ``threshold``. ``component_id`` is the smallest ``doc_id`` in the connected component, and only
    that document is ``kept``. There are no false positives; a pair exactly at the threshold is
    missed with a probability of one in a million.

    Rows with a null ``doc_id`` or no shingles (null text or no words) are never linked and are
    always kept. Rows with the same ``doc_id`` are treated as one document. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    scheme = minhash.Scheme.for_threshold(threshold)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")

    with scratch.workspace(documents.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(texts, shingle_words, scheme))
        distinct_sketches = materialize(
            sketches.dropna(subset="digest")
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("n_copies"),
                F.first("n_shingles").alias("n_shingles"),
                F.first("signature").alias("signature"),
            )
        )
        hamming_links = materialize(
            _find_hamming_links(
                distinct_sketches.select("id", "signature"),
                scheme,
                block_rows,
                materialize,
            )
        )
        members = materialize(
            _build_candidate_components(
                hamming_links, distinct_sketches, block_rows, materialize
            )
        )
        member_texts = texts.join(
            broadcast_if_small(members.select("id")), "id", "semi"
        )
        verified_links = linking.find_spanning_links(
            members,
            materialize(member_texts.toDF("id", "payload")),
            _make_jaccard_matcher(shingle_words, threshold),
            materialize,
        )
        digest_components = materialize(
            distinct_sketches.join(
                find_connected_components(verified_links, materialize).toDF(
                    "id", "least"
                ),
                "id",
                "left",
            )
            .filter("n_copies > 1 OR least IS NOT NULL")
            .select("digest", F.coalesce("least", "id").alias("least"))
        )
        return scratch.pin(
            lookup_join(
                sketches.drop("signature"), digest_components, "digest"
            ).selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(least, id) AS component_id",
                "coalesce(least = id, true) AS kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the full rows kept by ``find_duplicate_components``, deduplicating repeated rows."""
    doc_status = find_duplicate_components(documents, shingle_words, threshold).groupBy(
        "doc_id"
    )
    doc_status = doc_status.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = scratch.pin(doc_status.filter("NOT kept OR n_rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)

    deduplicated = filter_by_ids(duplicate_ids.filter("kept"), "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_ids(duplicate_ids, "anti").union(deduplicated)


def _compute_sketches(
    texts: DataFrame, shingle_words: int, scheme: minhash.Scheme
) -> DataFrame:
    """Compute each text's shingle count, signature and set digest (null if it cannot be linked)."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = minhash.compute_shingle_sets(batch, shingle_words)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": to_list_array(list(scheme.signatures(shingle_sets)), np.int64),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "struct<n_shingles: long, digest: binary, signature: array<long>>"
    return texts.select(
        "id", map_text_slices(sketch_batch, result_type, "text").alias("sketch")
    ).selectExpr(
        "id",
        "sketch.n_shingles",
        "if(id IS NULL OR sketch.n_shingles = 0, NULL, sketch.digest) AS digest",
        "sketch.signature",
    )


def _find_hamming_links(
    signatures: DataFrame,
    scheme: minhash.Scheme,
    block_rows: int,
    materialize: scratch.MaterializeFn,
) -> DataFrame:
    """Return links that connect any two ids whose signatures are within the Hamming radius."""
    assignments = materialize(_cluster_signatures(signatures, scheme, materialize))
    centres = assignments.groupBy(F.col("centre").alias("id")).agg(
        F.max("distance").alias("spread")
    )
    cluster_members = assignments.select("id", "centre").union(
        centres.select("id", "id")
    )
    unclustered = signatures.join(cluster_members, "id", "anti")
    clustered = signatures.join(cluster_members, "id").selectExpr(
        "centre AS id", "signature"
    )
    bucket_keys = _explode_bucket_keys(unclustered, scheme).union(
        materialize(_explode_bucket_keys(clustered, scheme).distinct())
    )

    payloads = signatures.join(centres, "id", "left").selectExpr(
        "id", "struct(signature, coalesce(spread, 0) AS spread) AS payload"
    )
    bucket_members = materialize(
        _build_candidate_buckets(bucket_keys, block_rows, materialize)
    )
    links = linking.find_spanning_links(
        bucket_members, payloads, _make_hamming_matcher(scheme), materialize
    )
    return links.union(assignments.select("id", "centre")).distinct()


def _cluster_signatures(
    signatures: DataFrame, scheme: minhash.Scheme, materialize: scratch.MaterializeFn
) -> DataFrame:
    """Assign ids to a cluster ``centre`` within half the Hamming radius, where one exists.

    The candidate centre for each of a signature's first few chunks is the smallest id sharing it.
    """
    chunks = F.posexplode(F.slice("signature", 1, _CLUSTERING_CHUNKS))
    keyed = signatures.select("*", chunks).withColumn("key", F.xxhash64("pos", "col"))
    key_stats = keyed.groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    centres = key_stats.filter("size > 1").join(signatures, "id")
    centres = materialize(
        centres.selectExpr("key", "id AS centre", "signature AS central")
    )
    return (
        keyed.join(broadcast_if_small(centres), "key")
        .withColumn("distance", scheme.distance("signature", "central"))
        .filter(f"id != centre AND distance <= {scheme.radius // 2}")
        .groupBy("id")
        .agg(
            F.min("centre").alias("centre"),
            F.min_by("distance", "centre").alias("distance"),
        )
    )


def _explode_bucket_keys(signatures: DataFrame, scheme: minhash.Scheme) -> DataFrame:
    """Return one row per id and multi-index bucket key, with the key in ``group``."""
    masks = F.array(*(F.lit(mask).cast("long") for mask in scheme.masks()))
    return (
        signatures.repartition(get_shuffle_partitions(signatures))
        .select("id", F.posexplode("signature").alias("chunk_no", "chunk"))
        .withColumn("mask", F.explode(masks))
        .selectExpr("id", "xxhash64(chunk_no, mask, chunk & mask) AS group")
    )


def _build_candidate_buckets(
    bucket_keys: DataFrame, block_rows: int, materialize: scratch.MaterializeFn
) -> DataFrame:
    """Return the members of buckets with multiple ids, deduplicating buckets by membership."""
    buckets = (
        bucket_keys.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .filter("size > 1")
        .groupBy("size", "who")
        .agg(F.min("group").alias("group"))
        .select("group", F.ceil(F.col("size") / block_rows).alias("n_blocks"))
    )
    members = bucket_keys.join(broadcast_if_small(materialize(buckets)), "group")
    return members.withColumn("share", F.lit(1 / block_rows))


def _build_candidate_components(
    hamming_links: DataFrame,
    distinct_sketches: DataFrame,
    block_rows: int,
    materialize: scratch.MaterializeFn,
) -> DataFrame:
    """Return the members of each connected component formed by the Hamming links."""
    components = find_connected_components(hamming_links, materialize).toDF(
        "id", "group"
    )
    member_ids = components.union(components.select("group", "group").distinct())
    block_share = F.expr(
        f"least(1, greatest(1 / {block_rows}, n_shingles / {BLOCK_SHINGLES}))"
    )
    members = materialize(
        member_ids.join(distinct_sketches, "id").select(
            "group", "id", block_share.alias("share")
        )
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("share")).alias("n_blocks")
    )
    return lookup_join(members, materialize(block_counts), "group", "inner")


def _make_hamming_matcher(scheme: minhash.Scheme) -> linking.MatcherFactory:
    """Return a matcher factory that compares signatures by Hamming distance.

    By the triangle inequality, adding a centre's spread to the radius covers its whole cluster.
    """

    def build_matcher(payloads: pa.Array) -> linking.MatchFn:
        symbols = scheme.symbols(payloads.field("signature").flatten().to_numpy())
        spreads = payloads.field("spread").to_numpy()

        def matches(index: int, candidates: np.ndarray) -> np.ndarray:
            distances = (symbols[candidates] != symbols[index]).sum(axis=1)
            return distances <= scheme.radius + spreads[index] + spreads[candidates]

        return matches

    return build_matcher


def _make_jaccard_matcher(
    shingle_words: int, threshold: float
) -> linking.MatcherFactory:
    p, q = Fraction(threshold).limit_denominator(10_000).as_integer_ratio()

    def build_matcher(texts: pa.Array) -> linking.MatchFn:
        shingle_sets = minhash.compute_shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])

        def matches(index: int, candidates: np.ndarray) -> np.ndarray:
            shingle_mask = np.zeros(len(vocabulary), bool)
            shingle_mask[encoded_sets[index]] = True
            cumulative_hits = lengths_to_offsets(
                shingle_mask[np.concatenate([encoded_sets[i] for i in candidates])]
            )
            n_shared = np.diff(cumulative_hits[lengths_to_offsets(sizes[candidates])])
            return (n_shared > 0) & (
                n_shared * (p + q) >= (sizes[index] + sizes[candidates]) * p
            )

        return matches

    return build_matcher
