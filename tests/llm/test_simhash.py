import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from jobsieve.llm import queries
from jobsieve.llm.simhash import (
    find_near_duplicate_edges,
    union_close_fingerprints,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    read_stored_rows,
)


def reference_simhash(text):
    words = ascii_lower(text).encode().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_simhash_clusters(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = partition(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints, 2)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        doc_fingerprints, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids[components[fingerprint]])
        for doc_id, fingerprint in doc_fingerprints
    ], len(min_doc_ids)


def generate_clustered_fingerprints(count, seed=0):
    """Generate signed 64-bit fingerprints in three clusters whose members share most bits."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = set()
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        fingerprints.add((rng.choice(centres) ^ flip_mask) - 2**63)
    return list(fingerprints)


def test_edge_cases_match_brute_force(spark, many_tasks):
    rows = make_edge_case_documents()
    expected, num_clusters = brute_force_simhash_clusters(rows)
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in actual) == Counter(
        expected
    )

    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert (len(deduplicated), {row.doc_id for row in deduplicated}) == (
        num_clusters,
        {row[2] for row in expected},
    )
    assert_columns_preserved(deduplicated)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
def test_bit_sliced_counters_match_brute_force_hamming_distance(radius):
    fingerprints = generate_clustered_fingerprints(400)
    bucket_starts = np.repeat([0, 1, 70, 128], [1, 69, 58, 272])
    roots = union_close_fingerprints(
        np.array(fingerprints).view(np.uint64), bucket_starts, radius
    )
    buckets = [
        fingerprints[start:end] for start, end in [(1, 70), (70, 128), (128, 400)]
    ]
    expected = partition(
        fingerprints,
        [
            pair
            for bucket in buckets
            for pair in find_pairs_within_radius(bucket, radius)
        ],
    )
    assert (
        partition(
            fingerprints,
            [
                (fingerprints[root], fingerprint)
                for root, fingerprint in zip(roots, fingerprints)
            ],
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(900)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, radius=2, bucket_size=16
    ).collect()
    assert partition(fingerprints, edges) == partition(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    expected, _ = brute_force_simhash_clusters(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert sorted(queries.cluster_by_simhash(spark, small_dir).collect()) == sorted(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in expected
    )
