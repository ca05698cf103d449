"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from sensorframe.llm import simhash
from sensorframe.llm.simhash import (
    block_masks,
    document_near_duplicates,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from sensorframe.llm.tables import read_documents
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tests.tables import create_dataframe


def fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(
    fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    """Label each unsigned fingerprint with the lowest index in its connected component, linking by Hamming distance."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def flip_random_bits(
    rng: random.Random, value: int, n_bits: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_brute_force(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "One Two",
        "a b c d e",
        "a b a b a b a b c",
        generate_text(0, 70_000),
    ]
    hashed_df = documents(spark, texts).withColumn(
        "hash", simhash.simhash("text", size)
    )
    assert column(hashed_df, "hash") == [
        signed(fingerprint(text, size)) for text in texts
    ]


def test_corpus_groups_match_all_pairs_comparison(spark, corpus, corpus_rows):
    hashes = [fingerprint(row["text"]) for row in corpus_rows]
    root_indices = find_connected_components(hashes)
    assert len(set(root_indices)) < len(set(hashes)) < len(hashes)
    assert collect_sorted_rows(document_near_duplicates(spark, corpus)) == [
        (row["doc_id"], f"{value:016x}", corpus_rows[root_index]["doc_id"])
        for row, value, root_index in zip(corpus_rows, hashes, root_indices)
    ]


@pytest.mark.parametrize(
    ("bucket_size", "tile_size"),
    [(128, 16), (0.01, 1024)],
    ids=["tiled", "more blocks"],
)
def test_clustering_handles_transitive_matches_and_skewed_buckets(
    spark, monkeypatch, many_tasks, bucket_size, tile_size
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    rng = random.Random(0)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 20 == 0 else 4))
    skewed_fingerprints = [
        flip_random_bits(rng, 2**64 - 1, rng.randint(1, 7), among=24)
        for _ in range(400)
    ]
    fingerprints = sorted(
        {*chain, *skewed_fingerprints, *(rng.getrandbits(64) for _ in range(200))},
        key=signed,
    )
    clusters_df = cluster_fingerprints(
        create_dataframe(spark, "fingerprint long", zip(map(signed, fingerprints)))
    )
    assert column(clusters_df, "group", "fingerprint") == [
        signed(fingerprints[root_index])
        for root_index in find_connected_components(fingerprints)
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_selective_blocking_key(n_fingerprints):
    rng = random.Random(0)
    masks = block_masks(n_fingerprints, 4)
    for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert (
        n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks)
        < 2 * simhash.BUCKET_SIZE
    )


def test_exact_duplicates_do_not_cause_partition_skew(spark, many_tasks):
    groups_df = near_duplicate_groups(
        documents(spark, ["the same made-up text"] * 3000)
    )
    assert collect_sorted_rows(groups_df.select("component_id").distinct()) == [(0,)]
    assert max(
        collect_sorted_rows(
            groups_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    ) < (750,)


def test_deduplication_shuffles_texts_once(spark, corpus, many_tasks):
    plan = get_physical_plan(drop_near_duplicates(read_documents(spark, corpus)))
    assert plan.partition("FileScan")[0].count("Exchange") == 1


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000) for seed in range(3))
    near_duplicates = [
        (9, text_a),
        (4, text_a + " more"),
        (4, text_a + " more"),
        (None, text_a.upper()),
    ]
    ids, texts = zip(*near_duplicates, (None, text_b), (9, text_c), (8, None), (7, ""))
    deduplicated_df = drop_near_duplicates(documents(spark, texts, ids=ids))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_b),
        (4, text_a + " more"),
        (7, ""),
        (9, text_c),
    ]
    component_rows = collect_sorted_rows(
        near_duplicate_groups(documents(spark, texts, ids=ids)),
        "doc_id",
        "component_id",
    )
    assert component_rows == [
        (None, None),
        (None, 4),
        (4, 4),
        (4, 4),
        (7, 7),
        (8, 7),
        (9, 4),
        (9, 9),
    ]
