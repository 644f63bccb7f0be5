"""Test SimHash clustering against pure-Python fingerprints and brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from nextbuy.llm.jobs import group_near_duplicates
from nextbuy.llm.near_duplicates.bit_sliced import link_within_cells
from nextbuy.llm.near_duplicates.components import connected_components
from nextbuy.llm.near_duplicates.groups import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from nextbuy.llm.near_duplicates.links import build_bucket_masks, find_spanning_edges
from nextbuy.sources.workspace import create_local_dataframe, materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.shops import read_rows, session_settings


def plain_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_reference_clusters(fingerprints: dict, radius: int = 4) -> dict:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(seed: int, n: int) -> list[int]:
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(fingerprints) ^ flip_mask
        )
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_clustering_matches_brute_force_per_cell(radius):
    values = generate_clustered_fingerprints(radius, 330) * 2
    ends = [1, 64, 130, 135, len(values)]
    roots = link_within_cells(
        np.array(values, np.uint64), np.repeat(ends, np.diff(ends, prepend=0)), radius
    )
    cells = [
        dict(enumerate(values[start:end], start))
        for start, end in zip([0, *ends], ends)
    ]
    assert roots.tolist() == [
        root
        for cell in cells
        for root in find_reference_clusters(cell, radius).values()
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**5, 5), (10**8, 15), (10**11, 35)]
)
def test_fingerprints_at_hamming_distance_four_share_a_bucket(n_fingerprints, n_masks):
    masks = np.array(build_bucket_masks(n_fingerprints, 4)).view(np.uint64)
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(40, 64), 4)],
        np.uint64,
    )
    assert (
        len(masks) == n_masks and (flip_masks[:, None] & masks == 0).any(axis=1).all()
    )


def test_tiling_skewed_buckets_preserves_connectivity(spark, as_if_large):
    values = (
        np.array(generate_clustered_fingerprints(1, 400), np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprints_df = materialize(
        create_local_dataframe(
            spark, [(value,) for value in values], "fingerprint bigint"
        ),
        "fingerprints",
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = find_spanning_edges(fingerprints_df, 4, tile_size=4).collect()
    assert find_connected_components(values, edges) == find_reference_clusters(
        {value: value for value in values}
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 500)],
        (7000, 7000),
        (-5, -6),
        (-6, -5),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "node bigint, neighbour bigint")
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_job_matches_brute_force(spark, medium_shop):
    fingerprints = {
        row["doc_id"]: plain_simhash(row["text"])
        for row in read_rows(medium_shop, "documents")
    }
    clusters = find_reference_clusters(fingerprints)
    sizes = Counter(clusters.values())
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id], sizes[clusters[doc_id]])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(group_near_duplicates(spark, medium_shop).collect()) == sorted(
        expected
    )


def test_fingerprints_match_reference_for_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2_000_000,
        generate_prose(random.Random(3), 20_000),
    ]
    actual = (
        near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_simhash, texts)
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 0, *range(4, len(texts))]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    first, second, third, fourth = (generate_prose(rng, 3000) for _ in range(4))
    rows = [
        (5, first),
        (3, f"{first} more"),
        (None, first),
        (7, second),
        (7, second),
        (7, third),
        (None, fourth),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (9, None, None, None), (8, "")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[4:], (8, "")]
    )
    assert_columns_preserved(deduplicated_df, docs_df)
