"""Test SimHash fingerprints, BK-trees and near-duplicate groups against all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from foldwise.llm import components, drop_near_duplicates, near_duplicate_groups
from foldwise.llm.components import LINK_SCHEMA, connected_components
from foldwise.llm.kernels.hamming import Forest, build_trees
from foldwise.llm.simhash import hamming_links
from foldwise.sources.workspace import materialize
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
    count_shuffled_documents,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def group_by_distance(values, radius):
    groups = []
    for value in set(values):
        adjacent = [
            group
            for group in groups
            if any(hamming_distance(value, member) <= radius for member in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


@pytest.fixture(scope="module")
def corpus():
    words = generate_text("original", 900).split()
    near_duplicates = [(100 - i, " ".join(words[i:]), "a") for i in range(40)]
    duplicates = [(i, "Same  TEXT in\nall copies", "b") for i in range(200, 230)]
    return (
        near_duplicates
        + duplicates
        + [(199, "same text in all copies", None)]
        + make_edge_case_rows()
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus, either_path):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, _ in corpus]
    groups = group_by_distance([value for _, value in fingerprints], 2)
    expected = []
    for group in groups:
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    assert max(map(len, groups)) > 3
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(make_corpus_df(spark, corpus))),
        expected,
    )


def test_keeps_exactly_one_row_per_group(spark, corpus, either_path):
    deduplicated_df = drop_near_duplicates(make_corpus_df(spark, corpus))
    rows = deduplicated_df.collect()
    fingerprints = [fingerprint(row.text) for row in rows]
    for group in group_by_distance([fingerprint(text) for _, text, _ in corpus], 2):
        assert sum(value in group for value in fingerprints) == 1
    assert {199, 9000} <= {row.doc_id for row in rows}
    assert_extra_columns_intact(deduplicated_df)


def test_shuffles_text_only_for_duplicate_rows(spark):
    docs = [(i, generate_text(i, 30), "a") for i in [0, *range(100)]]
    assert (
        0
        < sum(
            count_shuffled_documents(drop_near_duplicates(make_corpus_df(spark, docs)))
        )
        <= 2
    )


@pytest.mark.parametrize(("radius", "max_tree_nodes"), [(1, 16), (2, 64)])
def test_splitting_skewed_shards_preserves_components(spark, radius, max_tree_nodes):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    bit_flips = (rng.sample(range(34, 64), rng.randint(2, 5)) for _ in range(600))
    values = {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    components_df = connected_components(
        hamming_links(fingerprints_df, radius, max_tree_nodes)
    )
    groups = group_by_distance(values, radius)
    expected = [
        (value, min(group)) for group in groups for value in group - {min(group)}
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)


def test_tree_search_finds_all_neighbours_and_prunes_most_nodes():
    rng = random.Random(0)
    nodes = [to_signed_int64(rng.getrandbits(64)) for _ in range(1000)]
    trees = build_trees(pa.array([nodes[:3], nodes]))
    for node in trees[1].as_py()[1:]:
        assert node["edge"] == hamming_distance(
            node["fingerprint"], nodes[node["parent"]]
        )

    forest = Forest(trees)
    probes = np.array(nodes[:50]) ^ 0b101
    visits = list(forest.visits(probes, np.full(50, forest.roots[1]), 2))
    neighbours = np.hstack([pairs[1, distances <= 2] for pairs, distances in visits])
    assert sorted(neighbours) == sorted(nodes[:50])
    assert sum(len(distances) for _, distances in visits) < 50 * 1000 / 5


def test_merges_chain_and_star_components_across_partitions(spark):
    chain = random.Random(0).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, LINK_SCHEMA), links_per_task=20
    )
    expected = [(node, min(chain)) for node in chain if node > min(chain)]
    assert_same_rows(
        collect_sorted_rows(components_df),
        expected + [(node, 100) for node in (*range(101, 130), 999)],
    )


def test_small_graph_is_partitioned_across_all_cores(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(components, "materialize", materialize_spy)
    edges_df = spark.createDataFrame(
        [(node, node + 1) for node in range(16)], LINK_SCHEMA
    )
    components_df = connected_components(edges_df.coalesce(1))
    assert_same_rows(
        collect_sorted_rows(components_df), [(node, 0) for node in range(1, 17)]
    )
    non_empty_partitions = [
        part for part in materialized_dfs[0].rdd.glom().collect() if part
    ]
    assert len(non_empty_partitions) == spark.sparkContext.defaultParallelism


def test_handles_empty_input(spark):
    assert not near_duplicate_groups(make_corpus_df(spark, [])).collect()
