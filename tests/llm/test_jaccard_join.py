import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymatch.llm import jaccard_join, jobs, jobs_sql
from staymatch.llm.components import connected_components
from staymatch.llm.jaccard_join import JaccardJoin
from staymatch.llm.kernels.count_tree import CountTree
from staymatch.llm.kernels.text import Ragged
from tests.llm.samples import (
    collect_by_id,
    make_documents_df,
    mutate_text,
    collect_sorted,
    generate_text,
    make_edge_case_id_rows,
)
from tests.support import assert_same_rows, run_duckdb_sql


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(sorted(sets), 2)
    )
    candidates = (
        (left, right, overlap, len(sets[left]) + len(sets[right]) - overlap)
        for left, right, overlap in pairs
        if overlap
    )
    return [
        link for link in candidates if Fraction(*link[2:]) >= Fraction(str(threshold))
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def build_count_tree(sets, threshold):
    rows = Ragged.of_lists(
        pa.array([sorted(members) for members in sets], pa.list_(pa.int64()))
    )
    return CountTree(rows, np.arange(len(sets)), Fraction(str(threshold)))


@settings(max_examples=80, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(-20, 20), min_size=1), min_size=1, max_size=40),
    st.sampled_from([0.2, 0.8]),
)
def test_count_tree_finds_all_similar_pairs(sets, threshold):
    links, _ = build_count_tree(sets, threshold).links(
        np.arange(len(sets)), spanning=False
    )
    assert sorted(links) == [
        link[:3] for link in brute_force_similar_pairs(dict(enumerate(sets)), threshold)
    ]


def test_count_tree_prunes_pairs_with_only_half_overlap():
    rng = np.random.default_rng(0)
    common = set(rng.integers(1 << 60, size=100).tolist())
    sets = [common | set(rng.integers(1 << 60, size=100).tolist()) for _ in range(100)]
    assert not list(
        build_count_tree(sets, 0.8).candidates(np.arange(100), np.arange(100))
    )


def generate_mixed_corpus(rng):
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 40)
    numbered_words = [f"w{i}" for i in range(200)]
    texts = [None, "", " \t\n", " ", "one", "ONE ", "one two", "two one", "É", "é"]
    texts += ["a\xa0b", "a b", "a\x0bb", "x " * 900]
    texts += [" ".join(numbered_words[:size]) for size in (12, 14, 11)]
    texts += [
        " ".join(numbered_words[start : start + 50]) for start in range(20, 150, 4)
    ]
    texts += [mutate_text(rng, base_text, rng.randint(0, 4)) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 12))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(30)]
    texts += [
        long_text := generate_text(rng, 100_000),
        mutate_text(rng, long_text, 500),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, threshold, tile_rows", [(5, 0.8, 256), (5, 0.8, 6), (2, 0.5, 20)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, tile_rows):
    texts = generate_mixed_corpus(random.Random(tile_rows))
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in enumerate(texts)}
    join = JaccardJoin(make_documents_df(spark, texts), width, threshold, tile_rows)

    components = reference_connected_components(
        shingles, brute_force_similar_pairs(shingles, threshold)
    )
    assert collect_by_id(join.components()) == {
        doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    }
    representatives = reference_connected_components(
        shingles, brute_force_similar_pairs(shingles, 1)
    )
    assert collect_by_id(join.members()) == {
        doc_id: (len(shingles[doc_id]), representatives[doc_id]) for doc_id in shingles
    }
    assert sorted(join.links().collect()) == brute_force_similar_pairs(
        {doc_id: shingles[doc_id] for doc_id in representatives.values()}, threshold
    )


def test_link_counts_match_brute_force_with_duplicates_and_edge_case_ids(spark):
    rng = random.Random(2)
    texts = generate_mixed_corpus(rng)
    texts += rng.choices(texts[:40], k=60)
    shingles = {doc_id: make_shingles(text, 5) for doc_id, text in enumerate(texts)}
    degrees = Counter(
        doc_id
        for link in brute_force_similar_pairs(shingles, 0.8)
        for doc_id in link[:2]
    )
    docs = make_documents_df(
        spark, [*texts, (0, texts[0]), (None, "one"), (-1, "one"), (-1, "one two")]
    )
    expected = [
        *((doc_id, len(shingles[doc_id]), degrees[doc_id]) for doc_id in shingles),
        (None, 1, 0),
        (-1, 1, 0),
        (-1, 1, 0),
    ]
    assert collect_sorted(
        JaccardJoin(docs, tile_rows=12).link_counts()
    ) == collect_sorted(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_tile_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    captured_cells = []
    original_all_cells = jaccard_join._all_cells
    base_text = generate_text(rng, 200)
    monkeypatch.setattr(
        jaccard_join,
        "_all_cells",
        lambda blocks: captured_cells.append(original_all_cells(blocks))
        or captured_cells[-1],
    )
    join = JaccardJoin(
        make_documents_df(spark, [mutate_text(rng, base_text, 1) for _ in range(1500)]),
        tile_rows=30,
    )
    assert join.components().where("component_id = 0").count() == 1500
    assert captured_cells[0].count() < 1500


def test_templated_documents_below_threshold_produce_no_candidate_blocks(spark):
    template = " ".join(f"w{i}" for i in range(90))
    texts = [
        template + "".join(f" {doc_id}.{i}" for i in range(14)) for doc_id in range(300)
    ]
    assert JaccardJoin(make_documents_df(spark, texts))._blocks.isEmpty()


def test_counts_duplicate_rows_once_and_keeps_null_or_conflicting_ids(spark):
    docs = make_documents_df(spark, make_edge_case_id_rows("same words", "other"))
    join = JaccardJoin(docs)
    assert collect_sorted(join.components()) == collect_sorted(
        [(1, 1, 1), (2, 1, 1), (None, 1, None), (3, 1, 3), (3, 1, 3)]
    )
    deduplicated = join.deduplicated()
    assert deduplicated.columns == docs.columns and collect_sorted(
        deduplicated.select("doc_id")
    ) == collect_sorted([(1,), (None,), (3,), (3,)])


def test_handles_empty_input(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert (
        join.components().isEmpty()
        and join.links().isEmpty()
        and join.link_counts().isEmpty()
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    nodes = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(nodes, nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
        (1000, 5000),
    ]
    expected = {
        node: (root,)
        for node, root in reference_connected_components(
            {*sum(edges, ())}, edges
        ).items()
        if node != root
    }
    assert (
        collect_by_id(
            connected_components(spark.createDataFrame(edges, "node long, other long"))
        )
        == expected
    )


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_sql(jobs_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
    assert_same_rows(jobs.near_duplicate_components(spark, data_dir), expected)
