import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymatch.cluster import BROADCAST_BYTES, materialize
from staymatch.kernels import top_k
from staymatch.kernels.arrays import to_lists
from staymatch.operators.clustering import fit_centres
from staymatch.operators.leaves import LeafIndex
from staymatch.operators.search import (
    ItemIndex,
    _read_shard_blocks,
    find_nearest_neighbours,
    explode_ranked_results,
)
from staymatch.plans.inputs import read_properties, read_queries
from tests.support import assert_same_rows, get_shuffle_write_bytes


def brute_force_top_k(query, query_groups, items, item_groups, k):
    scored = [
        (-float((query * item).sum()), i)
        for i, item in enumerate(items)
        if item_groups[i] in query_groups
    ]
    return [i for _, i in sorted(scored)[:k]]


def generate_edge_case_vectors(rng, count, width):
    """Generate small integer-valued vectors with frequent exact ties, including zero vectors and many duplicates."""
    vectors = rng.integers(-2, 3, (count, width)).astype(float)
    vectors[rng.random(count) < 0.1] = 0
    vectors[rng.random(count) < 0.3] = vectors[0]
    return vectors


def search_block(items, item_groups, queries, query_groups, k):
    block = top_k.ItemBlock.of(
        pa.table(
            {"id": range(len(items)), "vector": to_lists(items), "group": item_groups}
        ),
        k,
    )
    results = top_k.find_top_k(
        block, to_lists(queries), pa.array(query_groups, pa.list_(pa.int64())), k
    )
    return results.field("ids").to_pylist()


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    count=st.integers(1, 700),
    k=st.integers(1, 12),
    kinds=st.integers(1, 4),
)
def test_block_search_matches_brute_force(seed, count, k, kinds):
    rng = np.random.default_rng(seed)
    items = generate_edge_case_vectors(rng, count, 5)
    queries = generate_edge_case_vectors(rng, 9, 5)
    item_groups = rng.integers(0, kinds, count)
    query_groups = [rng.integers(0, 5, rng.integers(0, 5)).tolist() for _ in queries]
    expected = [
        brute_force_top_k(query, groups, items, item_groups, k)
        for query, groups in zip(queries, query_groups)
    ]
    assert search_block(items, item_groups, queries, query_groups, k) == expected


@pytest.mark.parametrize("outlier", [1.0, 1e30])
def test_ranking_resolves_differences_below_float32_precision(monkeypatch, outlier):
    for name, value in {
        "_TILE_ITEMS": 1100,
        "_PENDING_PAIRS": 500,
        "_QUERY_ROWS": 4,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(0)
    items = rng.normal(size=16) + rng.normal(size=(3000, 16)) * 1e-9
    queries = rng.normal(size=(10, 16))
    items[5] *= outlier
    expected = [
        brute_force_top_k(query, [0], items, [0] * 3000, 7) for query in queries
    ]
    assert search_block(items, [0] * 3000, queries, [[0]] * 10, 7) == expected


@pytest.mark.parametrize("limit", [100, 1500, 1 << 20])
def test_broadcast_and_sharded_search_match_brute_force(spark, configure, limit):
    configure(BROADCAST_BYTES, limit)
    rng = np.random.default_rng(1)
    items = generate_edge_case_vectors(rng, 200, 4)
    queries = generate_edge_case_vectors(rng, 40, 4)
    item_groups = [[0, 0, 0, 1, 2, None][i % 6] for i in range(200)]
    query_groups = [
        [[0], [0, 1, 0], [2, 9], [9], [], [None], None][i % 7] for i in range(40)
    ]
    items_df = spark.createDataFrame(
        zip(range(200), items.tolist(), item_groups),
        "id long, vector array<float>, g long",
    )
    queries_df = spark.createDataFrame(
        zip(range(40), queries.tolist(), query_groups),
        "q int, vector array<float>, s array<long>",
    )
    results = (
        ItemIndex(items_df, "id", 5, group="g")
        .search(queries_df.union(queries_df), groups="s")
        .collect()
    )
    assert len(results) == 80
    for row in results:
        assert row.ids == brute_force_top_k(
            queries[row.q], set(row.s or []) - {None}, items, item_groups, 5
        )
        assert row.scores == [queries[row.q] @ items[i] for i in row.ids]


@pytest.mark.parametrize("approximate", [False, True])
def test_sharded_search_shuffle_scales_linearly_with_input_size(
    spark, configure, tmp_path, approximate
):
    configure(BROADCAST_BYTES, 50_000)
    shuffle_bytes = []
    for count in (3000, 6000):
        table = pa.table(
            {
                "id": range(count),
                "vector": to_lists(np.random.default_rng(0).normal(size=(count, 16))),
            }
        )
        vectors_df = materialize(spark.createDataFrame(table))
        bytes_before = get_shuffle_write_bytes(spark)
        index = (
            LeafIndex.build(vectors_df, "id", str(tmp_path), 16)
            if approximate
            else ItemIndex(vectors_df, "id")
        )
        assert index.search(vectors_df).where("size(ids) = 100").count() == count
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert shuffle_bytes[0] < shuffle_bytes[1] < 2.2 * shuffle_bytes[0]


def test_sharded_search_repartitions_single_partition_queries(
    spark, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 500)
    monkeypatch.setattr("staymatch.operators.search._QUERIES_PER_TASK", 10)
    vectors_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "id", "array(float(id), 1F) AS vector"
    )
    results_df = ItemIndex(vectors_df.where("id < 20"), "id", 1).search(vectors_df)
    results_pdf = results_df.selectExpr(
        "spark_partition_id() AS task", "ids[0] AS best"
    ).toPandas()
    assert sorted(results_pdf.best) == [0] + [19] * 199
    assert results_pdf.task.value_counts().max() == 10


@pytest.mark.parametrize("group", [None, "kind"])
def test_broadcast_search_repartitions_large_query_partition(spark, group):
    columns = "id", "0 AS kind", "array(float(id + 1), 0F) AS vector"
    vectors_df = spark.range(0, 110_000, numPartitions=1).selectExpr(*columns)
    results_df = ItemIndex(vectors_df.where("id < 20000"), "id", 1, group=group).search(
        vectors_df
    )
    results_pdf = results_df.selectExpr(
        "spark_partition_id() AS task", "ids[0] AS best"
    ).toPandas()
    assert results_pdf.best.tolist() == [19_999] * 110_000
    assert results_pdf.task.value_counts().max() < 10_000


def test_small_query_count_hint_skips_count_and_shuffle(spark):
    vectors_df = spark.range(20_000).selectExpr(
        "id", "array(float(id + 1), 0F) AS vector"
    )
    index = ItemIndex(vectors_df, "id", 1)
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        index.search(vectors_df.where("id < 9"), count=9).select("ids").collect()
        == [([19_999],)] * 9
    )
    assert get_shuffle_write_bytes(spark) == bytes_before


@pytest.mark.parametrize("count", [1, 63, 64, 65, 200])
def test_chunked_scoring_and_thresholding_cover_all_items(count):
    rng = np.random.default_rng(count)
    items, queries = (
        generate_edge_case_vectors(rng, num_rows, 5).astype(np.float32)
        for num_rows in (count, 7)
    )
    scores = top_k._products(items, queries, np.full(2000, np.nan, np.float32))
    np.testing.assert_array_equal(scores, items @ queries.T)
    np.testing.assert_array_equal(
        top_k._reaching(scores, scores[-1]), scores >= scores[-1]
    )


def make_item_blocks(items, num_blocks, k):
    table = pa.table(
        {"id": range(len(items)), "vector": to_lists(items), "group": [0] * len(items)}
    )
    return [
        top_k.ItemBlock.of(table.take(np.arange(start, len(items), num_blocks)), k)
        for start in reversed(range(num_blocks))
    ]


@pytest.mark.parametrize("kind", ["ties", "close", "scales"])
def test_streaming_search_matches_brute_force(monkeypatch, kind):
    monkeypatch.setattr(top_k, "_QUERY_ROWS", 8)
    rng = np.random.default_rng(2)
    queries, items = generate_edge_case_vectors(rng, 30, 6), generate_edge_case_vectors(
        rng, 600, 6
    )
    if kind == "close":
        items = rng.normal(size=6) + rng.normal(size=(600, 6)) * 1e-9
    if kind == "scales":
        items = (
            rng.normal(size=(600, 6))
            * np.tile([1e-30, 1, 0, 1e30, 1, 1e-30], 100)[:, None]
        )
    results = top_k.find_top_k_streaming(
        make_item_blocks(items, 6, 7),
        to_lists(queries),
        pa.array([[0]] * 30),
        7,
        pa.int64(),
    )
    assert results.field("ids").to_pylist() == [
        brute_force_top_k(query, [0], items, [0] * 600, 7) for query in queries
    ]


def test_later_blocks_rescore_only_top_k_candidates(monkeypatch):
    rescored_counts, original_rank = [], top_k._rank
    monkeypatch.setattr(
        top_k,
        "_rank",
        lambda *args: rescored_counts.append(len(args[2])) or original_rank(*args),
    )
    items, queries = np.split(np.random.default_rng(3).normal(size=(8050, 8)), [8000])
    top_k.find_top_k_streaming(
        make_item_blocks(items, 40, 10),
        to_lists(queries),
        pa.array([[0]] * 50),
        10,
        pa.int64(),
    )
    assert sum(rescored_counts) < 6 * 10 * len(queries)


def test_candidate_pairs_stay_bounded_when_scores_increase_across_groups(monkeypatch):
    pair_counts, original_packed = [], top_k._packed
    monkeypatch.setattr(
        top_k,
        "_packed",
        lambda *args: pair_counts.append(len(args[0])) or original_packed(*args),
    )
    rng = np.random.default_rng(8)
    item_groups = np.arange(8000) // 2000
    items = rng.normal(size=(8000, 8)) + item_groups[:, None]
    queries = 1 + rng.random((20, 8))
    results = search_block(items, item_groups, queries, [[0, 1, 2, 3]] * 20, 5)
    assert results == np.argsort(-queries @ items.T)[:, :5].tolist()
    assert sum(pair_counts) < 2 * 4 * 5 * len(queries)


def generate_low_rank_vectors(rng, count, noise):
    """Generate 32-dimensional vectors from a 6-dimensional subspace, with added Gaussian noise."""
    return rng.normal(size=(count, 6)) @ rng.normal(size=(6, 32)) + noise * rng.normal(
        size=(count, 32)
    )


def search_blocks(items, num_blocks, queries, k):
    query_groups = pa.array([[0]] * len(queries))
    results = top_k.find_top_k_streaming(
        make_item_blocks(items, num_blocks, k),
        to_lists(queries),
        query_groups,
        k,
        pa.int64(),
    )
    return results.field("ids").to_pylist()


@pytest.mark.parametrize("share", [0.01, 1.0])
@pytest.mark.parametrize("noise", [0, 1e-9, 0.2])
def test_projection_pruning_keeps_top_items_outside_principal_subspace(
    monkeypatch, noise, share
):
    monkeypatch.setattr(top_k, "_HOPEFUL_SHARE", share)
    rng = np.random.default_rng(4)
    items, queries = np.split(generate_low_rank_vectors(rng, 3020, noise), [3000])
    items[:8] = queries[:8] = 2 * rng.normal(size=(8, 32))
    items[100:200], queries[9] = 2 * queries[8] + rng.normal(size=(100, 32)) * 1e-9, 0
    assert all(block.axes.size for block in make_item_blocks(items, 4, 5))
    assert search_blocks(items, 4, queries, 5) == [
        brute_force_top_k(query, [0], items, [0] * 3000, 5) for query in queries
    ]


def test_low_rank_items_need_fewer_multiplications(monkeypatch):
    input_sizes = []
    original_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: input_sizes.append(args[0].size) or original_products(*args),
    )
    items, queries = np.split(
        generate_low_rank_vectors(np.random.default_rng(5), 20_020, 0.1), [20_000]
    )
    assert (
        search_blocks(items, 10, queries, 5)
        == np.argsort(-queries @ items.T)[:, :5].tolist()
    )
    assert sum(input_sizes) < items.size / 3


@pytest.mark.parametrize("count", [2048, 2049, 2079])
def test_finds_sparse_candidates_without_comparing_every_score(monkeypatch, count):
    monkeypatch.setattr(
        top_k, "_reaching", lambda *_: pytest.fail("Every score was compared")
    )
    scores = np.random.default_rng(count).random((count, 50), np.float32)
    thresholds = np.arange(1, 51, dtype=np.float32)
    assert not len(top_k._find_candidates(scores, thresholds)[0])
    expected_pairs = [
        (0, 0),
        (64, 0),
        (65, 0),
        (700, 7),
        (count - 1, 7),
        (count - 1, 49),
    ]
    for item_idx, query_idx in expected_pairs:
        scores[item_idx, query_idx] = thresholds[query_idx]
    scores[764, 7] = thresholds[6]
    assert sorted(zip(*top_k._find_candidates(scores, thresholds))) == expected_pairs


def test_shards_are_searched_in_small_blocks_without_rebuilding(
    spark, configure, monkeypatch
):
    configure(BROADCAST_BYTES, 100_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    items, queries = np.split(
        generate_low_rank_vectors(np.random.default_rng(6), 1010, 0.1), [1000]
    )
    index = ItemIndex(
        spark.createDataFrame(pa.table({"id": range(1000), "vector": to_lists(items)})),
        "id",
        5,
    )
    monkeypatch.delattr(top_k.ItemBlock, "of")
    query_groups = pa.array([[0]] * len(queries))
    blocks = list(_read_shard_blocks(index._shards, query_groups))
    assert sorted(
        item_id for block in blocks for item_id in block.ids.to_pylist()
    ) == list(range(1000))
    assert (
        max(
            block.vectors.nbytes + block.rough.nbytes + block.outlines.nbytes
            for block in blocks
        )
        < 20_000
    )
    results = top_k.find_top_k_streaming(
        blocks, to_lists(queries), query_groups, 5, pa.int64()
    )
    assert (
        results.field("ids").to_pylist()
        == np.argsort(-queries @ items.T)[:, :5].tolist()
    )


def test_partial_results_are_not_copied_for_every_block(monkeypatch):
    concat_calls = []
    original_concat = pa.concat_batches
    monkeypatch.setattr(
        pa,
        "concat_batches",
        lambda batches: concat_calls.append(len(batches)) or original_concat(batches),
    )
    items, queries = np.split(np.random.default_rng(7).normal(size=(8050, 8)), [8000])
    assert (
        search_blocks(items, 100, queries, 10)
        == np.argsort(-queries @ items.T)[:, :10].tolist()
    )
    assert 0 < len(concat_calls) < 15


def test_fallback_sort_runs_only_on_results_misordered_by_float32(monkeypatch):
    resorted_query_indices = []
    original_lexsort = np.lexsort
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: resorted_query_indices.extend(keys[-1]) or original_lexsort(keys),
    )
    items = np.array([[1, 3], [1 + 1e-12, 2], [0, 3]])
    queries = np.array([[0.0, 1], [1, 0], [0, -1]])
    assert search_block(items, [0] * 3, queries, [[0]] * 3, 3) == [
        [0, 2, 1],
        [1, 0, 2],
        [1, 0, 2],
    ]
    assert resorted_query_indices == [1, 1, 1]


def test_sharded_leaf_index_matches_broadcast_results_and_recall(
    spark, data_dir, configure, tmp_path
):
    LeafIndex.build(
        read_properties(spark, data_dir), "prop_id", str(tmp_path), leaves=12
    )
    queries_df = read_queries(spark, data_dir)
    results = []
    for limit in (1 << 20, 40_000):
        configure(BROADCAST_BYTES, limit)
        index = LeafIndex.load(spark, str(tmp_path))
        ranked_df = explode_ranked_results(
            index.search(queries_df, k=5, leaves_searched=3), ["query_id"], "prop_id"
        )
        results.append(
            (
                ranked_df.toArrow(),
                index.recall_by_depth(queries_df, [1, 3], k=5).toArrow(),
            )
        )
    for broadcast, sharded in zip(*results):
        assert_same_rows(sharded, broadcast)


def test_fit_centres_seeds_single_outlier_and_logs_non_convergence(spark, caplog):
    vectors_df = spark.range(50_000).selectExpr(
        "array(IF(id = 777, 1e6, id / 50000), 0D) AS vector"
    )
    assert fit_centres(vectors_df, 4, most_passes=1)[:, 0].max() == 1e6
    assert "not settled after 1 passes" in caplog.text


def test_handles_empty_items_or_queries(spark, tmp_path):
    single_row_df = spark.createDataFrame(
        [(1, [1.0, 0.0])], "id long, vector array<float>"
    )
    assert ItemIndex(single_row_df.limit(0), "id").search(single_row_df).select(
        "ids", "scores"
    ).collect() == [([], [])]
    assert (
        ItemIndex(single_row_df, "id").search(single_row_df.where("id < 0")).isEmpty()
    )
    assert find_nearest_neighbours(single_row_df, "id", "other", 3).isEmpty()
    index = LeafIndex.build(single_row_df.limit(0), "id", str(tmp_path), width=2)
    assert index.search(single_row_df).first().ids == []
    assert index.recall_by_depth(single_row_df, [1]).collect() == [(1, 0, None, None)]


def test_nearest_neighbours_exclude_self_among_duplicate_vectors(spark):
    duplicates_df = spark.range(6).selectExpr("id", "array(1F, 1F) AS vector")
    neighbours = (
        find_nearest_neighbours(duplicates_df, "id", "other", 2)
        .toPandas()
        .sort_values("rank")
        .groupby("id")
        .other.apply(list)
    )
    assert neighbours.tolist() == [[1, 2], [0, 2], [0, 1], [0, 1], [0, 1], [0, 1]]


@pytest.mark.parametrize("distinct", [1, 7, 150])
def test_leaf_index_with_few_distinct_vectors_is_independent_of_partitioning(
    spark, tmp_path, distinct
):
    items_df = spark.range(300).selectExpr(
        "id", f"array(float(sqrt(id % {distinct})), 1F) AS vector"
    )
    first_index, second_index = (
        LeafIndex.build(items_df.repartition(n), "id", f"{tmp_path}/{n}", width=2)
        for n in (1, 5)
    )
    assert_same_rows(first_index.describe(), second_index.describe())
    assert first_index.centres.count() == min(distinct, 100)
