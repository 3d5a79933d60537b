"""Generate recommendations and evaluate models on held-out searches."""

import math
from collections.abc import Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame

from staymatch.cluster import ScratchFolder, run_concurrently
from staymatch.functions.sql import aggregate, to_ddl, quoted
from staymatch.kernels.softmax import Objective
from staymatch.model.architecture import Architecture
from staymatch.model.weights import Model
from staymatch.operators.batching import assign_batches, map_batches
from staymatch.operators.examples import filter_finite_numerics
from staymatch.operators.leaves import LeafIndex, LeafSearch
from staymatch.operators.losses import batch_losses, summed_loss
from staymatch.operators.metrics import ACCURACY_KS, RECALL_KS, batch_hits
from staymatch.operators.search import ItemIndex
from staymatch.schema import BATCH_SIZE
from staymatch.sources.tables import CPU_BOUND_TASK_BYTES, repartition_small_scan

# The model has no weight regularisation, so the regularisation loss is always zero.
_LOSS_AGGREGATES = {
    "loss": "sum(loss) / sum(examples)",
    "regularization_loss": "0D",
    "total_loss": "sum(loss) / sum(examples)",
}


def index_catalog(
    model: Model, candidates: DataFrame, k: int = 100, item_count: int | None = None
) -> ItemIndex:
    """Embed a materialised catalogue of ``item_count`` rows with the item tower and build an exact search index."""
    shape = (
        candidates.count() if item_count is None else item_count
    ), model.architecture.item.widths[-1]
    return ItemIndex(
        model.embed_items(candidates), model.architecture.item_id, k, shape=shape
    )


def _search(
    model: Model,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    leaf_search: LeafSearch | None,
    exit_stack: ExitStack,
    item_count: int | None = None,
    query_count: int | None = None,
) -> DataFrame:
    """Index the catalogue and search it for each ``query_vector``. Closing ``exit_stack`` releases the index."""
    if leaf_search is None:
        index = index_catalog(model, candidates, k, item_count)
        exit_stack.callback(index.release)
        return index.search(queries, "query_vector", count=query_count)
    item_id = model.architecture.item_id
    embedding_dim = model.architecture.item.widths[-1]
    scratch = exit_stack.enter_context(ScratchFolder(candidates.sparkSession))
    items = scratch.store(model.embed_items(candidates).select(item_id, "vector"))
    leaf_index = LeafIndex.build(
        items, item_id, f"{scratch.path}/index", embedding_dim, leaf_search.leaves
    )
    exit_stack.callback(leaf_index.release)
    return leaf_index.search(
        queries, k, leaf_search.searched, "query_vector", query_count
    )


def recommend(
    model: Model,
    searches: DataFrame,
    candidates: DataFrame,
    k: int = 100,
    leaf_search: LeafSearch | None = None,
) -> DataFrame:
    """Add the ``ids`` and ``scores`` of each search's top ``k`` items from a materialised catalogue.

    Searches with non-finite numeric features are dropped. Retrieval is exact unless ``leaf_search`` is given.
    """
    valid_searches = filter_finite_numerics(
        repartition_small_scan(searches, CPU_BOUND_TASK_BYTES),
        model.architecture.query.numerics,
    )
    queries = model.embed_queries(valid_searches, "query_vector")
    return _search(model, queries, candidates, k, leaf_search, ExitStack()).drop(
        "query_vector"
    )


class Holdout:
    """A catalogue and validation examples, batched once and reused to evaluate multiple models."""

    def __init__(
        self,
        examples: DataFrame,
        candidates: DataFrame,
        architecture: Architecture,
        batch_size: int = BATCH_SIZE,
        recall_ks: Sequence[int] = RECALL_KS,
        remove_accidental_hits: bool = True,
        leaf_search: LeafSearch | None = None,
        order_by: Sequence[str] = ("search_id",),
        truth: str | None = None,
    ):
        """Batch the examples, sorted by the ``order_by`` columns. Both input tables should be materialised.

        ``truth`` names the ground-truth item column and defaults to the example's item id. Retrieval is exact
        unless ``leaf_search`` is given.
        """
        columns = map(quoted, dict.fromkeys([*order_by, *architecture.columns]))
        truth_expr = f"string({quoted(truth or architecture.item_id)}) AS _truth"
        valid_examples = filter_finite_numerics(
            examples, architecture.numerics
        ).selectExpr(*columns, truth_expr)
        batched_df, self.candidate_count = run_concurrently(
            examples.sparkSession,
            lambda: assign_batches(valid_examples, order_by, batch_size),
            candidates.count,
        )
        self._examples = repartition_small_scan(batched_df)
        self.query_count = batched_df.count()
        self._batches = math.ceil(self.query_count / batch_size)
        self._candidates = candidates
        self._recall_ks = recall_ks
        self._leaf_search = leaf_search
        self._objective = Objective(remove_accidental_hits, prob_correction=False)

    def measure(self, model: Model) -> dict:
        """Compute both the ``retrieval`` and ``loss`` metrics in a single pass over the queries."""
        return self._search_and_score(
            model, model.embed_pairs(self._examples), self._objective
        )

    def retrieval(self, model: Model) -> dict:
        """Embed, index and search the catalogue, returning the ``queries`` count, pooled recalls and accuracies."""
        return self._search_and_score(
            model, model.embed_queries(self._examples, "query_vector"), None
        )

    def loss(self, model: Model) -> dict:
        """Compute the mean in-batch loss without the sampling correction."""
        pairs = model.embed_pairs(self._examples)
        losses = batch_losses(
            pairs, model.architecture.item_id, {"loss": self._objective}, self._batches
        )
        return aggregate(losses, [], _LOSS_AGGREGATES).first().asDict()

    def _search_and_score(
        self, model: Model, embedded_df: DataFrame, objective: Objective | None
    ) -> dict:
        item_id = model.architecture.item_id
        recall_ks = self._recall_ks
        recall_cols = [f"recall_at_{k}" for k in recall_ks]
        hit_cols = [f"hits_at_{k}" for k in ACCURACY_KS]
        schema = to_ddl(
            dict.fromkeys(["examples", *hit_cols], "bigint")
            | dict.fromkeys(["loss", *recall_cols], "double")
        )
        metric_aggs = {
            "queries": "coalesce(sum(examples), 0)",
            **{name: f"avg({name})" for name in recall_cols},
            **{
                f"top_{k}_accuracy": f"sum({name}) / sum(examples)"
                for k, name in zip(ACCURACY_KS, hit_cols)
            },
            **(_LOSS_AGGREGATES if objective else {}),
        }

        def score_batch(batch: pa.Table) -> pa.Table:
            totals = {
                "examples": batch.num_rows,
                "loss": summed_loss(batch, item_id, objective) if objective else 0.0,
            }
            return pa.Table.from_pylist(
                [totals | batch_hits(batch, "_truth", recall_ks, ACCURACY_KS)]
            )

        with ExitStack() as exit_stack:
            k = max(*recall_ks, *ACCURACY_KS)
            counts = (self.candidate_count, self.query_count)
            results_df = _search(
                model,
                embedded_df,
                self._candidates,
                k,
                self._leaf_search,
                exit_stack,
                *counts,
            )
            loss_cols = (
                [quoted(item_id), "query_vector", "item_vector"] if objective else []
            )
            scoring_df = results_df.selectExpr(
                "batch_id", "_truth", "CAST(ids AS array<string>) AS ids", *loss_cols
            )
            return (
                aggregate(
                    map_batches(scoring_df, score_batch, schema, self._batches),
                    [],
                    metric_aggs,
                )
                .collect()[0]
                .asDict()
            )
