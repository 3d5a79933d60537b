from dataclasses import replace

import numpy as np
import pytest

from staymatch.model.architecture import LODGING_ARCHITECTURE, Tower
from staymatch.model.weights import Embeddings
from staymatch.plans.inputs import read_search_log, load_model_and_materialize
from staymatch.schema import SAMPLING_PROBABILITY
from staymatch.sources.model_store import import_model
from tests.plain_model import reference_loss


def assert_matches_finite_differences(rows, architecture, weights, batches):
    rng, step = np.random.default_rng(0), 1e-7
    for row in rows:
        key = row.name if row.kind == "dense" else (row.name, row.token)
        direction = rng.normal(size=weights[key].shape)
        loss_plus, loss_minus = (
            sum(
                reference_loss(
                    architecture,
                    weights | {key: weights[key] + sign * step * direction},
                    b,
                )
                for b in batches
            )
            for sign in (1, -1)
        )
        assert direction.ravel() @ row.gradient == pytest.approx(
            (loss_plus - loss_minus) / (2 * step), rel=1e-4, abs=1e-4
        ), key


def test_identical_rows_get_identical_embeddings_across_partitions_and_batches(
    spark, tiny_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    model, catalog_df = load_model_and_materialize(
        spark, tiny_dir, read_search_log(spark, tiny_dir).catalog
    )
    duplicates_df = (
        catalog_df.limit(1)
        .selectExpr("*", "explode(sequence(1, 143)) AS copy")
        .repartition(6)
    )
    vectors = [tuple(row.vector) for row in model.embed_items(duplicates_df).collect()]
    assert len(vectors) == 143 and len(set(vectors)) == 1


def test_invalid_architectures_are_rejected():
    with pytest.raises(ValueError, match="no features"):
        Tower("query")
    with pytest.raises(ValueError, match="outputs differ"):
        replace(
            LODGING_ARCHITECTURE, query=replace(LODGING_ARCHITECTURE.query, layers=(8,))
        )
    with pytest.raises(ValueError, match="differ in width"):
        LODGING_ARCHITECTURE.sharing("ids", ["destination_id", "impression_prop_id"])


def test_missing_weights_and_shape_mismatches_are_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="dense_3/kernel' is missing"):
        import_model(
            spark, tiny_dir, LODGING_ARCHITECTURE.with_towers(layers=(64, 64, 64))
        )
    with pytest.raises(ValueError, match="has shape"):
        import_model(spark, tiny_dir, LODGING_ARCHITECTURE.with_towers(layers=(64, 32)))
    embeddings = import_model(spark, tiny_dir).embeddings
    with pytest.raises(ValueError, match="not 8 wide"):
        embeddings.check({"destination_id": 8})
    with pytest.raises(ValueError, match="has no .UNK. row"):
        Embeddings(embeddings.table.where("token <> '[UNK]'")).check(
            LODGING_ARCHITECTURE.tables
        )
