"""Save and load models as ``id_embeddings``, ``code_embeddings`` and ``dense_weights`` tables plus a manifest."""

import json
from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from staymatch.cluster import run_concurrently, materialize
from staymatch.functions.sql import is_in
from staymatch.model.architecture import LODGING_ARCHITECTURE, Architecture
from staymatch.model.weights import Embeddings, Model
from staymatch.schema import DENSE_WEIGHTS_SCHEMA
from staymatch.sources import files
from staymatch.sources.tables import read_table, records_to_df, store_table

_MANIFEST_FILE = "model.json"


def read_embeddings(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read and union the two embedding tables in ``model_dir``."""
    return read_table(spark, model_dir, "id_embeddings").unionByName(
        read_table(spark, model_dir, "code_embeddings")
    )


def read_dense_weights(spark: SparkSession, model_dir: str) -> dict[str, np.ndarray]:
    """Read the dense tensors. Raise ValueError on a duplicate name, shape mismatch or non-finite value."""
    dense = {}
    for name, n_rows, n_cols, weights in read_table(
        spark, model_dir, "dense_weights"
    ).collect():
        values = np.array(weights, np.float32)
        if (
            name in dense
            or values.size != n_rows * n_cols
            or not np.isfinite(values).all()
        ):
            raise ValueError(f"Tensor {name!r} is repeated, misshapen or not finite")
        dense[name] = values.reshape(n_rows, n_cols)
    return dense


def dense_weights_to_df(model: Model) -> DataFrame:
    """Convert a model's dense weights to a DataFrame with one row per tensor."""
    tensors = [
        {
            "tensor": name,
            "n_rows": values.shape[0],
            "n_cols": values.shape[1],
            "weights": values.ravel(),
        }
        for name, values in model.dense.items()
    ]
    return records_to_df(model.embeddings.spark, tensors, DENSE_WEIGHTS_SCHEMA)


def import_model(
    spark: SparkSession,
    model_dir: str,
    architecture: Architecture = LODGING_ARCHITECTURE,
) -> Model:
    """Load a model from its three tables and validate them against the given ``architecture``."""
    embeddings = Embeddings(read_embeddings(spark, model_dir))
    dense, _ = run_concurrently(
        spark,
        lambda: read_dense_weights(spark, model_dir),
        lambda: embeddings.check(architecture.tables),
    )
    return Model(architecture, embeddings, dense)


def save_model(model: Model, model_dir: str) -> None:
    """Save a model, overwriting any existing one. The manifest stays empty until all three tables are written."""
    spark = model.embeddings.spark
    embeddings = model.embeddings.table
    if files.reads_from(embeddings, model_dir):
        embeddings = materialize(embeddings)
    is_id_feature = is_in("feature", model.architecture.id_tables)
    tables = {
        "id_embeddings": embeddings.where(is_id_feature),
        "code_embeddings": embeddings.where(f"NOT {is_id_feature}"),
        "dense_weights": dense_weights_to_df(model),
    }
    files.write_text(spark, f"{model_dir}/{_MANIFEST_FILE}", "")
    write_tasks = (
        partial(store_table, table, f"{model_dir}/{name}.parquet")
        for name, table in tables.items()
    )
    embedding_count, *_ = run_concurrently(spark, embeddings.count, *write_tasks)
    manifest = {
        "architecture": asdict(model.architecture),
        "embeddings": embedding_count,
        "tensors": sorted(model.dense),
    }
    files.write_text(
        spark, f"{model_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=2)
    )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a model fully written by ``save_model`` and validate it against its manifest."""
    manifest = files.read_json(spark, f"{model_dir}/{_MANIFEST_FILE}")
    if manifest is None:
        raise ValueError(f"{model_dir} holds no completely written model")
    model = import_model(
        spark, model_dir, Architecture.from_dict(manifest["architecture"])
    )
    embedding_count = sum(stats["rows"] for stats in model.embeddings.summary.values())
    if (
        embedding_count != manifest["embeddings"]
        or sorted(model.dense) != manifest["tensors"]
    ):
        raise ValueError(f"The tables in {model_dir} are not those that were saved")
    return model
