"""A small test model and a per-example reference training loss that is independent of the library's kernels."""

import numpy as np
from staymatch.model.architecture import Architecture, Categorical, Tower
from staymatch.schema import SAMPLING_PROBABILITY

SMALL_ARCHITECTURE = Architecture(
    Tower(
        "q",
        ("x", "y"),
        (Categorical("place", 3), Categorical("seen", 4, 2, "items", identifier=True)),
        (8, 3),
    ),
    Tower(
        "i",
        ("y",),
        (Categorical("item", 4, shared_table="items", identifier=True),),
        (8, 3),
    ),
    item_id="item",
)


def make_small_examples(spark, count=40):
    return spark.range(count).selectExpr(
        "id",
        "float(pmod(xxhash64(id), 100) / 10) AS x",
        "float(id % 3) AS y",
        "string(id % 4) AS place",
        "slice(array(string(id % 5), '', '2'), 1, int(id % 4)) AS seen",
        "string(IF(id % 3 = 0, 0, id % 11)) AS item",
        f"IF(item = '0', 0.375D, 0.0625D) AS {SAMPLING_PROBABILITY}",
    )


def collect_weights(model):
    """Return all weights as float64, with dense tensors keyed by name and embeddings by (table, token)."""
    embeddings = {
        (row.feature, row.token): np.array(row.vector)
        for row in model.embeddings.table.collect()
    }
    return embeddings | {
        name: values.astype(float) for name, values in model.dense.items()
    }


def reference_tower_vectors(tower, weights, batch):
    def get_tensor(name):
        return weights[f"{tower.name}/{name}"]

    x = np.array([[example[name] for name in tower.numerics] for example in batch])
    if tower.normalize_numerics:
        x = (x - get_tensor("norm/mean")) / np.sqrt(get_tensor("norm/variance") + 0.001)
        x = get_tensor("norm/gamma") * x + get_tensor("norm/beta")
    if tower.numeric_layer:
        x = np.maximum(0, x @ get_tensor("numeric/kernel") + get_tensor("numeric/bias"))
    for feature in tower.categoricals:
        unk_embedding = weights[feature.table, "[UNK]"]
        for slot in range(feature.slots or 1):
            values = [example[feature.column] for example in batch]
            tokens = (
                [(value + [None] * feature.slots)[slot] for value in values]
                if feature.slots
                else values
            )
            x = np.hstack(
                [
                    x,
                    [
                        weights.get((feature.table, token), unk_embedding)
                        for token in tokens
                    ],
                ]
            )
    for depth in range(1, len(tower.layers) + 1):
        x = (np.maximum(0, x) if depth > 1 else x) @ get_tensor(
            f"dense_{depth}/kernel"
        ) + get_tensor(f"dense_{depth}/bias")
    return (
        x / np.sqrt(np.maximum((x * x).sum(axis=1, keepdims=True), 1e-12)) + 1e-7
        if tower.output_l2
        else x
    )


def reference_loss(architecture, weights, batch):
    queries, items = (
        reference_tower_vectors(tower, weights, batch) for tower in architecture.towers
    )
    logits = queries @ items.T - np.log(
        [example[SAMPLING_PROBABILITY] for example in batch]
    )
    ids = np.array([example[architecture.item_id] for example in batch])
    candidate_mask = (ids[:, None] != ids) | np.eye(len(batch), dtype=bool)
    return (
        np.log((np.exp(logits) * candidate_mask).sum(axis=1)) - logits.diagonal()
    ).sum()
