"""Forward and backward passes of a tower over one batch of rows."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymatch.functions.vectors import NORM_FLOOR, NORM_EPSILON
from staymatch.kernels.arrays import to_contiguous_array, dictionary_encode
from staymatch.model.architecture import Categorical, Tower
from staymatch.schema import UNKNOWN

# Added to the variance when normalizing numeric features.
VARIANCE_EPSILON = 0.001


def numeric_matrix(rows: pa.Table, tower: Tower) -> np.ndarray:
    """Return the tower's numeric features as a matrix with one row per input row."""
    columns = [
        to_contiguous_array(rows[name]).to_numpy(zero_copy_only=False)
        for name in tower.numerics
    ]
    return np.array(columns, np.float64).reshape(len(columns), rows.num_rows).T


def slot_values(rows: pa.Table, feature: Categorical) -> pa.Array:
    """Return a feature's tokens in row-major order, padding or truncating lists to ``feature.slots``."""
    tokens = to_contiguous_array(rows[feature.column])
    if feature.slots:
        tokens = pc.list_slice(
            tokens.fill_null([]), 0, feature.slots, return_fixed_size_list=True
        ).flatten()
    return tokens.fill_null(UNKNOWN)


def lookup_embedding_rows(
    tokens: pa.Array, feature: Categorical, vocab: Mapping[str, int]
) -> np.ndarray:
    """Map a feature's tokens to embedding row indices, with one column per slot."""
    codes, uniques = dictionary_encode(tokens)
    unknown_index = vocab[UNKNOWN]
    indices = np.array(
        [
            vocab.get(token, unknown_index)
            for token in uniques.to_numpy(zero_copy_only=False)
        ],
        np.int64,
    )
    return indices[codes].reshape(-1, feature.slots or 1)


def row_by_row(inputs: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Compute the matrix product one row at a time, so identical rows give bitwise-identical results.

    Multiplying the whole batch is twice as fast, but makes a row's rounding depend on its position in the batch.
    Items with identical features would no longer tie, and their order would depend on the partitioning.
    """
    return (np.ascontiguousarray(inputs)[:, None] @ kernel)[:, 0]


class TowerPass:
    """A forward pass through a tower. ``vectors`` holds the output and ``backward`` computes the gradients."""

    def __init__(
        self,
        tower: Tower,
        dense: Mapping[str, np.ndarray],
        numerics: np.ndarray,
        embeddings: list[np.ndarray],
        matmul: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.matmul,
    ):
        """Run the forward pass. ``embeddings`` has one array per categorical feature, with list slots concatenated."""
        self._tower = tower
        self._dense = dense
        self._multiply = matmul
        self._layers = {}
        self._normalized = bool(tower.numerics and tower.normalize_numerics)
        if self._normalized:
            std = np.sqrt(self._tensor("norm/variance") + VARIANCE_EPSILON)
            self._standard = (numerics - self._tensor("norm/mean")) / std
            numerics = self._tensor("norm/gamma") * self._standard + self._tensor(
                "norm/beta"
            )
        if tower.numerics and tower.numeric_layer:
            numerics = self._layer("numeric", numerics, relu=True)
        activations = np.hstack([numerics, *embeddings])
        for depth in range(1, len(tower.layers) + 1):
            activations = self._layer(
                f"dense_{depth}", activations, relu=depth < len(tower.layers)
            )
        if tower.output_l2:
            self._squares = np.einsum("ij,ij->i", activations, activations)[:, None]
            self._length = np.sqrt(np.maximum(self._squares, NORM_FLOOR))
            self._direction = activations / self._length
            activations = self._direction + NORM_EPSILON
        self.vectors = activations

    def backward(
        self, grad: np.ndarray
    ) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
        """Backpropagate the loss gradient of ``vectors`` and return the dense tensor and embedding gradients."""
        tower, param_grads = self._tower, {}
        if tower.output_l2:
            projection = np.einsum("ij,ij->i", grad, self._direction)[:, None] * (
                self._squares > NORM_FLOOR
            )
            grad = (grad - projection * self._direction) / self._length
        for depth in range(len(tower.layers), 0, -1):
            grad = self._layer_backward(f"dense_{depth}", grad, param_grads)
        offsets = np.cumsum(
            [
                tower.numeric_outputs,
                *(feature.outputs for feature in tower.categoricals),
            ]
        )
        grad, *embedding_grads = np.split(grad, offsets[:-1], axis=1)
        if "numeric" in self._layers:
            grad = self._layer_backward("numeric", grad, param_grads)
        if self._normalized:
            param_grads["norm/gamma"] = (grad * self._standard).sum(
                axis=0, keepdims=True
            )
            param_grads["norm/beta"] = grad.sum(axis=0, keepdims=True)
        return {
            f"{tower.name}/{name}": param_grad
            for name, param_grad in param_grads.items()
        }, embedding_grads

    def _tensor(self, name: str) -> np.ndarray:
        return self._dense[f"{self._tower.name}/{name}"]

    def _layer(self, name: str, inputs: np.ndarray, relu: bool) -> np.ndarray:
        outputs = self._multiply(inputs, self._tensor(f"{name}/kernel"))
        outputs += self._tensor(f"{name}/bias")
        if relu:
            np.maximum(outputs, 0, out=outputs)
        self._layers[name] = inputs, outputs if relu else None
        return outputs

    def _layer_backward(
        self, name: str, grad: np.ndarray, param_grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        inputs, relu_outputs = self._layers[name]
        if relu_outputs is not None:
            grad = grad * (relu_outputs > 0)
        param_grads[f"{name}/kernel"] = inputs.T @ grad
        param_grads[f"{name}/bias"] = grad.sum(axis=0, keepdims=True)
        return grad @ self._tensor(f"{name}/kernel").T
