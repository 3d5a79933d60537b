"""Item sampling probabilities, used to correct the training loss for in-batch sampling bias."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from staymatch.cluster import broadcast_limit
from staymatch.functions.sql import aggregate, quoted
from staymatch.schema import PROPERTY_ID, SAMPLING_PROBABILITY


def item_counts(examples: DataFrame, item_col: str = PROPERTY_ID) -> DataFrame:
    """Count the examples for each item as ``train_rows``."""
    return aggregate(examples, [item_col], {"train_rows": "count(*)"})


def merge_counts(
    counts: DataFrame, previous_counts: DataFrame | None, item_col: str = PROPERTY_ID
) -> DataFrame:
    """Add ``previous_counts``, if provided, to the per-item ``counts``."""
    if previous_counts is None:
        return counts
    return aggregate(
        counts.unionByName(previous_counts.select(counts.columns)),
        [item_col],
        {"train_rows": "sum(train_rows)"},
    )


def normalize_counts(counts: DataFrame) -> DataFrame:
    """Add ``sampling_prob``: ``train_rows`` divided by its total, or 0 when there are no examples."""
    total = counts.selectExpr("greatest(sum(train_rows), 1)").scalar()
    return counts.withColumn("sampling_prob", col("train_rows") / total)


def sampling_probabilities(
    examples: DataFrame, item_col: str = PROPERTY_ID
) -> DataFrame:
    """Return the example count and sampling probability for each item."""
    return normalize_counts(item_counts(examples, item_col))


def with_sampling_probability(
    examples: DataFrame,
    probabilities: DataFrame,
    item_col: str = PROPERTY_ID,
    kind: str = "double",
) -> DataFrame:
    """Add the item's sampling probability to each example, cast to SQL type ``kind``. Unmatched items get 0.

    Pass ``probabilities`` as a materialized table so that Spark can use its actual size to decide whether to
    broadcast it, and otherwise split the skewed shuffle partitions of popular items.
    """
    return examples.join(
        probabilities.select(item_col, "sampling_prob"), item_col, "left"
    ).selectExpr(
        *map(quoted, examples.columns),
        f"CAST(coalesce(sampling_prob, 0) AS {kind}) AS {SAMPLING_PROBABILITY}",
    )


class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of ``(cell, rows)``.

    The sketch never underestimates a relative frequency, and overestimates it by more than ``epsilon`` with
    probability at most ``delta``. The table has at most ``depth * width`` rows, regardless of item cardinality.
    """

    _CELL_BYTES = 32

    def __init__(self, epsilon: float = 1e-5, delta: float = 0.003):
        self.width = math.ceil(math.e / epsilon)
        self.depth = math.ceil(-math.log(delta))

    def _cells(self, item_col: str) -> str:
        hashes = (
            f"{row * self.width} + pmod(xxhash64({row}, {quoted(item_col)}), {self.width})"
            for row in range(self.depth)
        )
        return f"explode(array({', '.join(hashes)})) AS cell"

    def summarize(self, counts: DataFrame, item_col: str = PROPERTY_ID) -> DataFrame:
        """Build a sketch from a table of items and their ``train_rows``. Duplicate items are allowed."""
        return aggregate(
            counts.selectExpr(self._cells(item_col), "train_rows"),
            ["cell"],
            {"rows": "sum(train_rows)"},
        )

    def merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two sketches by summing their cell counts."""
        return aggregate(left.unionByName(right), ["cell"], {"rows": "sum(rows)"})

    def estimate(
        self, sketch: DataFrame, items: DataFrame, item_col: str = PROPERTY_ID
    ) -> DataFrame:
        """Return the exact ``total_rows`` and the estimated ``sampling_prob`` for each distinct item."""
        can_broadcast = self.depth * self.width * self._CELL_BYTES <= broadcast_limit(
            sketch.sparkSession
        )
        item_cells = items.selectExpr(quoted(item_col), self._cells(item_col))
        cell_counts = item_cells.join(
            broadcast(sketch) if can_broadcast else sketch, "cell", "left"
        )
        return (
            aggregate(cell_counts, [item_col], {"_rows": "min(coalesce(rows, 0))"})
            .withColumn(
                "total_rows", sketch.selectExpr(f"sum(rows) DIV {self.depth}").scalar()
            )
            .selectExpr(
                quoted(item_col), "total_rows", "_rows / total_rows AS sampling_prob"
            )
        )
