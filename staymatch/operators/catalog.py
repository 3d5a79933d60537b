"""Build the catalogue of retrievable properties.

A property's variants are the cross product of the attribute tuples in its impressions and its amenity rows.
A column's mean over that product equals its mean over the side it comes from, so each side is aggregated to
one row per property before the join. Full impression rows are never joined or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate, quoted
from staymatch.operators.examples import as_floats, as_tokens
from staymatch.operators.impressions import (
    flag_columns,
    with_amenities,
    fill_nulls_with_zero,
)
from staymatch.schema import PROPERTY_ATTRIBUTES, PROPERTY_ID, IMPRESSION_RECORD_SCHEMA


def get_distinct_variants(
    records: DataFrame, attributes: Sequence[str] = PROPERTY_ATTRIBUTES
) -> DataFrame:
    """Return the distinct combinations of property id and attributes."""
    return records.select(PROPERTY_ID, *attributes).distinct()


def _aggregate_ceil_mean(rows: DataFrame, key: str, **extra_aggs: str) -> DataFrame:
    return aggregate(
        rows,
        [key],
        {name: f"ceil(avg({quoted(name)}))" for name in rows.columns if name != key}
        | extra_aggs,
    )


def aggregate_attributes(variants: DataFrame, **extra_aggs: str) -> DataFrame:
    """Average each attribute over a property's variants, rounding up, and add any SQL aggregates in ``extra_aggs``."""
    return _aggregate_ceil_mean(variants, PROPERTY_ID, **extra_aggs)


def aggregate_amenities(amenities: DataFrame) -> DataFrame:
    """Average each flag over a property's distinct amenity rows, rounding up."""
    return _aggregate_ceil_mean(
        fill_nulls_with_zero(amenities, flag_columns(amenities)).distinct(), "prop_id"
    )


def to_candidates(attributes: DataFrame, amenities: DataFrame) -> DataFrame:
    """Join aggregated attributes and amenities into feature rows for the property tower."""
    return as_floats(
        as_tokens(with_amenities(attributes, amenities), attributes.columns),
        flag_columns(amenities),
    )


def build_catalog(variants: DataFrame, amenities: DataFrame) -> DataFrame:
    """Build one feature row per property in ``variants``. Records with a null id are grouped into a single row."""
    return to_candidates(aggregate_attributes(variants), aggregate_amenities(amenities))


def with_training_format(catalog: DataFrame) -> DataFrame:
    """Format float attributes as in the training examples (``4.0``, not ``4``) to match the model's vocabulary."""
    float_cols = [
        name
        for name in PROPERTY_ATTRIBUTES
        if IMPRESSION_RECORD_SCHEMA[name] == "float"
    ]
    return as_tokens(as_floats(catalog, float_cols), float_cols)


def count_variants(
    records: DataFrame,
    amenities: DataFrame,
    attributes: Sequence[str] = PROPERTY_ATTRIBUTES,
) -> DataFrame:
    """Count the ``impressions`` for each combination of property id, attributes and amenity flags."""
    flag_cols = flag_columns(amenities)
    impression_counts = aggregate(
        records, [PROPERTY_ID, *attributes], {"_shown": "count(*)"}
    )
    amenity_counts = aggregate(
        fill_nulls_with_zero(amenities, flag_cols),
        ["prop_id", *flag_cols],
        {"_listed": "count(*)"},
    )
    return with_amenities(impression_counts, amenity_counts).selectExpr(
        "* EXCEPT (_shown, _listed)", "_shown * greatest(_listed, 1) AS impressions"
    )
