"""The search log, the amenities table, and the datasets derived from them."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate
from staymatch.operators.catalog import build_catalog, get_distinct_variants
from staymatch.operators.examples import (
    as_tokens,
    deduplicate_searches,
    temporal_split,
    to_examples,
    to_validation_examples,
)
from staymatch.operators.impressions import (
    impressions,
    search_features,
    explode_impressions,
    with_amenities,
)
from staymatch.operators.sampling import item_counts
from staymatch.schema import VALIDATION_CUTOFF_DATE, PROPERTY_ID


@dataclass(frozen=True)
class SearchLog:
    """Datasets derived from a search log. Each is a lazy DataFrame, so nothing is computed until an action runs."""

    searches: DataFrame
    amenities: DataFrame
    cutoff: date = VALIDATION_CUTOFF_DATE

    @cached_property
    def records(self) -> DataFrame:
        """Typed impression records parsed from the result lists, without amenities or derived features."""
        return explode_impressions(self.searches)

    @cached_property
    def impressions(self) -> DataFrame:
        return impressions(self.searches, self.amenities)

    @cached_property
    def clicks(self) -> DataFrame:
        return impressions(self.searches, self.amenities, clicked_only=True)

    @cached_property
    def validation_clicks(self) -> DataFrame:
        return temporal_split(self.clicks, self.cutoff)[1]

    @cached_property
    def train(self) -> DataFrame:
        """Training examples, one per click before the cutoff date."""
        return to_examples(temporal_split(self.clicks, self.cutoff)[0])

    @cached_property
    def train_counts(self) -> DataFrame:
        """The ``train_rows`` count for each property, with clicks aggregated before the amenities join."""
        train_clicks, _ = temporal_split(
            explode_impressions(search_features(self.searches), clicked_only=True),
            self.cutoff,
        )
        listing_counts = aggregate(
            self.amenities, ["prop_id"], {"listings": "count(*)"}
        )
        counts = as_tokens(
            with_amenities(item_counts(train_clicks), listing_counts), [PROPERTY_ID]
        )
        return counts.selectExpr(
            PROPERTY_ID, "train_rows * greatest(listings, 1) AS train_rows"
        )

    @cached_property
    def validation(self) -> DataFrame:
        """Validation examples, one per search with a click on or after the cutoff date."""
        return deduplicate_searches(to_examples(self.validation_clicks))

    @cached_property
    def validation_with_lists(self) -> DataFrame:
        """Validation examples with their ranked lists of clicked properties."""
        return to_validation_examples(self.validation_clicks)

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per property with at least one impression, whether or not it was clicked."""
        return build_catalog(get_distinct_variants(self.records), self.amenities)
