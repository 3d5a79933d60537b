"""Build training and validation examples from impressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from staymatch.functions.sql import aggregate, quoted, with_columns
from staymatch.functions.tokens import token
from staymatch.functions.vectors import is_finite
from staymatch.operators.ordering import top_k_per_group
from staymatch.schema import (
    CATEGORICALS,
    CLICK_LIST,
    VALIDATION_CUTOFF_DATE,
    EXAMPLE_SCHEMA,
    MISSING,
    NUMERICS,
    PROPERTY_ID,
)

_NUMERIC_ID = f"try_cast({PROPERTY_ID} AS bigint)"
# Ascending sort keys with nulls last: booked before unbooked and more clicks before fewer, then impression rank.
_ENGAGEMENT_SORT_KEY = (
    "struct(impression_is_trans IS NULL AS unknown, -bigint(impression_is_trans) AS booked,"
    " -bigint(impression_num_clicks) AS clicks)"
)
_RANK_SORT_KEY = "struct(impression_rank IS NULL AS unknown, impression_rank AS rank)"


def temporal_split(
    rows: DataFrame, cutoff: date = VALIDATION_CUTOFF_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before ``cutoff`` and those on or after it. Rows with a null date are dropped."""
    cutoff_expr = f"DATE '{cutoff.isoformat()}'"
    return rows.where(f"event_date < {cutoff_expr}"), rows.where(
        f"event_date >= {cutoff_expr}"
    )


def as_tokens(
    rows: DataFrame, columns: Sequence[str], missing_token: str = MISSING
) -> DataFrame:
    """Cast categorical columns to string tokens, replacing nulls with ``missing_token``. Arrays remain arrays."""
    dtypes = dict(rows.dtypes)
    return with_columns(
        rows,
        {name: token(quoted(name), dtypes[name], missing_token) for name in columns},
    )


def as_floats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to 32-bit floats, preserving nulls."""
    return with_columns(
        rows, {name: f"try_cast({quoted(name)} AS float)" for name in columns}
    )


def cast_model_inputs(rows: DataFrame) -> DataFrame:
    """Cast the categorical and numeric model inputs present in ``rows``, leaving other columns unchanged."""
    input_columns = set(rows.columns)
    tokenized_df = as_tokens(
        rows, [name for name in CATEGORICALS if name in input_columns]
    )
    return as_floats(tokenized_df, [name for name in NUMERICS if name in input_columns])


def to_examples(clicks: DataFrame) -> DataFrame:
    """Build one example per clicked impression."""
    return cast_model_inputs(clicks.selectExpr(*EXAMPLE_SCHEMA))


def filter_finite_numerics(
    rows: DataFrame, numerics: Sequence[str] = NUMERICS
) -> DataFrame:
    """Keep rows whose numeric features are all non-null and finite, so that a tower can embed them."""
    return rows.where(
        " AND ".join(is_finite(quoted(name)) for name in numerics) or "true"
    )


def deduplicate_searches(examples: DataFrame) -> DataFrame:
    """Keep the highest-engagement click at the latest timestamp of each search.

    The remaining columns break ties, so the result does not depend on input order.
    """
    order_by = [
        "search_timestamp DESC NULLS LAST",
        "impression_is_trans DESC NULLS LAST",
        "impression_num_clicks DESC NULLS LAST",
        *(
            f"{key} NULLS LAST"
            for key in ("impression_rank", _NUMERIC_ID, *CATEGORICALS, *NUMERICS)
        ),
    ]
    return top_k_per_group(examples, ["search_id"], order_by)


def count_clicks_per_search(
    clicks: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Aggregate each search's distinct clicks and their counts into ``tallies``, sorted by engagement and rank.

    Duplicates are counted before ``collect_list``, so the array stays small even for a search logged a million
    times. ``previous_counts`` is an earlier result to merge the new clicks into.
    """
    keys = ["engagement", "shown_at", "prop_id"]
    entries_df = clicks.selectExpr(
        "search_id",
        f"{_ENGAGEMENT_SORT_KEY} AS engagement",
        f"{_RANK_SORT_KEY} AS shown_at",
        f"{_NUMERIC_ID} AS prop_id",
        "1L AS n",
    )
    if previous_counts is not None:
        entries_df = entries_df.unionByName(
            previous_counts.selectExpr("search_id", "inline(tallies)")
        )
    counts_df = aggregate(entries_df, ["search_id", *keys], {"n": "sum(n)"})
    collect_expr = (
        f"collect_list(struct({', '.join(keys)}, n)) FILTER (WHERE prop_id IS NOT NULL)"
    )
    return aggregate(
        counts_df, ["search_id"], {"tallies": f"sort_array({collect_expr})"}
    )


def _clicked_ids(counts_expr: str) -> str:
    return f"flatten(transform({counts_expr}, tally -> array_repeat(tally.prop_id, int(tally.n))))"


def with_click_list(rows: DataFrame) -> DataFrame:
    """Replace ``tallies`` with the expanded, ranked array of clicked property ids."""
    return rows.selectExpr(
        "* EXCEPT (tallies)", f"{_clicked_ids('tallies')} AS {CLICK_LIST}"
    )


def to_validation_examples(clicks: DataFrame) -> DataFrame:
    """Build one example per search, with the ranked array of all its clicked property ids."""
    return with_click_list(
        deduplicate_searches(to_examples(clicks)).join(
            count_clicks_per_search(clicks), "search_id", "left"
        )
    )


def with_running_click_list(clicks: DataFrame, click_counts: DataFrame) -> DataFrame:
    """Add to each click the ranked property ids clicked in the same search with equal or higher engagement."""
    running_counts_expr = (
        f"filter(tallies, tally -> tally.engagement <= {_ENGAGEMENT_SORT_KEY})"
    )
    return clicks.join(click_counts, "search_id").selectExpr(
        "* EXCEPT (tallies)", f"{_clicked_ids(running_counts_expr)} AS {CLICK_LIST}"
    )
