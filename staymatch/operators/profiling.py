"""Data profiling: missing values, moments, rows dropped in preprocessing, and drift between datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staymatch.functions.sql import (
    aggregate,
    union_with_label,
    literal,
    alias_expressions,
    quoted,
    stack_records,
    summarize,
)
from staymatch.operators.impressions import explode_impressions
from staymatch.operators.vocabulary import explode_feature_values
from staymatch.schema import (
    PROPERTY_ATTRIBUTES,
    CATEGORICALS,
    MISSING,
    NUMERICS,
    PROPERTY_ID,
    IMPRESSION_RECORD_SCHEMA,
)
from staymatch.sources.tables import records_to_df


def null_fractions(rows: DataFrame) -> DataFrame:
    """Return one row with the fraction of nulls in each column. NaN counts as null."""
    fraction_aggs = {}
    for name, dtype in rows.dtypes:
        is_missing = f"{quoted(name)} IS NULL" + (
            f" OR isnan({quoted(name)})" if dtype in ("float", "double") else ""
        )
        fraction_aggs[name] = f"try_divide(sum(int({is_missing})), count(*))"
    return aggregate(rows, [], fraction_aggs)


def compute_moments(
    rows: DataFrame, columns: Sequence[str] = NUMERICS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n``, ``mean`` and population ``variance`` of non-null values per group and ``feature``."""
    summaries = (
        {
            "feature": literal(name),
            "n": f"count({quoted(name)})",
            "mean": f"avg({quoted(name)})",
            "variance": f"var_pop({quoted(name)})",
        }
        for name in columns
    )
    return summarize(rows, by, summaries)


def profile_log_quality(search_log: DataFrame, amenities: DataFrame) -> DataFrame:
    """Count, per day, searches dropped in preprocessing and records that are malformed, unmatched or duplicated by the join."""
    searches_df = search_log.selectExpr(
        "date(search_timestamp) AS event_date",
        "search_id",
        "checkin_date",
        "impressions",
    )
    search_aggs = {
        "log_rows": "count(*)",
        "searches": "count(DISTINCT search_id)",
        "no_checkin": "count_if(checkin_date IS NULL)",
        "no_impressions": "count_if(checkin_date IS NOT NULL AND coalesce(impressions = '', true))",
    }
    impression_counts_df = aggregate(
        explode_impressions(searches_df),
        ["event_date", PROPERTY_ID],
        {
            "shown": "count(*)",
            "misshapen": f"count_if(field_count <> {len(IMPRESSION_RECORD_SCHEMA)})",
        },
    )
    amenity_key_counts_df = aggregate(
        amenities.withColumnRenamed("prop_id", PROPERTY_ID),
        [PROPERTY_ID],
        {"listed": "count(*)"},
    )
    record_aggs = {
        "records": "sum(shown)",
        "wrong_width": "sum(misshapen)",
        "no_property": f"sum(IF({PROPERTY_ID} IS NULL, shown, 0))",
        "no_amenities": f"sum(IF({PROPERTY_ID} IS NOT NULL AND listed IS NULL, shown, 0))",
        "extra_rows": "sum(shown * (listed - 1))",
    }
    search_stats_df = aggregate(searches_df, ["event_date"], search_aggs)
    record_stats_df = aggregate(
        impression_counts_df.join(amenity_key_counts_df, PROPERTY_ID, "left"),
        ["event_date"],
        record_aggs,
    )
    total_aggs = {
        name: f"coalesce(sum({name}), 0)" for name in (*search_aggs, *record_aggs)
    }
    return aggregate(
        search_stats_df.unionByName(record_stats_df, allowMissingColumns=True),
        ["event_date"],
        total_aggs,
    )


def split_sizes(clicks: DataFrame) -> DataFrame:
    """Compute the train and validation sizes of the temporal split, using each date with clicks as the ``cutoff``.

    A single pass finds the first and last date of every search and property. Running sums over the daily
    aggregates, which are bounded by the number of dates, then give the sizes for all cutoffs at once.
    """
    date_ranges_df = clicks.sparkSession.sql(
        f"""
        SELECT CASE 0 WHEN grouping(search_id) THEN 'search' WHEN grouping({PROPERTY_ID}) THEN 'property'
                      ELSE 'day' END AS unit,
               min(day) AS first_day, max(day) AS last_day, count(*) AS clicks
        FROM (SELECT *, event_date AS day FROM {{clicks}} WHERE event_date IS NOT NULL)
        GROUP BY GROUPING SETS (search_id, {PROPERTY_ID}, event_date)
        """,
        clicks=clicks,
    )
    boundaries_expr = stack_records(
        [
            {"cutoff": "first_day", "begins": "true"},
            {"cutoff": "last_day", "begins": "false"},
        ]
    )
    daily_aggs = {
        "clicks": "sum(IF(unit = 'day' AND begins, clicks, 0))",
        "properties": "count_if(unit = 'property' AND begins)",
        "begun": "count_if(unit = 'search' AND begins)",
        "ended": "count_if(unit = 'search' AND NOT begins)",
    }
    daily_df = aggregate(
        date_ranges_df.selectExpr("unit", "clicks", boundaries_expr),
        ["cutoff"],
        daily_aggs,
    )
    train_window = (
        "OVER (ORDER BY cutoff ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    validation_window = (
        "OVER (ORDER BY cutoff ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    size_exprs = {
        "train_rows": f"coalesce(sum(clicks) {train_window}, 0)",
        "train_properties": f"coalesce(sum(properties) {train_window}, 0)",
        "validation_clicks": f"sum(clicks) {validation_window}",
        "validation_searches": f"sum(ended) {validation_window}",
        "shared_searches": f"coalesce(sum(begun - ended) {train_window}, 0)",
    }
    return daily_df.selectExpr("cutoff", *alias_expressions(size_exprs))


def compute_vocabulary_coverage(
    datasets: Mapping[str, DataFrame],
    vocabulary: DataFrame,
    features: Sequence[str] = CATEGORICALS,
) -> DataFrame:
    """Count out-of-vocabulary values per dataset and feature, matching on whole values."""
    dataset_features = {
        name: [feature for feature in features if feature in df.columns]
        for name, df in datasets.items()
    }
    values_df = union_with_label(
        "dataset",
        **{
            name: explode_feature_values(df, dataset_features[name])
            for name, df in datasets.items()
        },
    )
    token_counts_df = aggregate(
        values_df, ["dataset", "feature", "token"], {"uses": "count(*)"}
    )
    joined_df = token_counts_df.join(
        vocabulary.selectExpr("feature", "token", "true AS known"),
        ["feature", "token"],
        "left",
    )
    zero_counts_df = records_to_df(
        vocabulary.sparkSession,
        [
            {"dataset": name, "feature": feature, "uses": 0, "known": True}
            for name in dataset_features
            for feature in dataset_features[name]
        ],
        {
            "dataset": "string",
            "feature": "string",
            "token": "string",
            "uses": "bigint",
            "known": "boolean",
        },
    )
    coverage_aggs = {
        "lookups": "sum(uses)",
        "unknown_lookups": "sum(IF(known, 0, uses))",
        "unknown_values": "count_if(known IS NULL)",
    }
    return aggregate(
        joined_df.unionByName(zero_counts_df), ["dataset", "feature"], coverage_aggs
    ).selectExpr("*", "try_divide(unknown_lookups, lookups) AS unknown_share")


def serving_skew(
    examples: DataFrame,
    catalog: DataFrame,
    features: Sequence[str] = PROPERTY_ATTRIBUTES,
) -> DataFrame:
    """Measure training-serving skew per feature: how often and by how much example values differ from the catalogue's."""
    example_counts_df = aggregate(examples, [PROPERTY_ID, *features], {"n": "count(*)"})
    serving_df = catalog.selectExpr(
        PROPERTY_ID, f"struct({', '.join(map(quoted, features))}) AS served"
    )
    summaries = []
    for name in features:
        string_exprs = (quoted(name), f"served.{quoted(name)}")
        training_expr, serving_expr = (
            f"try_cast(nullif({expr}, {literal(MISSING)}) AS double)"
            for expr in string_exprs
        )
        abs_diff_expr = f"abs({training_expr} - {serving_expr})"
        summaries.append(
            {
                "feature": literal(name),
                "examples": "coalesce(sum(n), 0)",
                "text_differs": f"coalesce(sum(IF({' = '.join(string_exprs)}, 0, n)), 0)",
                "value_differs": f"coalesce(sum(IF({training_expr} <=> {serving_expr}, 0, n)), 0)",
                "mean_gap": f"try_divide(sum(n * {abs_diff_expr}), sum(IF({abs_diff_expr} IS NULL, 0, n)))",
            }
        )
    return summarize(example_counts_df.join(serving_df, PROPERTY_ID), [], summaries)
