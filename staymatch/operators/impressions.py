"""Parse the raw search log into one typed row per property impression.

Every step is a projection, a generator or a left join, so all of them also support streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staymatch.functions.parsing import (
    parse_number_lenient,
    parse_pipe_list,
    split_once,
)
from staymatch.functions.sql import alias_expressions, quoted, with_columns
from staymatch.schema import (
    CALENDAR_FEATURES,
    DATE_COLUMNS,
    FILTERS,
    PROPERTY_ID,
    IMPRESSION_RECORD_SCHEMA,
)

_CLICKS = "impression_num_clicks"


def with_calendar(rows: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Add ``<column>_month`` and ``<column>_dayofweek`` (Sunday is 1) for each date or timestamp column."""
    date_parts = {
        f"{column}_{part}": f"{part}({quoted(column)})"
        for column in columns
        for part in ("month", "dayofweek")
    }
    return with_columns(rows, date_parts)


def with_trip(searches: DataFrame, trip_date_col: str = "checkout_date") -> DataFrame:
    """Add the days from the search to ``trip_date_col`` and the length of stay. Negative durations are kept."""
    duration_exprs = {
        "days_till_trip": f"datediff({quoted(trip_date_col)}, event_date)",
        "length_of_stay": "datediff(checkout_date, checkin_date)",
    }
    return with_columns(searches, duration_exprs)


def search_features(search_log: DataFrame) -> DataFrame:
    """Derive the search-level columns: event date, filter list, and calendar and trip features."""
    searches_df = with_columns(
        search_log,
        {
            "event_date": "try_cast(search_timestamp AS date)",
            FILTERS: parse_pipe_list(FILTERS),
        },
    )
    return with_trip(with_calendar(searches_df))


def explode_impressions(
    search_log: DataFrame,
    schema: Mapping[str, str] = IMPRESSION_RECORD_SCHEMA,
    clicked_only: bool = False,
) -> DataFrame:
    """Explode each search that has a check-in date into one row per impression record.

    ``schema`` gives the names and types of a record's comma-separated fields; ``field_count`` is the actual count.
    Missing and malformed fields are null. Spark parses only the fields that are used downstream.
    """
    field_exprs = {
        name: (
            f"get(_fields, {position})"
            if dtype == "string"
            else parse_number_lenient(f"get(_fields, {position})", dtype)
        )
        for position, (name, dtype) in enumerate(schema.items())
    }
    records_df = search_log.where("checkin_date IS NOT NULL").selectExpr(
        "* EXCEPT (impressions)",
        f"explode({parse_pipe_list('impressions')}) AS _record",
    )
    if clicked_only:
        # Most records have a literal 0 as their click count and can be filtered out before splitting.
        prefix_expr = (
            f"substring_index(_record, ',', {list(schema).index(_CLICKS) + 1})"
        )
        records_df = records_df.where(f"NOT endswith({prefix_expr}, ',0')")
    split_df = records_df.selectExpr(
        "* EXCEPT (_record)", f"{split_once('_record', ',')} AS _fields"
    )
    parsed_df = split_df.selectExpr(
        "* EXCEPT (_fields)",
        *alias_expressions(field_exprs),
        "size(_fields) AS field_count",
    )
    return parsed_df.where(f"{_CLICKS} > 0") if clicked_only else parsed_df


def with_click_label(records: DataFrame) -> DataFrame:
    """Add ``clicked``: 1 for a positive click count, otherwise 0."""
    return with_columns(records, {"clicked": f"IF({_CLICKS} > 0, 1, 0)"})


def flag_columns(amenities: DataFrame) -> list[str]:
    """Return the non-key columns of an amenities table."""
    return [name for name in amenities.columns if name != "prop_id"]


def fill_nulls_with_zero(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in ``columns`` with 0."""
    return with_columns(
        rows, {name: f"coalesce({quoted(name)}, 0)" for name in columns}
    )


def with_amenities(records: DataFrame, amenities: DataFrame) -> DataFrame:
    """Left join each property's amenity flags, defaulting to 0. Duplicate keys in ``amenities`` duplicate rows.

    Spark broadcasts ``amenities`` while its files are small; otherwise, adaptive execution splits the shuffle
    partitions skewed by popular properties. Vector columns are joined too, and stay null when missing.
    """
    joined_df = records.join(
        amenities.withColumnRenamed("prop_id", PROPERTY_ID), PROPERTY_ID, "left"
    )
    dtypes = dict(amenities.dtypes)
    return fill_nulls_with_zero(
        joined_df,
        [
            name
            for name in flag_columns(amenities)
            if not dtypes[name].startswith("array")
        ],
    )


def impressions(
    search_log: DataFrame,
    amenities: DataFrame,
    schema: Mapping[str, str] = IMPRESSION_RECORD_SCHEMA,
    clicked_only: bool = False,
) -> DataFrame:
    """Parse the search log into impressions with amenities, click label, calendar and trip features."""
    records_df = with_click_label(
        explode_impressions(search_features(search_log), schema, clicked_only)
    )
    log_columns = [
        name for name in search_log.columns if name not in ("impressions", "event_date")
    ]
    derived_columns = [
        "clicked",
        *CALENDAR_FEATURES,
        "days_till_trip",
        "length_of_stay",
    ]
    columns = [
        *log_columns,
        "event_date",
        *schema,
        *flag_columns(amenities),
        *derived_columns,
    ]
    return with_amenities(records_df, amenities).selectExpr(*map(quoted, columns))
