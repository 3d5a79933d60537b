"""Table schemas and model feature groups for the lodging data."""

from datetime import date

VALIDATION_CUTOFF_DATE = date(2021, 7, 24)
BATCH_SIZE = 2048
EMBEDDING_DIM = 64

# MISSING replaces nulls. All out-of-vocabulary values share the UNKNOWN token's embedding.
MISSING = "MISSING"
UNKNOWN = "[UNK]"

SEARCH_LOG_SCHEMA = {
    "search_id": "bigint",
    "user_id": "bigint",
    "search_timestamp": "timestamp_ntz",
    "point_of_sale": "int",
    "geo_location_country": "int",
    "is_mobile": "int",
    "destination_id": "bigint",
    "checkin_date": "date",
    "checkout_date": "date",
    "adult_count": "int",
    "child_count": "int",
    "infant_count": "int",
    "room_count": "int",
    "sort_type": "string",
    "applied_filters": "string",
    "impressions": "string",
}

# The comma-separated fields of one impression record, in logged order.
IMPRESSION_RECORD_SCHEMA = {
    "impression_rank": "int",
    "impression_prop_id": "bigint",
    "impression_is_travel_ad": "int",
    "impression_review_rating": "int",
    "impression_review_count": "int",
    "impression_star_rating": "float",
    "impression_is_free_cancellation": "int",
    "impression_is_drr": "int",
    "impression_price_bucket": "int",
    "impression_num_clicks": "int",
    "impression_is_trans": "int",
}

# Amenity flag names as they appear in exported records. Table columns use the same names in lowercase.
AMENITY_FEATURES = (
    "AirConditioning",
    "AirportTransfer",
    "Bar",
    "FreeAirportTransportation",
    "FreeBreakfast",
    "FreeParking",
    "FreeWiFi",
    "Gym",
    "HighSpeedInternet",
    "HotTub",
    "LaundryFacility",
    "Parking",
    "PetsAllowed",
    "PrivatePool",
    "SpaServices",
    "SwimmingPool",
    "WasherDryer",
    "WiFi",
)
AMENITIES = tuple(name.lower() for name in AMENITY_FEATURES)

PROPERTY_ID = "impression_prop_id"
PROPERTY_ATTRIBUTES = (
    "impression_review_rating",
    "impression_review_count",
    "impression_star_rating",
    "impression_price_bucket",
)
PROPERTY_CATEGORICALS = (PROPERTY_ID, *PROPERTY_ATTRIBUTES)

DATE_COLUMNS = ("search_timestamp", "checkin_date", "checkout_date")
CALENDAR_FEATURES = tuple(
    f"{column}_{part}" for column in DATE_COLUMNS for part in ("month", "dayofweek")
)
MONTH_FEATURES = tuple(f"{column}_month" for column in DATE_COLUMNS)
SEARCH_CATEGORICALS = (
    "user_id",
    "point_of_sale",
    "geo_location_country",
    "destination_id",
    "sort_type",
    *CALENDAR_FEATURES,
)
FILTERS = "applied_filters"
CATEGORICALS = (*PROPERTY_CATEGORICALS, *SEARCH_CATEGORICALS, FILTERS)

# The numeric inputs of the query tower, in the order of its input vector.
SEARCH_NUMERICS = (
    "days_till_trip",
    "length_of_stay",
    "is_mobile",
    "adult_count",
    "child_count",
    "infant_count",
    "room_count",
)
NUMERICS = (*SEARCH_NUMERICS, *AMENITIES)

CLICK_LIST = "clicked_impression_prop_ids"
SAMPLING_PROBABILITY = "candidate_sampling_probability"

CANDIDATE_SCHEMA = {
    **dict.fromkeys(PROPERTY_CATEGORICALS, "string"),
    **dict.fromkeys(AMENITIES, "float"),
}
EXAMPLE_SCHEMA = {
    "search_id": "bigint",
    "search_timestamp": "timestamp_ntz",
    "impression_rank": "int",
    **dict.fromkeys((*PROPERTY_CATEGORICALS, *SEARCH_CATEGORICALS), "string"),
    FILTERS: "array<string>",
    **dict.fromkeys(NUMERICS, "float"),
    "clicked": "int",
    "impression_num_clicks": "int",
    "impression_is_trans": "int",
}
VALIDATION_EXAMPLE_SCHEMA = {**EXAMPLE_SCHEMA, CLICK_LIST: "array<bigint>"}

EMBEDDING_SCHEMA = {"feature": "string", "token": "string", "vector": "array<float>"}
DENSE_WEIGHTS_SCHEMA = {
    "tensor": "string",
    "n_rows": "int",
    "n_cols": "int",
    "weights": "array<float>",
}

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "search_log": SEARCH_LOG_SCHEMA,
    "search_log_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "amenities": {"prop_id": "bigint", **dict.fromkeys(AMENITIES, "int")},
    "record_shards": {
        "file_path": "string",
        "folder": "string",
        "file_bytes": "binary",
    },
    "id_embeddings": EMBEDDING_SCHEMA,
    "code_embeddings": EMBEDDING_SCHEMA,
    "dense_weights": DENSE_WEIGHTS_SCHEMA,
    "pretrained_vectors": {"prop_id": "bigint", "vector": "array<float>"},
    "property_vectors": {"prop_id": "bigint", "vector": "array<float>"},
    "query_vectors": {
        "query_id": "bigint",
        "search_timestamp": "timestamp_ntz",
        "destination_id": "bigint",
        "prop_id": "bigint",
        "clicked_prop_ids": "array<bigint>",
        "vector": "array<float>",
    },
    "metric_log": {
        "run_id": "bigint",
        "recipe": "string",
        "epoch": "int",
        "metric": "string",
        "metric_value": "double",
        "logged_at": "timestamp_ntz",
    },
}
