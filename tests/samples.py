"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from staymatch.operators.search_log import SearchLog
from staymatch.schema import AMENITIES, SEARCH_LOG_SCHEMA, TABLE_SCHEMAS
from staymatch.sources.tables import records_to_df

EDGE_CASE_RECORDS = [
    "",
    "1",
    "1,106,junk",
    " 2 , 101 ,0, 4.7 ,+3, 3.50 ,0,0,-2, 1 , 1 ",
    "3,p7,0,4,99999999999,n/a,0,0,NULL,2,,extra,fields",
    "4,99999999999,0,1e1,0x1,1.2.3,0,0,.5,00,0",
    ",101,0,\t4,٤,NaN,0,0,1,2147483647,-2147483648",
    "5,102,0,4,10,4,0,0,1,0.9,0",
    "6,102,0,4,10,4,0,0,1,10,0",
]


def make_impression_record(
    rank, prop_id, clicks=1, booked=0, rating="4.0", reviews=100, stars="3.5", price=2
):
    return (
        f"{rank},{prop_id},0,{rating},{reviews},{stars},1,0,{price},{clicks},{booked}"
    )


def search(search_id, timestamp, *records, **overrides):
    """Build a search log row, using defaults for unspecified columns."""
    defaults = {
        name: 1 for name, data_type in SEARCH_LOG_SCHEMA.items() if "int" in data_type
    }
    defaults |= {
        "checkin_date": date(2021, 8, 1),
        "checkout_date": date(2021, 8, 4),
        "sort_type": "DEFAULT",
    }
    required = {
        "search_id": search_id,
        "search_timestamp": timestamp and datetime.fromisoformat(timestamp),
    }
    return (
        defaults
        | required
        | {"applied_filters": None, "impressions": "|".join(records) or None}
        | overrides
    )


def make_amenity_row(prop_id, **flags):
    return {"prop_id": prop_id, **dict.fromkeys(AMENITIES, 0), **flags}


def make_search_log(spark, searches, amenities=()):
    return SearchLog(
        records_to_df(spark, searches, SEARCH_LOG_SCHEMA),
        records_to_df(spark, amenities, TABLE_SCHEMAS["amenities"]),
    )


SAMPLE_SEARCHES = [
    search(
        1,
        "2021-07-23 23:59:59",
        make_impression_record(1, 101),
        make_impression_record(2, 102, 0, rating="", reviews=0, stars="", price=5),
        make_impression_record(
            3, 103, 2, 1, rating=5, reviews=20, stars="4.0", price=1
        ),
        sort_type="PRICE LOW",
        applied_filters="WIFI|POOL",
    ),
    search(2, "2021-07-01 08:00:00", make_impression_record(1, 101, 3), sort_type=None),
    search(
        3,
        "2021-07-24 00:00:00",
        make_impression_record(1, 101, 3, reviews=103, price=5),
        make_impression_record(2, 102, 1, 1, rating="", reviews=0, stars="", price=5),
        make_impression_record(3, 104, 3, rating=3, reviews=7, stars="2.0", price=1),
    ),
    search(4, "2021-07-10 12:00:00", make_impression_record(1, 105), checkin_date=None),
    search(5, "2021-07-11 12:00:00"),
    search(6, "2021-07-12 12:00:00", "1,106,junk"),
]
SAMPLE_AMENITIES = [
    make_amenity_row(101, wifi=1),
    make_amenity_row(102, gym=1, wifi=None),
]


def generate_learnable_searches(count=3000):
    """Generate searches across 20 destinations, each with a click on one of its destination's 10 properties."""
    rng, searches = random.Random(0), []
    for search_id in range(count):
        search_date = date(2021, 7, rng.randint(1, 28))
        destination = search_id % 20
        checkin = search_date + timedelta(rng.randrange(40))
        trip = {
            "destination_id": destination,
            "checkin_date": checkin,
            "checkout_date": checkin + timedelta(2),
        }
        searches.append(
            search(
                search_id,
                str(search_date),
                make_impression_record(1, destination * 10 + rng.randrange(10)),
                **trip,
            )
        )
    return searches


def write_edge_case_tables(source_dir, target_dir):
    """Copy a data directory, adding nulls, duplicates, malformed records, tied vectors and one heavily skewed search ID."""
    rng = random.Random(1)

    def rewrite_table(name, transform):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = transform(table.to_pylist())
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            Path(target_dir, f"{name}.parquet"),
        )

    def inject_nulls(rows, *key_columns):
        return [
            {
                k: None if k not in key_columns and rng.random() < 0.03 else v
                for k, v in row.items()
            }
            for row in rows
        ]

    def inject_search_edge_cases(rows):
        skewed_rows = [
            row | {"search_id": 7, "search_timestamp": datetime(2021, 7, 26)}
            for row in rows[:60]
        ]
        edge_cases = [
            search(
                search_id,
                timestamp,
                *EDGE_CASE_RECORDS,
                sort_type=text,
                applied_filters=text and f"{text}||[UNK]|{text}|WIFI",
            )
            for search_id, text in enumerate(
                ["", " ", "Ä", "Ä", "\U0001f3e8", "￮", "[UNK]", "it's"]
            )
            for timestamp in ("2021-07-02 00:00:00.250000", "2021-07-30 00:00:00")
        ]
        return (
            inject_nulls(rows + skewed_rows, "search_id")
            + rows[:20]
            + rows[-1:] * 30
            + edge_cases
        )

    def inject_vector_edge_cases(rows):
        valid_vector = next(
            row["vector"] for row in rows if row["vector"] and len(row["vector"]) == 64
        )
        edge_cases = [
            None,
            [],
            valid_vector[:63],
            [0.0] * 64,
            valid_vector,
            valid_vector,
            [x * 300 for x in valid_vector],
        ]
        edge_cases += [
            [invalid, *valid_vector[1:]]
            for invalid in (None, float("nan"), float("inf"), float("-inf"))
        ]
        return [
            row | {"vector": vector} for row, vector in zip(rows, edge_cases)
        ] + rows[len(edge_cases) :]

    for name in TABLE_SCHEMAS:
        shutil.copyfile(
            Path(source_dir, f"{name}.parquet"), Path(target_dir, f"{name}.parquet")
        )
    rewrite_table("search_log", inject_search_edge_cases)
    rewrite_table(
        "amenities",
        lambda rows: inject_nulls(rows + rows[:8], "prop_id")
        + rows[:3]
        + SAMPLE_AMENITIES,
    )
    rewrite_table("property_vectors", inject_vector_edge_cases)
    rewrite_table(
        "query_vectors",
        lambda rows: inject_nulls(inject_vector_edge_cases(rows), "query_id"),
    )
    rewrite_table(
        "metric_log",
        lambda rows: rows
        + [row | {"run_id": row["epoch"] % 9} for row in rows]
        + rows[:9],
    )
