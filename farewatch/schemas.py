"""Fixed schemas of the stored tables and of the inputs.

Instants are UTC epoch seconds (BIGINT) unless they are inside a page payload.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Stored tables. Only token, price, currency and raw_response may be null.
STATIONS = _schema(("id", StringType(), False), ("name", StringType(), False))
ROUTES = _schema(
    ("id", LongType(), False),
    ("origin", StringType(), False),
    ("destination", StringType(), False),
)
JOURNEYS = _schema(
    ("id", LongType(), False),
    ("route", LongType(), False),
    ("departure", LongType(), False),
    ("arrival", LongType(), False),
    ("token", StringType(), True),
)
OFFERS = _schema(
    ("id", LongType(), False),
    ("date", LongType(), False),
    ("journey", LongType(), False),
    ("price", DoubleType(), True),
    ("currency", StringType(), True),
    ("raw_response", StringType(), True),
)

# Ingest alerts: one failed search or one rejected row each.
REJECTS = _schema(
    ("scope", StringType(), False),
    ("scrape_ts", LongType(), False),
    ("route", LongType(), False),
    ("travel_date", DateType(), False),
    ("page_no", IntegerType(), True),
    ("pos", IntegerType(), True),
    ("reason", StringType(), False),
    ("message", StringType(), True),
)

# Inputs.
STATION_TERMS = _schema(("seq", IntegerType(), True), ("search", StringType(), True))
LOCATION_HITS = _schema(
    ("search", StringType(), True),
    ("rank", IntegerType(), True),
    ("kind", StringType(), True),
    ("id", StringType(), True),
    ("name", StringType(), True),
)
PAIR_RULES = _schema(
    ("rule_no", IntegerType(), True),
    ("origin_name", StringType(), True),
    ("destination_name", StringType(), True),
)
HUB_RULES = _schema(
    ("rule_no", IntegerType(), True),
    ("hub", StringType(), True),
    ("excluded", ArrayType(StringType()), True),
)
SCRAPE_RUNS = _schema(("scrape_ts", LongType(), True), ("debug", BooleanType(), True))
SEARCH_PAGES = _schema(
    ("scrape_ts", LongType(), True),
    ("route", LongType(), True),
    ("travel_date", DateType(), True),
    ("page_no", IntegerType(), True),
    ("error", StringType(), True),
    ("body", StringType(), True),
    ("landed_at", TimestampType(), True),
)

# Logical stored-table name -> schema.
STORED = {
    "stations": STATIONS,
    "routes": ROUTES,
    "journeys": JOURNEYS,
    "offers": OFFERS,
    "rejects": REJECTS,
}

# Names of the tables as delivered in a table root, with their schemas.
DELIVERED = {
    "station_terms": STATION_TERMS,
    "location_hits": LOCATION_HITS,
    "station_dim": STATIONS,
    "pair_rules": PAIR_RULES,
    "hub_rules": HUB_RULES,
    "route_dim": ROUTES,
    "scrape_runs": SCRAPE_RUNS,
    "search_pages": SEARCH_PAGES,
    "journey_hist": JOURNEYS,
    "offer_hist": OFFERS,
}

# Search, page and item keys of landed results.
SEARCH_KEY = ["scrape_ts", "route", "travel_date"]
PAGE_KEY = SEARCH_KEY + ["page_no"]
ITEM_KEY = PAGE_KEY + ["pos"]
JOURNEY_KEY = ["route", "departure", "arrival"]
