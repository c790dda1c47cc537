"""Reference SQL (DuckDB dialect) for the landed-page and history jobs.

``ITEMS`` restates the search loop over ``search_pages`` with DuckDB's JSON
functions: first copy of each page, one item per journey, endpoints, the late
flag against 20:15 Berlin time, the stop page and the first fatal item.
"""

ITEMS = """
pages AS (
  SELECT scrape_ts, route, travel_date, page_no, error, body FROM (
    SELECT *, row_number() OVER (PARTITION BY scrape_ts, route, travel_date, page_no ORDER BY landed_at) AS rn
    FROM search_pages
  ) WHERE rn = 1
),
parsed AS (
  SELECT *,
    CASE WHEN error IS NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.journeys') = 'ARRAY'
         THEN json_extract(body, '$.journeys') END AS js,
    CASE WHEN error IS NOT NULL THEN 'error' WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'invalid_json' WHEN json_type(body, '$.journeys') IS DISTINCT FROM 'ARRAY' THEN 'no_journeys'
    END AS body_state
  FROM pages
),
raw_items AS (
  SELECT scrape_ts, route, travel_date, page_no, error, body_state, true AS failed, NULL::INT AS pos, NULL::JSON AS j
  FROM parsed WHERE js IS NULL
  UNION ALL
  SELECT scrape_ts, route, travel_date, page_no, error, body_state, false, pos::INT, json_extract(js, '$[' || pos || ']')
  FROM (SELECT *, unnest(generate_series(0, json_array_length(js)::BIGINT - 1)) AS pos FROM parsed WHERE js IS NOT NULL)
),
ends AS (
  SELECT *,
    json_array_length(j, '$.legs')::INT AS n_legs,
    json_extract(j, '$.legs[*]') AS legs,
    floor(epoch(try_cast(json_extract_string(j, '$.legs[0].plannedDeparture') AS TIMESTAMPTZ)))::BIGINT AS departure,
    json_extract_string(j, '$.legs[#-1].plannedArrival') AS arr_text,
    floor(epoch(try_cast(json_extract_string(j, '$.legs[#-1].plannedArrival') AS TIMESTAMPTZ)))::BIGINT AS arrival,
    epoch(timezone('Europe/Berlin', travel_date + TIME '20:15:00'))::BIGINT AS cutoff,
    page_no * 1000000 + coalesce(pos, -1) + 1 AS ord
  FROM raw_items
),
flags AS (
  SELECT *, NOT failed AND NOT coalesce(arrival < cutoff, false) AS late,
    list_filter(legs, lambda l: coalesce(json_extract_string(l, '$.walking'), 'false') <> 'true') AS rides
  FROM ends
),
fatal AS (
  SELECT *,
    CASE WHEN failed THEN 'page_failed'
         WHEN coalesce(n_legs, 0) = 0 THEN 'empty_legs'
         WHEN arr_text IS NULL THEN 'null_arrival'
         WHEN NOT late AND len(list_filter(rides, lambda l: json_extract(l, '$.origin') IS NULL OR json_type(l, '$.origin') = 'NULL'
                                     OR json_extract(l, '$.destination') IS NULL OR json_type(l, '$.destination') = 'NULL')) > 0
         THEN 'missing_station' END AS fatal_reason,
    min(CASE WHEN late THEN page_no END) OVER (PARTITION BY scrape_ts, route, travel_date) AS stop_page
  FROM flags
),
scoped AS (
  SELECT *, stop_page IS NULL OR page_no <= stop_page AS in_scope FROM fatal
),
items AS (
  SELECT *,
    min(CASE WHEN fatal_reason IS NOT NULL AND in_scope THEN ord END) OVER (PARTITION BY scrape_ts, route, travel_date) AS first_fatal,
    min(CASE WHEN fatal_reason IS NOT NULL THEN ord END) OVER (PARTITION BY scrape_ts, route, travel_date) AS first_fatal_any
  FROM scoped
),
assessed AS (
  SELECT *,
    in_scope AND (first_fatal IS NULL OR ord < first_fatal) AND NOT failed AND NOT late AS kept,
    in_scope AND (first_fatal IS NULL OR ord < first_fatal) AND NOT failed AND NOT late AND departure IS NOT NULL AS accepted,
    fatal_reason IS NOT NULL AND in_scope AND ord = first_fatal AS is_first_fatal
  FROM items
),
candidates AS (
  SELECT scrape_ts, route, travel_date, page_no, pos, departure, arrival, scrape_ts AS date,
    json_extract(j, '$.price.amount')::DOUBLE AS price, json_extract_string(j, '$.price.currency') AS currency,
    json_extract_string(j, '$.refreshToken') AS token
  FROM assessed WHERE accepted
)"""

KEY = "scrape_ts, route, travel_date, page_no, pos"

JOURNEY_ENDPOINTS_SQL = f"WITH {ITEMS} SELECT {KEY}, departure, arrival, n_legs FROM assessed WHERE NOT failed"

ABORT_ON_INVALID_SQL = f"""
WITH {ITEMS} SELECT {KEY} FROM assessed WHERE NOT failed AND (first_fatal_any IS NULL OR ord < first_fatal_any)
"""

PAGING_STOP_SQL = f"WITH {ITEMS} SELECT {KEY}, late FROM assessed WHERE NOT failed AND in_scope"

ARRIVAL_CUTOFF_SQL = f"WITH {ITEMS} SELECT {KEY}, arrival, cutoff FROM assessed WHERE NOT failed AND NOT late"

SLIM_LEGS_SQL = f"""
WITH {ITEMS}
SELECT {KEY}, len(rides)::INT AS n_rides,
  list_transform(rides, lambda l: json_extract_string(l, '$.origin.id'))
  || CASE WHEN len(rides) > 0 THEN [json_extract_string(rides[-1], '$.destination.id')] ELSE []::VARCHAR[] END
  AS ride_station_ids
FROM assessed WHERE NOT failed
"""

INGEST_REJECTS_SQL = f"""
WITH {ITEMS}
SELECT 'search' AS scope, {KEY}, fatal_reason AS reason,
  substr(CASE fatal_reason
    WHEN 'page_failed' THEN coalesce(error, CASE body_state WHEN 'no_body' THEN 'page has no body'
                                                WHEN 'invalid_json' THEN 'page body is not valid JSON'
                                                WHEN 'no_journeys' THEN 'page body has no journeys array' END)
    WHEN 'empty_legs' THEN 'journey has no legs'
    WHEN 'null_arrival' THEN 'final leg has no planned arrival'
    WHEN 'missing_station' THEN 'ride leg without origin or destination' END, 1, 1800) AS message
FROM assessed WHERE is_first_fatal
UNION ALL
SELECT 'row', {KEY}, 'bad_departure', 'first leg has no parseable planned departure'
FROM assessed WHERE kept AND departure IS NULL
"""

REJECT_BREAKDOWN_SQL = f"""
SELECT scrape_ts, route, scope, reason, count(*) AS n_rejects FROM ({INGEST_REJECTS_SQL}) GROUP BY ALL
"""

SEARCH_PAGE_DEPTH_SQL = f"""
WITH {ITEMS},
landed AS (SELECT scrape_ts, route, travel_date, count(DISTINCT page_no) AS n_landed FROM search_pages GROUP BY ALL),
stops AS (SELECT scrape_ts, route, travel_date, min(stop_page) AS stop_page FROM assessed GROUP BY ALL)
SELECT l.route, coalesce(s.stop_page + 1, l.n_landed) AS depth, count(*) AS n_searches
FROM landed l LEFT JOIN stops s USING (scrape_ts, route, travel_date) GROUP BY ALL
"""

DUPLICATE_PAGES_SQL = """
SELECT scrape_ts, route, travel_date, page_no, count(*) AS n_copies, count(DISTINCT landed_at) AS n_landings,
  count(DISTINCT (coalesce(error, '<null>'), error IS NULL, coalesce(body, '<null>'), body IS NULL)) = 1 AS same_content,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM search_pages GROUP BY ALL HAVING count(*) > 1
"""

LATE_LANDINGS_SQL = """
SELECT * FROM (
  SELECT scrape_ts, route, travel_date, floor((epoch(min(landed_at)) - scrape_ts) / 3600)::BIGINT AS delay_h,
         count(DISTINCT page_no) AS n_pages
  FROM search_pages GROUP BY scrape_ts, route, travel_date
) WHERE delay_h >= 24
"""

FIRST_PER_JOURNEY = f"""
firsts AS (
  SELECT route, departure, arrival,
    arg_min_null(token, (scrape_ts, travel_date, page_no, pos)) AS token,
    min((scrape_ts, route, travel_date, page_no, pos)) AS first_ord
  FROM candidates GROUP BY route, departure, arrival
),
new_journeys AS (
  SELECT f.* FROM firsts f WHERE NOT EXISTS (
    SELECT 1 FROM journey_hist h WHERE h.route = f.route AND h.departure = f.departure AND h.arrival = f.arrival)
),
numbered AS (
  SELECT (SELECT coalesce(max(id), 0) FROM journey_hist) + row_number() OVER (ORDER BY first_ord) AS id, *
  FROM new_journeys
),
all_journeys AS (
  SELECT id, route, departure, arrival FROM journey_hist UNION ALL SELECT id, route, departure, arrival FROM numbered
),
resolved AS (SELECT c.*, a.id AS journey FROM candidates c JOIN all_journeys a USING (route, departure, arrival)),
first_offers AS (
  SELECT journey, date, arg_min(route, (scrape_ts, route, travel_date, page_no, pos)) AS route,
    arg_min(departure, (scrape_ts, route, travel_date, page_no, pos)) AS departure,
    arg_min(arrival, (scrape_ts, route, travel_date, page_no, pos)) AS arrival,
    arg_min_null(struct_pack(price := price, currency := currency), (scrape_ts, route, travel_date, page_no, pos)) AS pc
  FROM resolved GROUP BY journey, date
),
new_offers AS (
  SELECT f.journey, f.date, f.route, f.departure, f.arrival, f.pc.price AS price, f.pc.currency AS currency
  FROM first_offers f WHERE NOT EXISTS (SELECT 1 FROM offer_hist o WHERE o.journey = f.journey AND o.date = f.date)
)"""

INSERT_JOURNEYS_SQL = f"WITH {ITEMS}, {FIRST_PER_JOURNEY} SELECT route, departure, arrival, token FROM new_journeys"

ASSIGN_IDS_SQL = f"WITH {ITEMS}, {FIRST_PER_JOURNEY} SELECT id, route, departure, arrival FROM numbered"

RESOLVE_JOURNEY_IDS_SQL = f"WITH {ITEMS}, {FIRST_PER_JOURNEY} SELECT {KEY}, journey FROM resolved"

INSERT_OFFERS_SQL = f"WITH {ITEMS}, {FIRST_PER_JOURNEY} SELECT journey, date, price, currency FROM new_offers"

DAILY_FARE_INGEST_SQL = f"""
WITH {ITEMS}, {FIRST_PER_JOURNEY}
SELECT route, departure, arrival, date, price, currency, journey IN (SELECT id FROM numbered) AS new_journey
FROM new_offers
"""

ALL_FARES = f"""all_fares AS (
  SELECT * FROM (
    SELECT route, departure, arrival, date, price, currency FROM offer_hist o JOIN journey_hist j ON o.journey = j.id
    UNION ALL SELECT route, departure, arrival, date, price, currency FROM ({DAILY_FARE_INGEST_SQL})
  ) WHERE price > 0 AND currency IS NOT NULL
)"""

# Each step between neighbouring fares of a journey is joined to every pair of runs it spans.
JOURNEY_PRICE_INDEX_SQL = f"""
WITH {ALL_FARES},
dates AS (SELECT DISTINCT route, departure, arrival, currency, date FROM all_fares),
neighbours AS (
  SELECT *, lag(date) OVER (PARTITION BY route, departure, arrival, currency ORDER BY date) AS since FROM dates
),
steps AS (
  SELECT n.route, n.currency, n.since AS a, n.date AS b, ln(y.price / x.price) / (n.date - n.since) AS rate
  FROM neighbours n
  JOIN all_fares x ON (x.route, x.departure, x.arrival, x.currency, x.date) = (n.route, n.departure, n.arrival, n.currency, n.since)
  JOIN all_fares y ON (y.route, y.departure, y.arrival, y.currency, y.date) = (n.route, n.departure, n.arrival, n.currency, n.date)
),
runs AS (
  SELECT route, currency, date, lag(date) OVER (PARTITION BY route, currency ORDER BY date) AS p
  FROM (SELECT DISTINCT route, currency, date FROM all_fares)
),
moves AS (
  SELECT r.route, r.currency, r.date, count(s.rate) AS n_journeys, coalesce(any_value(r.date - r.p) * avg(s.rate), 0) AS growth
  FROM runs r LEFT JOIN steps s ON s.route = r.route AND s.currency = r.currency AND s.a <= r.p AND s.b >= r.date
  GROUP BY ALL
)
SELECT route, currency, date, n_journeys,
       100 * exp(sum(growth) OVER (PARTITION BY route, currency ORDER BY date)) AS index_value
FROM moves
"""

BUY_OR_WAIT_BACKTEST_SQL = f"""
WITH {ALL_FARES},
numbered AS (SELECT *, row_number() OVER () AS n FROM all_fares),
pairs AS (
  SELECT x.n, any_value(x.route) AS route, any_value(x.currency) AS currency, any_value(x.price) AS price,
         any_value(floor((x.departure - x.date) / 86400.0)::BIGINT) AS days_in_advance,
         min(y.price) AS best, arg_max(y.price, (y.date, y.price)) AS last
  FROM numbered x JOIN numbered y
    ON (x.route, x.departure, x.arrival, x.currency) = (y.route, y.departure, y.arrival, y.currency) AND y.date > x.date
  GROUP BY x.n
)
SELECT route, currency, days_in_advance, count(*) AS n_obs, count(*) FILTER (best < price) AS n_cheaper_later,
       avg(best / price - 1) AS avg_best_change, avg(last / price - 1) AS avg_last_change
FROM pairs GROUP BY ALL
"""

DEBUG_ROUTE_PROBE_SQL = f"""
WITH {ITEMS.replace("FROM search_pages", "FROM search_pages WHERE route = 1 AND scrape_ts IN (SELECT scrape_ts FROM scrape_runs WHERE debug)")}
SELECT route, departure, arrival, scrape_ts,
  arg_min_null(price, (travel_date, page_no, pos)) AS price, arg_min_null(currency, (travel_date, page_no, pos)) AS currency
FROM candidates GROUP BY route, departure, arrival, scrape_ts
"""

REPLAYED_SEARCH_GAPS_SQL = f"""
WITH {ITEMS.replace("FROM search_pages", "FROM search_pages WHERE scrape_ts IN (SELECT date FROM offer_hist)")},
keys AS (SELECT DISTINCT scrape_ts, route, departure, arrival FROM candidates),
known AS (SELECT k.*, h.id AS journey FROM keys k LEFT JOIN journey_hist h USING (route, departure, arrival))
SELECT scrape_ts, route, departure, arrival, journey IS NOT NULL AS journey_known FROM known
WHERE NOT EXISTS (SELECT 1 FROM offer_hist o WHERE o.journey = known.journey AND o.date = known.scrape_ts)
"""

ALL_OFFERS = """
all_offers AS (
  SELECT j.route, j.departure, j.arrival, o.date, o.price, o.currency
  FROM offer_hist o JOIN journey_hist j ON o.journey = j.id
  UNION ALL
  SELECT route, departure, arrival, date, price, currency FROM new_offers
)"""

STREAM_LATEST_PRICES_SQL = f"""
WITH {ITEMS}, {FIRST_PER_JOURNEY}, {ALL_OFFERS}
SELECT route, departure, arrival, max(date) AS latest_date, arg_max(price, date) AS latest_price,
       arg_max_null(currency, date) AS currency, count(*) AS n_obs
FROM all_offers WHERE price IS NOT NULL GROUP BY route, departure, arrival
"""

SPLIT_TICKET_SAVINGS_SQL = f"""
WITH fares AS (
  SELECT f.*, r.origin, r.destination
  FROM ({STREAM_LATEST_PRICES_SQL}) f JOIN (SELECT DISTINCT * FROM route_dim) r ON f.route = r.id
  WHERE f.currency IS NOT NULL
),
splits AS (
  SELECT t.route, t.departure, t.arrival, t.currency, t.latest_price AS price, a.destination AS via,
         round(a.latest_price + b.latest_price, 2) AS split_price
  FROM fares t
  JOIN fares a ON a.origin = t.origin AND a.currency = t.currency AND a.departure >= t.departure
  JOIN fares b ON b.origin = a.destination AND b.destination = t.destination AND b.currency = t.currency
              AND b.departure >= a.arrival + 600 AND b.arrival <= t.arrival
  WHERE a.destination NOT IN (t.origin, t.destination)
)
SELECT route, departure, arrival, currency, price, min(split_price) AS split_price,
       round(price - min(split_price), 2) AS saving, arg_min(via, (split_price, via)) AS via, count(*) AS n_splits
FROM splits WHERE split_price < price GROUP BY route, departure, arrival, currency, price
"""

# The tree's full keys look like $.journeys[0].legs[1].origin.
PAYLOAD_FIELD_DRIFT_SQL = """
WITH bodies AS (
  SELECT scrape_ts, route, travel_date, page_no, CAST(body AS JSON) AS body
  FROM search_pages WHERE error IS NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (
  SELECT b.scrape_ts, b.route, b.travel_date, b.page_no,
         regexp_replace(replace(substr(t.fullkey, 3), '"', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
         CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM bodies b, json_tree(b.body) t WHERE t.fullkey <> '$'
)
SELECT path, type, count(DISTINCT (scrape_ts, route, travel_date, page_no)) AS n_pages,
       min(scrape_ts) AS first_run, max(scrape_ts) AS last_run
FROM fields GROUP BY path, type
"""

STREAM_PRICE_DROP_ALERTS_SQL = f"""
WITH {ITEMS}, {FIRST_PER_JOURNEY}, {ALL_OFFERS},
marked AS (
  SELECT *, min(price) OVER (PARTITION BY route, departure, arrival ORDER BY date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM all_offers WHERE price IS NOT NULL
)
SELECT route, departure, arrival, date, price, prev_min, prev_min - price AS drop
FROM marked WHERE prev_min IS NOT NULL AND price < prev_min
"""

STREAM_RUN_PROGRESS_SQL = """
SELECT scrape_ts, count(DISTINCT (route, travel_date)) AS n_searches,
  count(DISTINCT (route, travel_date, page_no)) AS n_pages,
  count(DISTINCT CASE WHEN error IS NOT NULL OR body IS NULL OR NOT json_valid(body) THEN (route, travel_date, page_no) END)
    AS n_error_pages,
  max(landed_at) AS last_landed
FROM search_pages GROUP BY scrape_ts
"""

STREAM_LANDING_WINDOWS_SQL = """
SELECT date_trunc('hour', landed_at) AS window_start, route, count(*) AS n_rows, count(error) AS n_failed
FROM search_pages GROUP BY ALL
"""

RUN_HEALTH_SQL = f"""
WITH {ITEMS},
cal AS (
  SELECT scrape_ts, count(*) AS n_planned FROM (
    SELECT r.scrape_ts FROM scrape_runs r, route_dim d, range(24) o WHERE NOT r.debug
    UNION ALL SELECT scrape_ts FROM scrape_runs WHERE debug
  ) GROUP BY scrape_ts
),
landed AS (
  SELECT scrape_ts, count(DISTINCT (route, travel_date)) AS n_landed, count(DISTINCT (route, travel_date, page_no)) AS n_pages
  FROM search_pages GROUP BY scrape_ts
),
outcome AS (
  SELECT scrape_ts, count(DISTINCT CASE WHEN is_first_fatal THEN (route, travel_date) END) AS n_failed,
         count(*) FILTER (WHERE accepted) AS n_accepted
  FROM assessed GROUP BY scrape_ts
)
SELECT r.scrape_ts, r.debug, coalesce(n_planned, 0) AS n_planned, coalesce(n_landed, 0) AS n_landed,
  coalesce(n_pages, 0) AS n_pages, coalesce(n_failed, 0) AS n_failed, coalesce(n_accepted, 0) AS n_accepted
FROM scrape_runs r LEFT JOIN cal USING (scrape_ts) LEFT JOIN landed USING (scrape_ts) LEFT JOIN outcome USING (scrape_ts)
"""

LONGER_TICKET_SAVINGS_SQL = f"""
WITH {ITEMS}, {FIRST_PER_JOURNEY},
offer_legs AS (
  SELECT route, departure, arrival, date, price, currency, json_extract(raw_response, '$.legs[*]') AS legs
  FROM offer_hist o JOIN journey_hist j ON o.journey = j.id
  UNION ALL
  SELECT n.route, n.departure, n.arrival, n.date, any_value(n.price), any_value(n.currency),
         arg_min(a.rides, (a.travel_date, a.page_no, a.pos))
  FROM new_offers n JOIN assessed a
    ON a.accepted AND (a.route, a.departure, a.arrival, a.scrape_ts) = (n.route, n.departure, n.arrival, n.date)
  GROUP BY n.route, n.departure, n.arrival, n.date
),
fares AS (
  SELECT row_number() OVER () AS n, o.*, r.origin, r.destination
  FROM (SELECT * FROM offer_legs WHERE price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY route, departure, arrival ORDER BY date DESC) = 1) o
  JOIN (SELECT DISTINCT * FROM route_dim) r ON o.route = r.id WHERE currency IS NOT NULL
),
changes AS (
  SELECT n, leg->>'$.destination.id' AS station,
         floor(epoch(TRY_CAST(leg->>'$.plannedArrival' AS TIMESTAMPTZ)))::BIGINT AS left_at
  FROM (SELECT n, unnest(legs[:-2]) AS leg FROM fares)
),
longer AS (
  SELECT DISTINCT f.n, f.route, f.departure, f.arrival, f.currency, f.price, l.n AS ticket, l.price AS longer_price, l.destination AS longer_to
  FROM fares f JOIN fares l ON l.origin = f.origin AND l.destination <> f.destination AND l.currency = f.currency AND l.departure >= f.departure
  JOIN changes c ON c.n = l.n AND c.station = f.destination AND c.left_at <= f.arrival
  WHERE round(f.price - l.price, 2) > 0
)
SELECT route, departure, arrival, currency, price, min(longer_price) AS longer_price, round(price - min(longer_price), 2) AS saving,
       arg_min(longer_to, (longer_price, longer_to)) AS longer_to, count(*) AS n_longer
FROM longer GROUP BY n, route, departure, arrival, currency, price
"""

REFERENCE_SQL = {
    "journey_endpoints": JOURNEY_ENDPOINTS_SQL,
    "abort_on_invalid": ABORT_ON_INVALID_SQL,
    "paging_stop": PAGING_STOP_SQL,
    "arrival_cutoff": ARRIVAL_CUTOFF_SQL,
    "slim_legs": SLIM_LEGS_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "reject_breakdown": REJECT_BREAKDOWN_SQL,
    "search_page_depth": SEARCH_PAGE_DEPTH_SQL,
    "duplicate_pages": DUPLICATE_PAGES_SQL,
    "late_landings": LATE_LANDINGS_SQL,
    "insert_journeys": INSERT_JOURNEYS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "resolve_journey_ids": RESOLVE_JOURNEY_IDS_SQL,
    "insert_offers": INSERT_OFFERS_SQL,
    "daily_fare_ingest": DAILY_FARE_INGEST_SQL,
    "journey_price_index": JOURNEY_PRICE_INDEX_SQL,
    "buy_or_wait_backtest": BUY_OR_WAIT_BACKTEST_SQL,
    "debug_route_probe": DEBUG_ROUTE_PROBE_SQL,
    "replayed_search_gaps": REPLAYED_SEARCH_GAPS_SQL,
    "run_health": RUN_HEALTH_SQL,
    "split_ticket_savings": SPLIT_TICKET_SAVINGS_SQL,
    "longer_ticket_savings": LONGER_TICKET_SAVINGS_SQL,
    "payload_field_drift": PAYLOAD_FIELD_DRIFT_SQL,
}
