"""Reference SQL (DuckDB dialect) for the station, route and search-plan jobs."""

MISSING_STATIONS_SQL = """
SELECT seq, search FROM station_terms t WHERE NOT EXISTS (SELECT 1 FROM station_dim s WHERE s.name = t.search)
"""

BEST_STOP = """
best AS (
  SELECT search, arg_min(id, (rank, id)) AS id, arg_min(name, (rank, id)) AS name
  FROM location_hits WHERE kind = 'stop' AND id IS NOT NULL GROUP BY search
)"""

RESOLVE_STATIONS_SQL = f"""
WITH {BEST_STOP}
SELECT t.seq, t.search, b.id, b.name FROM station_terms t JOIN best b USING (search)
"""

RESOLVED_MISSING = f"""
{BEST_STOP},
resolved AS (
  SELECT t.seq, t.search, b.id, b.name FROM ({MISSING_STATIONS_SQL}) t JOIN best b USING (search)
),
latest AS (SELECT id, arg_max(name, seq) AS new_name FROM resolved GROUP BY id),
merged AS (
  SELECT coalesce(s.id, l.id) AS id, coalesce(l.new_name, s.name) AS name
  FROM station_dim s FULL OUTER JOIN latest l ON s.id = l.id
),
ok AS (SELECT NOT EXISTS (SELECT name FROM merged GROUP BY name HAVING count(*) > 1) AS applied)"""

UPSERT_STATIONS_SQL = f"""
WITH {RESOLVED_MISSING}
SELECT id, name FROM merged WHERE (SELECT applied FROM ok)
UNION ALL
SELECT id, name FROM station_dim WHERE NOT (SELECT applied FROM ok)
"""

STATION_BOOTSTRAP_SQL = UPSERT_STATIONS_SQL

STATION_ALIASES_SQL = f"""
WITH {RESOLVED_MISSING}, saved AS (SELECT * FROM resolved WHERE (SELECT applied FROM ok))
SELECT seq, id, name, CASE WHEN search <> name THEN search END AS alias, (SELECT count(*) FROM saved) AS n_saved
FROM saved
"""

STATION_RENAMES_SQL = """
SELECT DISTINCT s.id, s.name AS stored_name, h.name AS provider_name
FROM station_dim s JOIN location_hits h ON h.id = s.id
WHERE h.kind = 'stop' AND h.id IS NOT NULL AND h.name <> s.name
"""

ROUTE_PAIRS_SQL = """
SELECT p.rule_no, o.id AS origin, d.id AS destination
FROM pair_rules p JOIN station_dim o ON o.name = p.origin_name JOIN station_dim d ON d.name = p.destination_name
"""

ROUTE_FANOUT_SQL = """
SELECT h.rule_no, hs.id AS origin, s.id AS destination
FROM hub_rules h JOIN station_dim hs ON hs.name = h.hub JOIN station_dim s ON s.id <> hs.id
WHERE NOT list_contains(h.excluded, s.name)
"""

RULE_ROUTES = f"""
rules AS (
  SELECT origin, destination, min(rule_no) AS rule_no
  FROM ({ROUTE_PAIRS_SQL} UNION ALL {ROUTE_FANOUT_SQL}) GROUP BY origin, destination
)"""

NEW_ROUTES = f"""
{RULE_ROUTES},
fresh AS (
  SELECT r.* FROM rules r WHERE NOT EXISTS (
    SELECT 1 FROM route_dim d WHERE d.origin = r.origin AND d.destination = r.destination)
),
numbered AS (
  SELECT (SELECT coalesce(max(id), 0) FROM route_dim) + row_number() OVER (ORDER BY rule_no, origin, destination) AS id,
         origin, destination, rule_no
  FROM fresh
)"""

INSERT_ROUTES_SQL = f"""
WITH {NEW_ROUTES}
SELECT id, origin, destination, rule_no, (SELECT count(*) FROM numbered) AS n_inserted FROM numbered
"""

ROUTE_NETWORK_BUILD_SQL = f"""
WITH {NEW_ROUTES}
SELECT id, origin, destination, false AS is_new FROM route_dim
UNION ALL
SELECT id, origin, destination, true AS is_new FROM numbered
"""

RULE_ROUTE_GAPS_SQL = f"""
WITH {RULE_ROUTES}
SELECT coalesce(r.origin, d.origin) AS origin, coalesce(r.destination, d.destination) AS destination,
       CASE WHEN d.id IS NULL THEN 'missing' ELSE 'extra' END AS side,
       CASE WHEN d.id IS NULL THEN r.rule_no END AS rule_no, d.id AS route_id
FROM rules r FULL OUTER JOIN route_dim d ON r.origin = d.origin AND r.destination = d.destination
WHERE r.rule_no IS NULL OR d.id IS NULL
"""

STATION_DEGREE_SQL = """
WITH ids AS (
  SELECT id FROM station_dim UNION SELECT origin FROM route_dim UNION SELECT destination FROM route_dim
)
SELECT ids.id, s.name,
       (SELECT count(*) FROM route_dim r WHERE r.origin = ids.id) AS n_out,
       (SELECT count(*) FROM route_dim r WHERE r.destination = ids.id) AS n_in,
       s.id IS NOT NULL AS stored
FROM ids LEFT JOIN station_dim s ON s.id = ids.id
"""

ROUTE_REACHABILITY_SQL = """
WITH RECURSIVE walk(station, hops) AS (
  SELECT origin, 0 FROM route_dim WHERE id = 1
  UNION
  SELECT r.destination, w.hops + 1 FROM walk w JOIN route_dim r ON r.origin = w.station
  WHERE w.hops < (SELECT count(*) FROM (SELECT origin FROM route_dim UNION SELECT destination FROM route_dim))
)
SELECT station, min(hops)::INT AS hops FROM walk GROUP BY station
"""

SCAN_ROUTES_SQL = "SELECT id, origin, destination FROM route_dim"

SEARCH_CALENDAR_SQL = """
WITH runs AS (
  SELECT scrape_ts, debug, CAST(timezone('Europe/Berlin', to_timestamp(scrape_ts)) AS DATE) AS run_date FROM scrape_runs
)
SELECT r.scrape_ts, d.id AS route, o.offset_days::INT AS offset_days, (r.run_date + o.offset_days::INT) AS travel_date
FROM runs r, route_dim d, (SELECT unnest(range(1, 71, 3)) AS offset_days) o
WHERE NOT r.debug
UNION ALL
SELECT scrape_ts, 1 AS route, 60 AS offset_days, run_date + 60 AS travel_date FROM runs WHERE debug
"""

SEARCH_WINDOWS_SQL = f"""
SELECT c.scrape_ts, c.route, c.travel_date,
       epoch(timezone('Europe/Berlin', c.travel_date + TIME '08:00:00'))::BIGINT AS first_departure,
       epoch(timezone('Europe/Berlin', c.travel_date + TIME '20:15:00'))::BIGINT AS cutoff,
       d.origin, d.destination, 3 AS max_transfers
FROM ({SEARCH_CALENDAR_SQL}) c LEFT JOIN route_dim d ON d.id = c.route
"""

MISSED_SEARCHES_SQL = f"""
SELECT c.scrape_ts, c.route, c.travel_date FROM ({SEARCH_CALENDAR_SQL}) c
WHERE NOT EXISTS (
  SELECT 1 FROM search_pages p
  WHERE p.scrape_ts = c.scrape_ts AND p.route = c.route AND p.travel_date = c.travel_date
)
"""

# Compares all pairs of names.
STATION_NAME_MATCHES_SQL = r"""
WITH names AS (
  SELECT DISTINCT name, regexp_replace(trim(regexp_replace(strip_accents(lower(name)), '\s+', ' ', 'g')), ' hbf$', '') AS folded
  FROM (SELECT search AS name FROM station_terms UNION ALL SELECT name FROM station_dim)
),
grams AS (
  SELECT name, list_distinct(list_transform(range(1, length(folded) + 1), lambda i: substr(' ' || folded || ' ', i, 3))) AS grams
  FROM names WHERE folded <> ''
),
pairs AS (
  SELECT t.seq, t.search, s.id, s.name, len(list_intersect(a.grams, b.grams)) AS common, len(a.grams) + len(b.grams) AS held
  FROM station_terms t JOIN grams a ON a.name = t.search, station_dim s JOIN grams b ON b.name = s.name
  WHERE t.search NOT IN (SELECT name FROM station_dim WHERE name IS NOT NULL)
)
SELECT seq, search, id, name, common / (held - common) AS similarity FROM pairs WHERE similarity >= 0.6 - 1e-9
"""

REFERENCE_SQL = {
    "missing_stations": MISSING_STATIONS_SQL,
    "resolve_stations": RESOLVE_STATIONS_SQL,
    "upsert_stations": UPSERT_STATIONS_SQL,
    "station_bootstrap": STATION_BOOTSTRAP_SQL,
    "station_aliases": STATION_ALIASES_SQL,
    "station_renames": STATION_RENAMES_SQL,
    "station_name_matches": STATION_NAME_MATCHES_SQL,
    "route_pairs": ROUTE_PAIRS_SQL,
    "route_fanout": ROUTE_FANOUT_SQL,
    "insert_routes": INSERT_ROUTES_SQL,
    "route_network_build": ROUTE_NETWORK_BUILD_SQL,
    "rule_route_gaps": RULE_ROUTE_GAPS_SQL,
    "station_degree": STATION_DEGREE_SQL,
    "route_reachability": ROUTE_REACHABILITY_SQL,
    "scan_routes": SCAN_ROUTES_SQL,
    "search_calendar": SEARCH_CALENDAR_SQL,
    "search_windows": SEARCH_WINDOWS_SQL,
    "missed_searches": MISSED_SEARCHES_SQL,
}
