"""Reference SQL (DuckDB dialect) for the price reports, over the delivered tables as views.

Each constant states what the matching job returns; tests compare the two.
Report window: 2026-09-15 00:00:00 to 2026-10-18 23:59:59 Berlin time, inclusive.
"""

WINDOW_BOUNDS = """
bounds AS (
  SELECT epoch(timezone('Europe/Berlin', TIMESTAMP '2026-09-15 00:00:00'))::BIGINT AS lo,
         epoch(timezone('Europe/Berlin', TIMESTAMP '2026-10-18 23:59:59'))::BIGINT AS hi
)"""

PRICE_OBSERVATIONS_SQL = f"""
WITH {WINDOW_BOUNDS}
SELECT j.route, o.journey, o.date AS offer_date, o.price, o.currency, j.departure AS journey_date
FROM offer_hist o JOIN journey_hist j ON o.journey = j.id, bounds b
WHERE o.price IS NOT NULL AND o.date BETWEEN b.lo AND b.hi
"""

DAYS_IN_ADVANCE_SQL = f"""
SELECT journey, offer_date, floor((journey_date - offer_date) / 86400.0)::BIGINT AS days_in_advance, price
FROM ({PRICE_OBSERVATIONS_SQL})
"""

PRICE_SERIES_SQL = f"""
WITH d AS (
  SELECT route, journey, offer_date, price, floor((journey_date - offer_date) / 86400.0)::BIGINT AS days_in_advance
  FROM ({PRICE_OBSERVATIONS_SQL})
)
SELECT route, journey,
       (row_number() OVER (PARTITION BY journey ORDER BY days_in_advance, offer_date) - 1)::INT AS point,
       days_in_advance, offer_date, price
FROM d
"""

ROUTE_LABELS_SQL = """
SELECT r.id AS route, o.name AS origin_name, d.name AS destination_name
FROM route_dim r JOIN station_dim o ON r.origin = o.id JOIN station_dim d ON r.destination = d.id
"""

COVERAGE_SUMMARY_SQL = f"""
WITH agg AS (
  SELECT route, count(*) AS n_offers,
         CAST(to_timestamp(min(offer_date)) AT TIME ZONE 'UTC' AS DATE) AS first_date,
         CAST(to_timestamp(max(offer_date)) AT TIME ZONE 'UTC' AS DATE) AS last_date,
         count(DISTINCT journey) AS n_journeys
  FROM ({PRICE_OBSERVATIONS_SQL}) GROUP BY route
)
SELECT agg.*, l.origin_name, l.destination_name
FROM agg LEFT JOIN ({ROUTE_LABELS_SQL}) l USING (route)
"""

PRICE_SUMMARY_SQL = f"""
SELECT route, count(DISTINCT journey) AS n_journeys, count(*) AS n_obs, min(price) AS min_price,
       max(price) AS max_price, min(days_in_advance) AS min_days, max(days_in_advance) AS max_days,
       printf('%.2f - %.2f', min(price), max(price)) AS price_range
FROM ({PRICE_SERIES_SQL}) GROUP BY route
"""

PRICE_DEVELOPMENT_REPORT_SQL = f"""
WITH obs AS (
  SELECT * FROM ({PRICE_OBSERVATIONS_SQL}) WHERE route = 1
), r AS (
  SELECT r.id AS route, o.name AS origin_name, d.name AS destination_name
  FROM route_dim r LEFT JOIN station_dim o ON r.origin = o.id LEFT JOIN station_dim d ON r.destination = d.id
  WHERE r.id = 1
), s AS (
  SELECT count(DISTINCT journey) AS n_journeys, count(*) AS n_obs, min(price) AS min_price, max(price) AS max_price,
         min(floor((journey_date - offer_date) / 86400.0))::BIGINT AS min_days,
         max(floor((journey_date - offer_date) / 86400.0))::BIGINT AS max_days
  FROM obs
)
SELECT obs.journey, obs.offer_date AS date, floor((journey_date - offer_date) / 86400.0)::BIGINT AS days_in_advance,
       obs.price, obs.currency, r.origin_name, r.destination_name, s.n_journeys, s.n_obs, s.min_price, s.max_price,
       s.min_days, s.max_days
FROM obs JOIN r USING (route), s
"""

OBSERVED = """
obs AS (
  SELECT o.id, o.journey, o.date, o.price, o.currency, o.raw_response, j.route, j.departure
  FROM offer_hist o JOIN journey_hist j ON o.journey = j.id
)"""

LEAD_TIME_PRICE_CURVE_SQL = f"""
WITH {OBSERVED}
SELECT route, currency, floor((departure - date) / 86400.0)::BIGINT AS days_in_advance, count(*) AS n_obs,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       quantile_disc(price, 0.5) AS median_price
FROM obs WHERE price IS NOT NULL GROUP BY ALL
"""

BEST_BOOKING_DAY_SQL = f"""
WITH c AS (SELECT * FROM ({LEAD_TIME_PRICE_CURVE_SQL}) WHERE currency = 'EUR' AND n_obs >= 5),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route ORDER BY avg_price, days_in_advance DESC) AS rn,
         sum(avg_price * n_obs) OVER (PARTITION BY route) / sum(n_obs) OVER (PARTITION BY route) AS overall_avg_price
  FROM c
)
SELECT route, days_in_advance AS best_days, avg_price AS best_avg_price, overall_avg_price FROM ranked WHERE rn = 1
"""

CHEAPEST_OBSERVATION_PER_JOURNEY_SQL = f"""
WITH {OBSERVED}, p AS (SELECT * FROM obs WHERE price IS NOT NULL),
m AS (
  SELECT journey, route, departure, min(price) AS min_price, count(*) AS n_obs, arg_max(price, date) AS last_price
  FROM p GROUP BY ALL
)
SELECT m.journey, m.route, m.min_price, min(p.date) AS first_date_at_min,
       floor((m.departure - min(p.date)) / 86400.0)::BIGINT AS days_at_min, m.n_obs, m.last_price
FROM m JOIN p ON p.journey = m.journey AND p.price = m.min_price
GROUP BY m.journey, m.route, m.min_price, m.departure, m.n_obs, m.last_price
"""

PRICE_CHANGE_EVENTS_SQL = f"""
WITH {OBSERVED}, s AS (
  SELECT journey, route, lag(date) OVER w AS prev_date, date, lag(price) OVER w AS prev_price, price
  FROM obs WHERE price IS NOT NULL WINDOW w AS (PARTITION BY journey ORDER BY date)
)
SELECT journey, route, prev_date, date, prev_price, price, price - prev_price AS change,
       (price - prev_price) / prev_price AS pct, CASE WHEN price > prev_price THEN 'up' ELSE 'down' END AS direction
FROM s WHERE prev_price IS NOT NULL AND price <> prev_price
"""

UNPRICED_TRANSITIONS_SQL = f"""
WITH {OBSERVED}, s AS (
  SELECT journey, route, date, price, departure, lag(price) OVER (PARTITION BY journey ORDER BY date) AS last_price
  FROM obs
)
SELECT s.journey, s.route, s.date, s.last_price, floor((s.departure - s.date) / 86400.0)::BIGINT AS days_in_advance,
       EXISTS (SELECT 1 FROM obs o2 WHERE o2.journey = s.journey AND o2.date > s.date AND o2.price IS NOT NULL) AS regained
FROM s WHERE s.price IS NULL AND s.last_price IS NOT NULL
"""

VANISHED_JOURNEYS_SQL = f"""
WITH {OBSERVED}, o AS (
  SELECT *, CAST(timezone('Europe/Berlin', to_timestamp(departure)) AS DATE) AS dep_date FROM obs
), runs AS (SELECT DISTINCT route, dep_date, date AS run FROM o),
seen AS (SELECT journey, route, dep_date, departure, max(date) AS last_seen FROM o GROUP BY ALL)
SELECT s.journey, s.route, s.departure, s.last_seen, min(r.run) AS first_missing
FROM seen s JOIN runs r ON r.route = s.route AND r.dep_date = s.dep_date AND r.run > s.last_seen AND r.run < s.departure
GROUP BY ALL
"""

DEPARTURE_HOUR_PROFILE_SQL = f"""
WITH {OBSERVED}, o AS (
  SELECT *, timezone('Europe/Berlin', to_timestamp(departure)) AS local_dep FROM obs
  WHERE price IS NOT NULL AND currency = 'EUR'
)
SELECT route, isodow(local_dep)::INT AS weekday, hour(local_dep)::INT AS hour, count(*) AS n_obs,
       count(DISTINCT journey) AS n_journeys, avg(price) AS avg_price
FROM o GROUP BY ALL
"""

ROUTE_DURATION_STATS_SQL = """
WITH d AS (SELECT route, (arrival - departure) / 60.0 AS duration_min FROM journey_hist),
m AS (SELECT route, min(duration_min) AS mn FROM d GROUP BY route)
SELECT d.route, count(*) AS n_journeys, min(duration_min) AS min_duration_min,
       quantile_disc(duration_min, 0.5) AS median_duration_min, max(duration_min) AS max_duration_min,
       count(*) FILTER (WHERE duration_min > 2 * m.mn) AS n_over_double
FROM d JOIN m USING (route) GROUP BY d.route
"""

PRICE_BY_TRANSFERS_SQL = f"""
WITH {OBSERVED}, o AS (
  SELECT *, json_array_length(raw_response, '$.legs')::INT AS n_rides FROM obs
  WHERE price IS NOT NULL AND raw_response IS NOT NULL AND json_valid(raw_response)
    AND json_type(raw_response, '$.legs') = 'ARRAY'
)
SELECT route, currency, n_rides, count(*) AS n_obs, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM o GROUP BY ALL
"""

PRODUCT_MIX_SQL = f"""
WITH {OBSERVED}, o AS (
  SELECT id, route, raw_response FROM obs WHERE raw_response IS NOT NULL AND json_valid(raw_response)
), totals AS (SELECT route, count(*) AS n_total FROM o GROUP BY route),
p AS (
  SELECT DISTINCT id, route, unnest(json_extract_string(raw_response, '$.legs[*].line.product')) AS product FROM o
  WHERE json_type(raw_response, '$.legs') = 'ARRAY'
)
SELECT p.route, p.product, count(*) AS n_offers, count(*) / any_value(t.n_total) AS share
FROM p JOIN totals t USING (route) WHERE p.product IS NOT NULL GROUP BY p.route, p.product
"""

CURRENCY_MIX_SQL = f"""
WITH {OBSERVED}, c AS (
  SELECT route, CASE WHEN price IS NOT NULL THEN currency END AS currency, count(*) AS n_offers FROM obs GROUP BY ALL
)
SELECT route, currency, n_offers, n_offers / sum(n_offers) OVER (PARTITION BY route) AS share FROM c
"""

OFFERS_PER_JOURNEY_HISTOGRAM_SQL = """
WITH n AS (
  SELECT j.route, (SELECT count(*) FROM offer_hist o WHERE o.journey = j.id) AS n FROM journey_hist j
)
SELECT route, n, count(*) AS n_journeys FROM n GROUP BY ALL
"""

ROUTE_ACTIVITY_SQL = """
SELECT r.id AS route,
       (SELECT count(*) FROM journey_hist j WHERE j.route = r.id) AS n_journeys,
       (SELECT count(*) FROM offer_hist o JOIN journey_hist j ON o.journey = j.id WHERE j.route = r.id) AS n_offers,
       (SELECT count(o.price) FROM offer_hist o JOIN journey_hist j ON o.journey = j.id WHERE j.route = r.id) AS n_priced,
       (SELECT min(o.date) FROM offer_hist o JOIN journey_hist j ON o.journey = j.id WHERE j.route = r.id) AS first_date,
       (SELECT max(o.date) FROM offer_hist o JOIN journey_hist j ON o.journey = j.id WHERE j.route = r.id) AS last_date
FROM (SELECT DISTINCT id FROM route_dim) r
"""

PRICE_SPREAD_BY_RUN_SQL = f"""
WITH {OBSERVED}
SELECT date AS scrape_ts, route, CAST(timezone('Europe/Berlin', to_timestamp(departure)) AS DATE) AS travel_date, currency,
       count(*) AS n_offers, min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS spread,
       arg_min(departure, (price, departure)) AS cheapest_departure
FROM obs WHERE price IS NOT NULL GROUP BY ALL
"""

ROUTE_PRICE_RANKING_SQL = """
WITH p AS (
  SELECT j.route, o.currency, CAST(timezone('Europe/Berlin', to_timestamp(j.departure)) AS DATE) AS travel_date,
         o.price / ((j.arrival - j.departure) / 3600.0) AS fare_per_hour
  FROM offer_hist o JOIN journey_hist j ON o.journey = j.id
  WHERE o.price IS NOT NULL AND j.arrival > j.departure
), m AS (
  SELECT travel_date, currency, route, count(*) AS n_obs, quantile_disc(fare_per_hour, 0.5) AS median_fare_per_hour
  FROM p GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY travel_date, currency ORDER BY median_fare_per_hour)::INT AS rank FROM m
"""

FARE_ANOMALY_FLAGS_SQL = f"""
WITH {OBSERVED}, o AS (
  SELECT id, journey, route, date, price, currency, floor((departure - date) / 86400.0)::BIGINT AS days_in_advance
  FROM obs WHERE price IS NOT NULL
), med AS (
  SELECT route, currency, days_in_advance, quantile_disc(price, 0.5) AS median_price, count(*) AS n_group FROM o GROUP BY ALL
), dev AS (
  SELECT o.*, med.median_price, med.n_group, abs(o.price - med.median_price) AS abs_dev
  FROM o JOIN med ON o.route = med.route AND o.currency IS NOT DISTINCT FROM med.currency
                 AND o.days_in_advance = med.days_in_advance
), mad AS (
  SELECT route, currency, days_in_advance, quantile_disc(abs_dev, 0.5) AS mad FROM dev GROUP BY ALL
)
SELECT dev.id, dev.journey, dev.route, dev.date, dev.days_in_advance, dev.price, dev.currency, dev.median_price,
       mad.mad, dev.n_group,
       CASE WHEN mad.mad > 0 THEN 0.6745 * (dev.price - dev.median_price) / mad.mad END AS robust_z,
       dev.n_group >= 5 AND CASE WHEN mad.mad > 0 THEN abs(0.6745 * (dev.price - dev.median_price) / mad.mad) > 3.5
                                 ELSE dev.abs_dev > 0 END AS is_anomaly
FROM dev JOIN mad ON dev.route = mad.route AND dev.currency IS NOT DISTINCT FROM mad.currency
                 AND dev.days_in_advance = mad.days_in_advance
"""

WRITE_TABLE_SQL = "SELECT id, date, journey, price, currency, raw_response FROM offer_hist"

REFERENCE_SQL = {
    "price_observations": PRICE_OBSERVATIONS_SQL,
    "days_in_advance": DAYS_IN_ADVANCE_SQL,
    "price_series": PRICE_SERIES_SQL,
    "route_labels": ROUTE_LABELS_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "price_summary": PRICE_SUMMARY_SQL,
    "price_development_report": PRICE_DEVELOPMENT_REPORT_SQL,
    "lead_time_price_curve": LEAD_TIME_PRICE_CURVE_SQL,
    "best_booking_day": BEST_BOOKING_DAY_SQL,
    "cheapest_observation_per_journey": CHEAPEST_OBSERVATION_PER_JOURNEY_SQL,
    "price_change_events": PRICE_CHANGE_EVENTS_SQL,
    "unpriced_transitions": UNPRICED_TRANSITIONS_SQL,
    "vanished_journeys": VANISHED_JOURNEYS_SQL,
    "departure_hour_profile": DEPARTURE_HOUR_PROFILE_SQL,
    "route_duration_stats": ROUTE_DURATION_STATS_SQL,
    "price_by_transfers": PRICE_BY_TRANSFERS_SQL,
    "product_mix": PRODUCT_MIX_SQL,
    "currency_mix": CURRENCY_MIX_SQL,
    "offers_per_journey_histogram": OFFERS_PER_JOURNEY_HISTOGRAM_SQL,
    "route_activity": ROUTE_ACTIVITY_SQL,
    "write_table": WRITE_TABLE_SQL,
    "price_spread_by_run": PRICE_SPREAD_BY_RUN_SQL,
    "route_price_ranking": ROUTE_PRICE_RANKING_SQL,
    "fare_anomaly_flags": FARE_ANOMALY_FLAGS_SQL,
}
