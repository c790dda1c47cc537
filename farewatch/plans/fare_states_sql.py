"""Reference SQL (DuckDB dialect) for fares at set moments, journeys on sale, connections and overdue searches."""

from farewatch.plans.landing_sql import DAILY_FARE_INGEST_SQL
from farewatch.plans.network_sql import SEARCH_CALENDAR_SQL

EVERY_OFFER = f"""every_offer AS (
  SELECT route, departure, arrival, date, price, currency FROM offer_hist o JOIN journey_hist j ON o.journey = j.id
  UNION ALL SELECT route, departure, arrival, date, price, currency FROM ({DAILY_FARE_INGEST_SQL})
)"""

FARE_AS_OF_SQL = f"""
WITH {EVERY_OFFER},
moments AS (
  SELECT DISTINCT route, departure, arrival, d AS days_before, departure - d * 86400 AS moment
  FROM every_offer, (SELECT unnest(range(1, 71, 3)) AS d)
)
SELECT route, departure, arrival, days_before::INT AS days_before, date AS offer_date, price, currency
FROM moments JOIN every_offer USING (route, departure, arrival)
WHERE date <= moment AND moment <= (SELECT max(date) FROM every_offer)
QUALIFY row_number() OVER (PARTITION BY route, departure, arrival, days_before
                           ORDER BY date DESC, price DESC NULLS LAST, currency DESC NULLS LAST) = 1
"""

SOLD_OUT_SURVIVAL_SQL = f"""
WITH {EVERY_OFFER},
days AS (SELECT *, floor((departure - date) / 86400.0)::BIGINT AS day FROM every_offer),
entries AS (
  SELECT route, departure, arrival, max(day) FILTER (WHERE price IS NOT NULL) AS entry, min(day) AS last
  FROM days GROUP BY ALL HAVING entry IS NOT NULL
),
journeys AS (
  SELECT e.*, (SELECT max(day) FROM days d WHERE d.route = e.route AND d.departure = e.departure AND d.arrival = e.arrival
               AND d.price IS NULL AND d.day < e.entry) AS lost
  FROM entries e
),
losses AS (SELECT route, lost AS day, count(*) AS n_lost FROM journeys WHERE lost IS NOT NULL GROUP BY ALL),
counted AS (
  SELECT l.route, l.day, l.n_lost, count(*) AS n_at_risk
  FROM losses l JOIN journeys j ON j.route = l.route AND l.day < j.entry AND l.day >= coalesce(j.lost, j.last) GROUP BY ALL
)
SELECT route, day AS days_in_advance, n_at_risk, n_lost,
       (SELECT product(1 - h.n_lost / h.n_at_risk) FROM counted h WHERE h.route = c.route AND h.day >= c.day) AS survival
FROM counted c
"""

_NEXT_RIDE = """
trips_{n} AS (
  SELECT r.travel_date, r.destination AS station, min(r.arrival) AS arrival
  FROM trips_{before} t JOIN rides r ON r.travel_date = t.travel_date AND r.origin = t.station AND r.departure >= t.arrival
  GROUP BY ALL
)"""

EARLIEST_ARRIVAL_SQL = f"""
WITH legs AS (
  SELECT unnest(json_extract(body, '$.journeys[*].legs[*]')) AS leg FROM search_pages WHERE error IS NULL AND json_valid(body)
), timed AS (
  SELECT leg->>'$.origin.id' AS origin, leg->>'$.destination.id' AS destination,
    floor(epoch(TRY_CAST(leg->>'$.plannedDeparture' AS TIMESTAMPTZ)))::BIGINT AS departure,
    floor(epoch(TRY_CAST(leg->>'$.plannedArrival' AS TIMESTAMPTZ)))::BIGINT AS arrival
  FROM legs WHERE (leg->>'$.walking') IS DISTINCT FROM 'true'
), dated AS (
  SELECT DISTINCT *, timezone('Europe/Berlin', to_timestamp(departure)) AS starts, timezone('Europe/Berlin', to_timestamp(arrival)) AS ends
  FROM timed WHERE origin IS NOT NULL AND destination IS NOT NULL AND arrival >= departure
), rides AS (
  SELECT starts::DATE AS travel_date, origin, destination, departure, arrival FROM dated
  WHERE starts::TIME >= TIME '08:00' AND ends < starts::DATE + TIME '20:15'
), source AS (SELECT origin AS station FROM route_dim WHERE id = 1),
trips_1 AS (
  SELECT travel_date, destination AS station, min(arrival) AS arrival FROM rides WHERE origin = (SELECT station FROM source) GROUP BY ALL
), {','.join(_NEXT_RIDE.format(n=n, before=n - 1) for n in (2, 3, 4))}
SELECT travel_date, station, arrival, n_transfers FROM (
  {' UNION ALL '.join(f'SELECT *, {n - 1}::INT AS n_transfers FROM trips_{n}' for n in (1, 2, 3, 4))}
) WHERE station <> (SELECT station FROM source)
QUALIFY row_number() OVER (PARTITION BY travel_date, station ORDER BY arrival, n_transfers) = 1
"""

OVERDUE_SEARCHES_SQL = f"""
SELECT DISTINCT c.scrape_ts, c.route, c.travel_date, c.scrape_ts + 86400 AS due
FROM ({SEARCH_CALENDAR_SQL}) c
WHERE make_timestamp((c.scrape_ts + 86400) * 1000000) < (SELECT max(landed_at)::TIMESTAMP FROM search_pages)
  AND NOT EXISTS (
    SELECT 1 FROM search_pages p WHERE p.scrape_ts = c.scrape_ts AND p.route = c.route AND p.travel_date = c.travel_date
      AND p.landed_at::TIMESTAMP <= make_timestamp((c.scrape_ts + 86400) * 1000000))
"""

SEARCH_BUDGET_PLAN_SQL = f"""
WITH {EVERY_OFFER},
moves AS (
  SELECT route, timezone('Europe/Berlin', to_timestamp(departure))::DATE - timezone('Europe/Berlin', to_timestamp(date))::DATE AS offset_days,
    abs(round(price * 100)::BIGINT - lag(round(price * 100)::BIGINT)
        OVER (PARTITION BY route, departure, arrival, currency ORDER BY date, price)) AS change
  FROM every_offer WHERE price IS NOT NULL AND currency IS NOT NULL
),
costs AS (
  SELECT route, ceil(avg(pages))::BIGINT AS cost FROM (
    SELECT route, count(DISTINCT page_no) AS pages FROM search_pages GROUP BY scrape_ts, route, travel_date
  ) GROUP BY route
),
scored AS (
  SELECT route, m.offset_days::INT AS offset_days, cost, sum(change) / (count(*) * cost) AS score
  FROM moves m JOIN costs USING (route)
  WHERE change IS NOT NULL AND route IN (SELECT id FROM route_dim) AND m.offset_days IN (SELECT unnest(range(1, 71, 3)))
  GROUP BY route, m.offset_days, cost
)
SELECT *, (sum(cost) OVER (ORDER BY score DESC, route, offset_days))::BIGINT AS total_cost FROM scored QUALIFY total_cost <= 1008
"""

REFERENCE_SQL = {
    "search_budget_plan": SEARCH_BUDGET_PLAN_SQL,
    "fare_as_of": FARE_AS_OF_SQL,
    "sold_out_survival": SOLD_OUT_SURVIVAL_SQL,
    "earliest_arrival": EARLIEST_ARRIVAL_SQL,
    "stream_overdue_searches": OVERDUE_SEARCHES_SQL,
}
