"""Reference SQL (DuckDB dialect) for the jobs on driven routes and truck days.

Every reading is measured against every edge nearby, or of its whole route, without
the grid cells that the Spark jobs use.
"""

from __future__ import annotations

from fleetlens.plans.fleet_sql import hu
from fleetlens.plans.geo_sql import DEDUPLICATED_READINGS, EXPECTED_CONSUMPTION, _sphere

_LINES = """
r AS (
  SELECT *, lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AS placed FROM readings
  WHERE trip_id IS NOT NULL AND ts_ms IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
),
parts AS (
  SELECT route_id, unnest(list_filter(segments.geometries, lambda g: len(g.coordinates) >= 2)) AS g,
    generate_subscripts(list_filter(segments.geometries, lambda g: len(g.coordinates) >= 2), 1) - 1 AS seg_no
  FROM routes
),
vertices AS (
  SELECT route_id, seg_no, unnest(g.coordinates) AS c, generate_subscripts(g.coordinates, 1) AS v_no FROM parts
),
edges AS (
  SELECT route_id, seg_no, c[2] AS a_lat, c[1] AS a_lon, lead(c[2]) OVER w AS b_lat, lead(c[1]) OVER w AS b_lon,
    lead(seg_no) OVER w AS next_seg
  FROM vertices WHERE c[1] IS NOT NULL AND c[2] IS NOT NULL
  WINDOW w AS (PARTITION BY route_id ORDER BY seg_no, v_no)
)"""


def _distances(name: str, pairs: str) -> str:
    """CTEs ending in ``name``: the rows of ``pairs`` (a position and an edge) with their distance ``m``."""
    foot = [f"a_{x} + (b_{x} - a_{x}) * t" for x in ("lat", "lon")]
    return f"""
{name}_pairs AS ({pairs}),
{name}_flat AS (
  SELECT *, (a_lon - lon) * cos(radians(lat)) AS ax, a_lat - lat AS ay,
    (b_lon - a_lon) * cos(radians(lat)) AS dx, b_lat - a_lat AS dy FROM {name}_pairs
),
{name}_foot AS (
  SELECT *, CASE WHEN dx * dx + dy * dy > 0
    THEN greatest(0.0, least(1.0, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS t FROM {name}_flat
),
{name} AS (SELECT *, {_sphere('lat', 'lon', f'({foot[0]})', f'({foot[1]})')} AS m FROM {name}_foot)"""


# Edges whose box comes within about a kilometre of the reading.
_NEARBY = """r.lat BETWEEN least(e.a_lat, e.b_lat) - 0.01 AND greatest(e.a_lat, e.b_lat) + 0.01
  AND r.lon BETWEEN least(e.a_lon, e.b_lon) - 0.02 AND greatest(e.a_lon, e.b_lon) + 0.02"""

_DRIVEN = _LINES + "," + _distances("near", f"""
  SELECT r.seq, r.trip_id, r.lat, r.lon, e.* FROM r JOIN edges e ON {_NEARBY} WHERE r.placed""") + f""",
trips AS (
  SELECT trip_id, first(route_id ORDER BY ts_ms, seq) AS reported_route_id, count(*) FILTER (placed) AS n_positions,
    first(lat ORDER BY ts_ms, seq) FILTER (placed) AS lat, first(lon ORDER BY ts_ms, seq) FILTER (placed) AS lon
  FROM r GROUP BY trip_id
),
counts AS (SELECT trip_id, route_id, count(DISTINCT seq) AS n FROM near WHERE m <= 50 GROUP BY ALL),
driven AS (
  SELECT t.trip_id, t.reported_route_id, c.route_id AS driven_route_id, t.n_positions, coalesce(c.n, 0) AS n_on_route,
    c.route_id IS NOT NULL AND c.route_id IS DISTINCT FROM t.reported_route_id AS wrong_id
  FROM trips t LEFT JOIN counts c USING (trip_id) LEFT JOIN routes s ON s.route_id = c.route_id
  QUALIFY row_number() OVER (PARTITION BY t.trip_id ORDER BY c.n DESC,
    {_sphere('t.lat', 't.lon', 's.start.coordinates[2]', 's.start.coordinates[1]')},
    c.route_id IS DISTINCT FROM t.reported_route_id, c.route_id) = 1
)"""

DRIVEN_ROUTES = "WITH " + _DRIVEN + " SELECT * FROM driven"

SEGMENT_SPEEDS = "WITH " + _DRIVEN + """,
placed_at AS (
  SELECT n.seq, n.trip_id, n.route_id, r.speed, n.seg_no FROM near n JOIN driven d ON d.trip_id = n.trip_id AND d.driven_route_id = n.route_id
  JOIN r ON r.seq = n.seq
  WHERE n.next_seg = n.seg_no AND n.m <= 50 AND r.arrived IS DISTINCT FROM 1 AND r.speed IS NOT NULL AND NOT isnan(r.speed)
  QUALIFY row_number() OVER (PARTITION BY n.seq ORDER BY n.m, n.seg_no) = 1
)
SELECT p.route_id, p.seg_no, count(q.seq) AS n_readings, count(DISTINCT q.trip_id) AS n_trips, avg(q.speed) AS mean_speed,
  any_value(p.g.speed) AS expected_speed
FROM parts p LEFT JOIN placed_at q ON q.route_id = p.route_id AND q.seg_no = p.seg_no GROUP BY p.route_id, p.seg_no"""

TELEMETRY_CONSISTENCY = "WITH " + _LINES + """,
gaps AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) AS gap FROM r),
trips AS (
  SELECT trip_id, first(route_id ORDER BY ts_ms, seq) AS route_id, count(*) AS n_readings, max(gap) / 1000.0 AS max_gap_s
  FROM gaps GROUP BY trip_id
),""" + _distances("far", """
  SELECT r.seq, r.trip_id, r.lat, r.lon, e.* FROM r JOIN trips t ON t.trip_id = r.trip_id
  JOIN edges e ON e.route_id = t.route_id WHERE r.placed AND e.b_lat IS NOT NULL""") + """,
off AS (SELECT trip_id, seq, min(m) AS m FROM far GROUP BY ALL),
worst AS (SELECT trip_id, count(*) FILTER (m > 500) AS n_off, max(m) AS max_off_m FROM off GROUP BY trip_id)
SELECT trip_id, route_id, n_readings, max_gap_s, n_off, max_off_m FROM trips LEFT JOIN worst USING (trip_id)"""

TRUCK_DAYS = f"""
WITH kept AS ({DEDUPLICATED_READINGS}),
r AS (SELECT * FROM readings WHERE seq IN (SELECT seq FROM kept) AND truck_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
need AS ({EXPECTED_CONSUMPTION}),
terms AS (
  SELECT r.*, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, {hu('interval_speed * interval_s', 2)} AS metres,
    metres * consumption / 100000 AS used, metres * need.expected_l_100km / 100000 AS expected
  FROM r LEFT JOIN need ON need.seq = r.seq
),
clean AS (
  SELECT *, CASE WHEN NOT isnan(metres) THEN metres END AS m, CASE WHEN NOT isnan(used) THEN used END AS u,
    CASE WHEN NOT isnan(expected) THEN expected END AS e FROM terms
)
SELECT truck_id, day, coalesce(sum(m), 0.0) AS distance_m,
  coalesce(sum(interval_s) FILTER (interval_speed > 0 AND NOT isnan(interval_speed) AND NOT isnan(interval_s)), 0.0) AS driving_s,
  sum(u) AS fuel_l, sum(u) FILTER (e IS NOT NULL) / nullif(sum(e) FILTER (u IS NOT NULL), 0) AS fuel_ratio,
  count(*) FILTER (acceleration_tier > 0) + count(*) FILTER (speed_tier > 0) + count(*) FILTER (brake_tier > 0) AS n_warnings
FROM clean GROUP BY truck_id, day"""

BY_JOB = {
    "recover_driven_routes": DRIVEN_ROUTES,
    "segment_speed_profile": SEGMENT_SPEEDS,
    "telemetry_consistency": TELEMETRY_CONSISTENCY,
    "truck_daily_report": TRUCK_DAYS,
}
