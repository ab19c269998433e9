"""Reference SQL (DuckDB dialect) for the vehicle, weather, route, incident,
track, export and feature jobs. Tables are views under their own names.

Spatial statements here are brute force (every point against every
candidate), which states the result without the grid cells the Spark jobs use.
"""

from __future__ import annotations

from fleetlens.plans.fleet_sql import ORDERED_READINGS, _last, hu


def _sphere(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    square = (f"pow(sin(radians({lat2} - {lat1}) / 2), 2) "
              f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)")
    return f"(CASE WHEN {square} IS NOT NULL THEN 2 * 6378137.0 * asin(sqrt(least(1.0, {square}))) END)"


def _tier(col: str, bad: float, normal: float) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} < {bad} THEN 2 "
            f"WHEN {col} > {normal} THEN 0 ELSE 1 END")


CONDITION_TIERS = f"""
SELECT truck_id, {_tier('condition', 0.3, 0.6)} AS condition_tier, {_tier('engine', 0.5, 0.8)} AS engine_tier,
  {_tier('tyres', 0.3, 0.6)} AS tyre_tier
FROM trucks"""


def _sfc(year: str) -> str:
    y = f"least(greatest(CAST({year} AS DOUBLE), 1990.0), 2020.0)"
    return (f"(CASE WHEN {year} IS NULL THEN NULL WHEN {y} <= 2000 THEN 193.0 + ({y} - 1990) * (-5.0 / 10) "
            f"WHEN {y} <= 2010 THEN 188.0 + ({y} - 2000) * (-3.0 / 10) ELSE 185.0 + ({y} - 2010) * (-2.0 / 10) END)")


SPECIFIC_CONSUMPTION = f"SELECT truck_id, {_sfc('year')} AS g_per_kwh FROM trucks"

EXPECTED_CONSUMPTION = f"""
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT r.seq, r.truck_id,
  CASE WHEN r.speed IS NULL OR r.acceleration IS NULL OR r.mass IS NULL OR t.surface IS NULL OR t.cw IS NULL
         OR t.tyres IS NULL OR t.condition IS NULL OR t.engine IS NULL OR t.year IS NULL OR r.speed = 0 THEN NULL
       ELSE greatest(0.0, (0.5 * 1.293 * r.speed * r.speed * t.surface * t.cw
                           + r.mass * 9.81 * (0.0045 + 0.002 * (1 - t.tyres))
                           + r.mass * r.acceleration * (1.1 + 0.4 * (1 - t.condition)))
                          / 3600000.0 * ({_sfc('t.year')} * (1 + 0.2 * (1 - t.engine))) * 100 / 0.8325) END
    AS expected_l_100km
FROM r JOIN trucks t ON t.truck_id = r.truck_id"""


def _jnum(path: str, cast: str, integral: bool) -> str:
    kinds = "('BIGINT', 'UBIGINT')" if integral else "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (f"(CASE WHEN NOT coalesce(json_valid(body), false) THEN NULL WHEN json_type(body, '{path}') IN {kinds} "
            f"THEN TRY_CAST(json_extract(body, '{path}') AS {cast}) END)")


def _jtext(path: str) -> str:
    return (f"(CASE WHEN NOT coalesce(json_valid(body), false) THEN NULL "
            f"WHEN json_type(body, '{path}') IS NOT NULL AND json_type(body, '{path}') <> 'NULL' "
            f"THEN json_extract_string(body, '{path}') END)")


_PARSED = f"""
pw AS (
  SELECT response_id, requested_s, lat, lon,
    coalesce(json_valid(body), false) AND (CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END) AS whole,
    {_jnum('$.weather[0].id', 'INTEGER', True)} AS cur_id,
    {_jnum('$.current.weather[0].id', 'INTEGER', True)} AS his_id,
    {_jtext('$.weather[0].description')} AS cur_desc,
    {_jtext('$.current.weather[0].description')} AS his_desc,
    {_jnum('$.main.temp', 'DOUBLE', False)} AS cur_temp,
    {_jnum('$.current.temp', 'DOUBLE', False)} AS his_temp,
    {_jnum('$.sys.sunrise', 'BIGINT', True)} AS cur_rise,
    {_jnum('$.current.sunrise', 'BIGINT', True)} AS his_rise,
    {_jnum('$.sys.sunset', 'BIGINT', True)} AS cur_set,
    {_jnum('$.current.sunset', 'BIGINT', True)} AS his_set,
    {_jnum('$.dt', 'BIGINT', True)} AS cur_dt,
    {_jnum('$.current.dt', 'BIGINT', True)} AS his_dt
  FROM weather_responses
),
pk AS (
  SELECT *, whole AND cur_id IS NOT NULL AS is_cur,
    whole AND cur_id IS NULL AND his_id IS NOT NULL AS is_his
  FROM pw
),
parsed AS (
  SELECT response_id, lat, lon, is_cur OR is_his AS valid,
    CASE WHEN is_cur THEN cur_id WHEN is_his THEN his_id ELSE -1 END AS condition_id,
    CASE WHEN is_cur THEN cur_desc WHEN is_his THEN his_desc END AS description,
    CASE WHEN is_cur THEN cur_temp - 273.15 WHEN is_his THEN his_temp - 273.15 ELSE -273.15 END AS temp_c,
    CASE WHEN is_cur THEN cur_rise WHEN is_his THEN his_rise ELSE 0 END AS sunrise_s,
    CASE WHEN is_cur THEN cur_set WHEN is_his THEN his_set ELSE 0 END AS sunset_s,
    CASE WHEN is_cur THEN coalesce(cur_dt, requested_s) WHEN is_his THEN coalesce(his_dt, requested_s)
         ELSE requested_s END AS obs_s
  FROM pk
)"""


def _code(cid: str, t: str, rise: str, sset: str) -> str:
    return (f"CAST(CASE WHEN {cid} >= 199 AND {cid} < 300 THEN 4 WHEN {cid} >= 300 AND {cid} < 600 THEN 3 "
            f"WHEN {cid} >= 600 AND {cid} < 700 THEN 6 WHEN {cid} >= 700 AND {cid} <= 770 THEN 5 "
            f"WHEN {cid} > 770 AND {cid} < 800 THEN 2 "
            f"WHEN {cid} = 800 THEN CASE WHEN {rise} < {t} AND {t} < {sset} THEN 0 ELSE 8 END "
            f"WHEN {cid} > 800 AND {cid} < 900 THEN 1 ELSE -1 END AS INTEGER)")


PARSED_WEATHER = "WITH " + _PARSED + """
SELECT response_id, valid, condition_id, description, temp_c, sunrise_s, sunset_s, obs_s FROM parsed"""

CLASSIFIED_WEATHER = "WITH " + _PARSED + f"""
SELECT response_id, condition_id, {_code('condition_id', 'obs_s', 'sunrise_s', 'sunset_s')} AS weather_code
FROM parsed"""

WEATHER_ENRICHMENT = "WITH " + _PARSED + f""",
obs AS (
  SELECT *, CAST({hu('lat * 2', 0)} AS BIGINT) AS cx, CAST({hu('lon * 2', 0)} AS BIGINT) AS cy,
    obs_s * 1000 AS t
  FROM parsed WHERE valid
),
rd AS (SELECT seq, lat, lon, ts_ms FROM readings QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
p AS (
  SELECT *, CAST({hu('lat * 2', 0)} AS BIGINT) AS cx, CAST({hu('lon * 2', 0)} AS BIGINT) AS cy
  FROM rd WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts_ms IS NOT NULL
),
cand AS (
  SELECT p.seq, o.response_id,
    {_code('o.condition_id', 'p.ts_ms', 'o.sunrise_s * 1000', 'o.sunset_s * 1000')} AS weather_code
  FROM p JOIN obs o ON o.cx = p.cx AND o.cy = p.cy AND o.t <= p.ts_ms AND o.t >= p.ts_ms - 3600000
  QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY o.t DESC, o.response_id DESC) = 1
)
SELECT rd.seq, cand.response_id, coalesce(cand.weather_code, -1) AS weather_code
FROM rd LEFT JOIN cand ON cand.seq = rd.seq"""

# Kept segments and their vertices, in document order.
_GEOMETRY = """
kg AS (SELECT route_id, list_filter(segments.geometries, lambda g: len(g.coordinates) >= 2) AS gs FROM routes),
sg AS (SELECT route_id, CAST(i AS INTEGER) AS seg_no, gs[i + 1] AS g
       FROM (SELECT route_id, gs, unnest(range(len(gs))) AS i FROM kg)),
vx AS (
  SELECT route_id, seg_no, CAST(j AS INTEGER) AS v_no, g.coordinates[j + 1][1] AS lon,
    g.coordinates[j + 1][2] AS lat,
    CASE WHEN len(g.coordinates[j + 1]) >= 3 THEN g.coordinates[j + 1][3] END AS elevation,
    g."distance" AS distance_m, g."time" AS time_ms, g.speed AS speed, g.annotation AS annotation
  FROM (SELECT route_id, seg_no, g, unnest(range(len(g.coordinates))) AS j FROM sg)
)"""

IMPORTED_ROUTE_GEOMETRY = "WITH " + _GEOMETRY + """
SELECT route_id, seg_no, v_no, lon, lat, elevation, distance_m, time_ms, speed, annotation FROM vx"""

CLASSIFIED_SEGMENTS = "WITH " + _GEOMETRY + """,
sk AS (SELECT route_id, seg_no,
         CASE WHEN g."time" = 0 OR g."time" IS NULL THEN NULL ELSE g."distance" / g."time" * 1000 * 3.6 END AS kmh
       FROM sg)
SELECT route_id, seg_no, kmh AS speed_kmh,
  CASE WHEN kmh IS NULL THEN NULL WHEN kmh > 100 THEN 'FREEWAY' WHEN kmh > 65 THEN 'HIGHWAY'
       WHEN kmh > 40 THEN 'INTERURBAN' ELSE 'URBAN' END AS road_class
FROM sk"""

ROUTE_SUMMARY = "WITH " + _GEOMETRY + """,
ends AS (
  SELECT route_id,
    arg_min(lat, seg_no * 1000000 + v_no) AS start_lat, arg_min(lon, seg_no * 1000000 + v_no) AS start_lon,
    arg_max(lat, seg_no * 1000000 + v_no) AS goal_lat, arg_max(lon, seg_no * 1000000 + v_no) AS goal_lon
  FROM vx GROUP BY route_id
),
tot AS (SELECT route_id, count(*) AS n_segments, sum(g."distance") AS total_m, sum(g."time") AS total_ms
        FROM sg GROUP BY route_id)
SELECT e.route_id, start_lat, start_lon, goal_lat, goal_lon, n_segments, total_m, total_ms
FROM ends e JOIN tot USING (route_id)"""

ONWARD_ROUTES = """
SELECT a.route_id, b.route_id AS next_route_id
FROM routes a LEFT JOIN routes b
  ON a.goal IS NOT NULL AND b.start IS NOT NULL
 AND a.goal.coordinates[1] = b.start.coordinates[1] AND a.goal.coordinates[2] = b.start.coordinates[2]
 AND a.route_id <> b.route_id"""

TRUCKS_WITH_ROUTES = """
SELECT t.truck_id, t.route_id, r.start_name, r.dest_name, r.distance_meters
FROM trucks t JOIN routes r ON r.route_id = t.route_id"""

PLACES = "SELECT id, name, pos.coordinates[2] AS lat, pos.coordinates[1] AS lon FROM places"

RESOLVED_LEGS = """
SELECT l.start, l.dest, s.name AS start_name, s.pos.coordinates[2] AS start_lat, s.pos.coordinates[1] AS start_lon,
  d.name AS dest_name, d.pos.coordinates[2] AS dest_lat, d.pos.coordinates[1] AS dest_lon
FROM legs l LEFT JOIN places s ON s.id = l.start LEFT JOIN places d ON d.id = l.dest"""

SAMPLED_PLACE_PAIRS = """
WITH s AS (SELECT id, row_number() OVER (ORDER BY md5('1:' || id)) AS rn FROM places),
k AS (SELECT * FROM s WHERE rn <= 50)
SELECT CAST((a.rn + 1) // 2 AS INTEGER) AS pair_no, a.id AS origin_id, b.id AS dest_id
FROM k a JOIN k b ON b.rn = a.rn + 1 AND a.rn % 2 = 1"""

DIMENSIONS = """
SELECT 'route' AS dim, route_id AS id, distance_meters AS dist, start_name AS start, dest_name AS dest,
  CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS mass, CAST(NULL AS DOUBLE) AS surface,
  CAST(NULL AS INTEGER) AS truck_type, CAST(NULL AS VARCHAR) AS plate
FROM routes
UNION ALL
SELECT 'truck', truck_id, NULL, route_id, NULL, year, mass_empty, surface, truck_type, plate FROM trucks"""

FLEET_ENTITIES = """
SELECT 'truck' AS kind, truck_id AS id, plate AS label FROM trucks WHERE fleet_id = 'sim-harbour'
UNION ALL
SELECT 'route', route_id, start_name || ' → ' || dest_name FROM routes WHERE fleet_id = 'sim-harbour'
UNION ALL
SELECT DISTINCT 'incident', incident_id, CAST(NULL AS VARCHAR) FROM incidents WHERE fleet_id = 'sim-harbour'"""

LATEST_ARTIFACTS = r"""
WITH m AS (
  SELECT name, regexp_extract(name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.(zip|csv)$', 1) AS kind,
    try_strptime(regexp_extract(name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.(zip|csv)$', 2),
                 '%Y-%m-%d_%H-%M') AS stamp
  FROM blob_listing
  WHERE regexp_matches(name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.(zip|csv)$')
)
SELECT kind, name, stamp FROM m WHERE stamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY stamp DESC, name DESC) = 1"""

INCIDENT_REPORTS = """
WITH a AS (SELECT CAST(floor(epoch(max(created_ts))) AS BIGINT) AS s FROM incidents),
i AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY created_ts) = 1)
SELECT incident_id, coalesce(active, true) AS active,
  a.s - CASE WHEN coalesce(active, true) THEN 600 ELSE 3600 END AS valid_from_s,
  a.s + CASE WHEN coalesce(active, true) THEN 3600 ELSE 600 END AS valid_to_s,
  CASE WHEN coalesce(reported, true) THEN a.s - CASE WHEN coalesce(active, true) THEN 600 ELSE 3600 END END
    AS reported_s
FROM i, a"""

NEAREST_INCIDENTS = f"""
WITH lp AS (
  SELECT truck_id, lat, lon FROM readings
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND truck_id IS NOT NULL AND ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY ts_ms DESC, seq DESC) = 1
),
p AS (SELECT lp.*, t.fleet_id FROM lp JOIN trucks t ON t.truck_id = lp.truck_id),
i AS (
  SELECT incident_id, fleet_id, start.coordinates[2] AS ilat, start.coordinates[1] AS ilon FROM incidents
  WHERE (reported IS NULL OR reported) AND start IS NOT NULL AND fleet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY created_ts) = 1
),
d AS (SELECT p.truck_id, i.incident_id, {_sphere('p.lat', 'p.lon', 'i.ilat', 'i.ilon')} AS distance_m
      FROM p JOIN i ON i.fleet_id = p.fleet_id AND i.ilat IS NOT NULL AND i.ilon IS NOT NULL)
SELECT truck_id, incident_id, CAST(rank AS INTEGER) AS rank, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY truck_id ORDER BY distance_m, incident_id) AS rank
  FROM d WHERE distance_m <= 10000)
WHERE rank <= 3"""


def _point_edge(plat: str, plon: str) -> str:
    k = f"cos(radians({plat}))"
    ax, ay = f"((alon - {plon}) * {k})", f"(alat - {plat})"
    bx, by = f"((blon - {plon}) * {k})", f"(blat - {plat})"
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = f"(CASE WHEN {len2} > 0 THEN -({ax} * {dx} + {ay} * {dy}) / {len2} ELSE 0.0 END)"
    t = f"greatest(0.0, least(1.0, {t}))"
    return _sphere(plat, plon, f"(alat + (blat - alat) * {t})", f"(alon + (blon - alon) * {t})")


_ON_ROUTE = _GEOMETRY + f""",
ed AS (
  SELECT * FROM (
    SELECT route_id, lat AS alat, lon AS alon,
      lead(lat) OVER (PARTITION BY route_id ORDER BY seg_no, v_no) AS blat,
      lead(lon) OVER (PARTITION BY route_id ORDER BY seg_no, v_no) AS blon
    FROM vx WHERE lat IS NOT NULL AND lon IS NOT NULL)
  WHERE blat IS NOT NULL
),
inc AS (
  SELECT * FROM incidents WHERE start IS NOT NULL AND "end" IS NOT NULL AND (active IS NULL OR active)
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY created_ts) = 1
),
pts AS (
  SELECT incident_id, 's' AS which, start.coordinates[2] AS plat, start.coordinates[1] AS plon FROM inc
  UNION ALL
  SELECT incident_id, 'e', "end".coordinates[2], "end".coordinates[1] FROM inc
),
onr AS (
  SELECT pts.incident_id, ed.route_id
  FROM pts JOIN ed ON {_point_edge('pts.plat', 'pts.plon')} <= 1.0
  WHERE pts.plat IS NOT NULL AND pts.plon IS NOT NULL
  GROUP BY pts.incident_id, ed.route_id
  HAVING count(DISTINCT pts.which) = 2
)"""

INCIDENT_ROUTES = "WITH " + _ON_ROUTE + "\nSELECT incident_id, route_id FROM onr"

AFFECTED_TRUCKS = "WITH " + _ON_ROUTE + """
SELECT DISTINCT onr.incident_id, t.truck_id, onr.route_id FROM onr JOIN trucks t ON t.route_id = onr.route_id"""

_KINEMATICS = f"""
fx AS (
  SELECT * FROM gps_fixes WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id, seq ORDER BY ts_ms) = 1
),
g1 AS (
  SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(ts_ms) OVER w AS pts
  FROM fx WINDOW w AS (PARTITION BY trip_id ORDER BY ts_ms, seq)
),
g2 AS (
  SELECT *, CASE WHEN pts IS NULL THEN 0.0 ELSE {_sphere('plat', 'plon', 'lat', 'lon')} END AS step_m,
    CASE WHEN pts IS NULL THEN 0.0 ELSE (ts_ms - pts) / 1000.0 END AS dt_s
  FROM g1
),
g3 AS (
  SELECT *, CASE WHEN pts IS NULL OR dt_s = 0 OR NOT isfinite(step_m / dt_s) THEN 0.0 ELSE step_m / dt_s END AS speed
  FROM g2
),
kin AS (
  SELECT *,
    CASE WHEN pts IS NULL OR dt_s = 0 THEN 0.0
         WHEN NOT isfinite((speed - lag(speed) OVER w) / dt_s) THEN 0.0
         ELSE (speed - lag(speed) OVER w) / dt_s END AS acceleration,
    CASE WHEN pts IS NULL THEN 0.0 ELSE
      (degrees(atan2(sin(radians(lon - plon)) * cos(radians(lat)),
                     cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon - plon))))
       + 360) % 360 END AS bearing
  FROM g3 WINDOW w AS (PARTITION BY trip_id ORDER BY ts_ms, seq)
)"""

TRACK_KINEMATICS = "WITH " + _KINEMATICS + """
SELECT trip_id, seq, ts_ms, step_m, speed, acceleration, bearing FROM kin"""

DOWNSAMPLED_TRACK = "WITH " + _KINEMATICS + """,
nb AS (SELECT *, (row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) - 1) // 120 AS grp,
          row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) AS rn FROM kin)
SELECT trip_id, grp, arg_max(seq, rn) AS seq, arg_max(ts_ms, rn) AS ts_ms, arg_max(lat, rn) AS lat,
  arg_max(lon, rn) AS lon, count(*) AS ticks, avg(speed) AS interval_speed
FROM nb GROUP BY trip_id, grp"""

LATE_READING_AUDIT = """
WITH r AS (SELECT * FROM readings WHERE ts_ms IS NOT NULL AND route_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT route_id, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, count(*) AS n,
  count(*) FILTER (WHERE epoch_us(received_ts) // 1000 - ts_ms > 600000) AS n_late_10m,
  count(*) FILTER (WHERE epoch_us(received_ts) // 1000 - ts_ms > 3600000) AS n_late_1h,
  max(epoch_us(received_ts) // 1000 - ts_ms) AS max_lag_ms
FROM r GROUP BY ALL"""

DEDUPLICATED_READINGS = """
SELECT seq, trip_id, ts_ms, arrived, truck_id, route_id, speed, lat, lon FROM readings
WHERE trip_id IS NOT NULL AND ts_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, ts_ms, arrived ORDER BY seq) = 1"""

HISTORY_TEXT_EXTRACT = """
SELECT trip_id, batch_id, route_id, label_final_acc_sec, ts_acc_meters, ts_incident FROM trip_snapshots"""

TELEMETRY_EXTRACT = f"""
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
SELECT 'stream_info' AS stream_info, r.seq, r.truck_id, r.plate, r.route_id, r.trip_id, r.mass,
  {hu('r.consumption', 2)} AS consumption, r.ts_ms, r.lat, r.lon, {hu('r.speed', 2)} AS speed,
  {hu('r.acceleration', 2)} AS acceleration, 'debug_info' AS debug_info, t.year, {hu('t.surface', 2)} AS surface,
  {hu('t.cw', 2)} AS cw, r.incident, r.road_type, t.truck_type, 'warning_info' AS warning_info,
  r.speed_tier, r.brake_tier, r.acceleration_tier
FROM r LEFT JOIN trucks t ON t.truck_id = r.truck_id"""

STYLE_FEATURES = """
WITH f AS (
  SELECT * FROM trip_snapshots
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_ts DESC, batch_id DESC) = 1
),
k AS (
  SELECT trip_id, avg_speed, avg_acceleration, avg_consumption FROM f
  WHERE label_final_acc_sec IS NOT NULL AND avg_speed IS NOT NULL AND NOT isnan(avg_speed)
    AND avg_acceleration IS NOT NULL AND NOT isnan(avg_acceleration)
    AND avg_consumption IS NOT NULL AND NOT isnan(avg_consumption)
),
s AS (SELECT stddev_samp(avg_speed) AS s1, stddev_samp(avg_acceleration) AS s2, stddev_samp(avg_consumption) AS s3 FROM k)
SELECT trip_id,
  CASE WHEN s1 = 0 OR s1 IS NULL THEN 0.0 ELSE avg_speed / s1 END AS speed_scaled,
  CASE WHEN s2 = 0 OR s2 IS NULL THEN 0.0 ELSE avg_acceleration / s2 END AS acceleration_scaled,
  CASE WHEN s3 = 0 OR s3 IS NULL THEN 0.0 ELSE avg_consumption / s3 END AS consumption_scaled
FROM k, s"""

DELAY_FEATURES = f"""
WITH lab AS (
  SELECT * FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL AND route_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_ts DESC, batch_id DESC) = 1
),
base AS (
  SELECT route_id, CASE WHEN count(*) > 0 THEN
    (CASE WHEN sum(label_final_acc_sec * 100) >= 0 THEN (sum(label_final_acc_sec * 100) * 2 + count(*)) // (count(*) * 2)
          ELSE -((-sum(label_final_acc_sec * 100) * 2 + count(*)) // (count(*) * 2)) END) / 100.0 END AS mean_duration_s
  FROM lab GROUP BY route_id
),
s AS (
  SELECT * FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id, batch_id ORDER BY snapshot_ts) = 1
),
ti AS (SELECT truck_id, CAST(row_number() OVER (ORDER BY count(*) DESC, truck_id) - 1 AS INTEGER) AS truck_index
       FROM s WHERE truck_id IS NOT NULL GROUP BY truck_id),
ri AS (SELECT route_id, CAST(row_number() OVER (ORDER BY count(*) DESC, route_id) - 1 AS INTEGER) AS route_index
       FROM s WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT s.trip_id, s.batch_id, ti.truck_index, s.mass, ri.route_index, s.avg_speed, s.avg_acceleration,
  CAST({_last('s.ts_acc_meters', 'BIGINT')} AS BIGINT) AS meters, s.acc_sec,
  s.last_tyre_tier AS tyre_tier, s.last_engine_tier AS engine_tier, s.last_condition_tier AS condition_tier,
  s.last_road_type AS road_type,
  CAST({_last('s.ts_acc_warn', 'INTEGER')} AS INTEGER) AS acc_tier,
  CAST({_last('s.ts_brake_warn', 'INTEGER')} AS INTEGER) AS brake_tier,
  CAST({_last('s.ts_speed_warn', 'INTEGER')} AS INTEGER) AS speed_tier,
  -({hu('b.mean_duration_s - s.label_final_acc_sec', 2)}) AS delay_s
FROM s LEFT JOIN ti ON ti.truck_id = s.truck_id LEFT JOIN ri ON ri.route_id = s.route_id
LEFT JOIN base b ON b.route_id = s.route_id"""

def _json_list(col: str, typ: str) -> str:
    return f"(CASE WHEN coalesce(json_valid(lower({col})), false) THEN TRY_CAST(CAST(lower({col}) AS JSON) AS {typ}[]) END)"


SEQUENCE_FEATURES = f"""
WITH s AS (
  SELECT * FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id, batch_id ORDER BY snapshot_ts) = 1
),
p AS (
  SELECT trip_id, batch_id, {_json_list('ts_incident', 'BOOLEAN')} AS i, {_json_list('ts_acc_sec', 'DOUBLE')} AS sec,
    {_json_list('ts_acc_meters', 'DOUBLE')} AS m
  FROM s
),
k AS (
  SELECT trip_id, batch_id, list_transform(i, lambda x: CASE WHEN x THEN 1.0 WHEN NOT x THEN 0.0 END) AS i, sec, m
  FROM p
  WHERE i IS NOT NULL AND sec IS NOT NULL AND m IS NOT NULL AND len(i) = len(sec) AND len(sec) = len(m)
),
c AS (
  SELECT trip_id, batch_id, greatest(len(i) - 100, 0) AS skip, least(len(i), 100) AS n, i, sec, m FROM k
)
SELECT trip_id, batch_id, CAST(step AS INTEGER) AS step,
  CASE WHEN step <= n THEN i[skip + step] ELSE 0.0 END AS incident,
  CASE WHEN step <= n THEN sec[skip + step] ELSE 0.0 END AS seconds,
  CASE WHEN step <= n THEN m[skip + step] ELSE 0.0 END AS metres
FROM c, range(1, 101) AS r(step)"""

APPENDED_INCIDENTS = """
WITH d AS (SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY created_ts) = 1),
ex AS (SELECT incident_id, fleet_id, speed, active, reported FROM d WHERE fleet_id IS NOT NULL),
nw AS (
  SELECT md5(concat_ws('|', 'sim-harbour', to_json(start.coordinates), to_json("end".coordinates))) AS incident_id,
    'sim-harbour' AS fleet_id, coalesce(speed, 1.0) AS speed, coalesce(active, true) AS active,
    coalesce(reported, true) AS reported
  FROM d WHERE fleet_id IS NULL
)
SELECT * FROM ex
UNION ALL
SELECT DISTINCT * FROM nw WHERE incident_id NOT IN (SELECT incident_id FROM ex)"""

BY_JOB = {
    "append_incidents": APPENDED_INCIDENTS,
    "sequence_features": SEQUENCE_FEATURES,
    "condition_tiers": CONDITION_TIERS,
    "specific_consumption": SPECIFIC_CONSUMPTION,
    "expected_consumption": EXPECTED_CONSUMPTION,
    "parse_weather": PARSED_WEATHER,
    "classify_weather": CLASSIFIED_WEATHER,
    "weather_enrichment": WEATHER_ENRICHMENT,
    "import_route_geometry": IMPORTED_ROUTE_GEOMETRY,
    "classify_segments": CLASSIFIED_SEGMENTS,
    "route_summary": ROUTE_SUMMARY,
    "onward_routes": ONWARD_ROUTES,
    "trucks_with_routes": TRUCKS_WITH_ROUTES,
    "read_places": PLACES,
    "resolve_legs": RESOLVED_LEGS,
    "sample_place_pairs": SAMPLED_PLACE_PAIRS,
    "export_dimensions": DIMENSIONS,
    "lookup_fleet_entities": FLEET_ENTITIES,
    "latest_artifacts": LATEST_ARTIFACTS,
    "incident_reports": INCIDENT_REPORTS,
    "nearest_incidents": NEAREST_INCIDENTS,
    "incident_routes": INCIDENT_ROUTES,
    "affected_trucks": AFFECTED_TRUCKS,
    "track_kinematics": TRACK_KINEMATICS,
    "downsample_track": DOWNSAMPLED_TRACK,
    "late_reading_audit": LATE_READING_AUDIT,
    "deduplicate_readings_stream": DEDUPLICATED_READINGS,
    "export_trip_history_text": HISTORY_TEXT_EXTRACT,
    "export_telemetry_extract": TELEMETRY_EXTRACT,
    "style_features": STYLE_FEATURES,
    "delay_features": DELAY_FEATURES,
}
