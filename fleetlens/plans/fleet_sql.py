"""Reference SQL (DuckDB dialect) stating the results of the trip and status jobs.

Tables are views under their own names. Rounding follows the jobs: half-up on
the decimal form of a value, means of two-decimal values computed in integer
hundredths, and route fractions rounded half-even as exact ratios. These
statements are deliberately plain (row numbers and self-joins) so that they
state the result independently of the Spark plans.
"""

from __future__ import annotations


def hu(x: str, d: int) -> str:
    """Half-up rounding of ``x`` to ``d`` decimals on its shortest decimal form."""
    return (f"(CASE WHEN isnan({x}) THEN {x} ELSE "
            f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {d}) AS DOUBLE) END)")


def hund(x: str) -> str:
    """``round(x, 2)`` in whole hundredths; NaN and null give null."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE CAST(round({hu(x, 2)} * 100) AS BIGINT) END)"


def div_hu(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero (den > 0)."""
    return (f"(CASE WHEN {num} >= 0 THEN ({num} * 2 + {den}) // ({den} * 2) "
            f"ELSE -((-({num}) * 2 + {den}) // ({den} * 2)) END)")


def mean_hu(total: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN {div_hu(total, n)} / 100.0 END)"


def half_even_int(h: str) -> str:
    """A sum of hundredths rounded half-even to a whole number."""
    q = f"(({h}) // 100)"
    r = f"(({h}) - {q} * 100)"
    return f"(CASE WHEN {r} > 50 OR ({r} = 50 AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"


def frac_even4(num: str, den: str) -> str:
    """Exact half-even rounding of ``num / den`` to 4 decimals; null when den = 0."""
    n = f"(CAST({num} AS HUGEINT) * 10000)"
    fl = f"({n} // {den})"
    rem = f"({n} - {fl} * {den})"
    return (f"(CASE WHEN {den} = 0 THEN NULL ELSE CAST(CASE WHEN 2 * {rem} > {den} "
            f"OR (2 * {rem} = {den} AND {fl} % 2 = 1) THEN {fl} + 1 ELSE {fl} END AS DOUBLE) / 10000.0 END)")


def ts_s(x: str) -> str:
    return div_hu(x, "1000")


# Distinct placeable readings with their order in the trip.
ORDERED_READINGS = f"""
r AS (
  SELECT * FROM readings
  WHERE trip_id IS NOT NULL AND ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms, seq) AS pos,
    row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) AS rpos,
    {hu('interval_speed * interval_s', 2)} AS im
  FROM r
)"""

# One row per trip: the trip-state fold, plus the last reading's fields (prefix l_).
TRIPS = ORDERED_READINGS + f""",
agg AS (
  SELECT trip_id,
    count(*) AS n_readings,
    count(*) FILTER (WHERE arrived = 1) AS n_arrivals,
    sum(coalesce({hund('im')}, 0)) AS dist_h,
    sum({hund('speed')}) AS sp_h, count({hund('speed')}) AS sp_n, coalesce(bool_or(isnan(speed)), false) AS sp_nan,
    sum({hund('acceleration')}) AS ac_h, count({hund('acceleration')}) AS ac_n, coalesce(bool_or(isnan(acceleration)), false) AS ac_nan,
    sum({hund('consumption')}) AS co_h, count({hund('consumption')}) AS co_n, coalesce(bool_or(isnan(consumption)), false) AS co_nan
  FROM o GROUP BY trip_id
),
trips AS (
  SELECT a.trip_id, f.truck_id, f.route_id, f.plate, f.mass,
    {ts_s('f.ts_ms')} AS first_s, {ts_s('l.ts_ms')} AS last_s,
    {ts_s('l.ts_ms')} - {ts_s('f.ts_ms')} AS duration_s,
    l.lat AS last_lat, l.lon AS last_lon, l.speed AS last_speed, l.road_type AS last_road_type,
    l.arrived AS last_arrived,
    CASE WHEN sp_nan THEN 'NaN'::DOUBLE ELSE {mean_hu('sp_h', 'sp_n')} END AS avg_speed,
    CASE WHEN ac_nan THEN 'NaN'::DOUBLE ELSE {mean_hu('ac_h', 'ac_n')} END AS avg_acceleration,
    CASE WHEN co_nan THEN 'NaN'::DOUBLE ELSE {mean_hu('co_h', 'co_n')} END AS avg_consumption,
    {half_even_int('dist_h')} AS distance_m,
    n_readings, n_arrivals,
    l.consumption AS l_consumption, l.acceleration AS l_acceleration, l.arrived_text AS l_arrived_text,
    l.truck_type AS l_truck_type, l.speed_tier AS l_speed_tier, l.brake_tier AS l_brake_tier,
    l.acceleration_tier AS l_acceleration_tier, l.engine_tier AS l_engine_tier,
    l.tyre_tier AS l_tyre_tier, l.condition_tier AS l_condition_tier, l.incident AS l_incident
  FROM agg a
  JOIN o f ON f.trip_id = a.trip_id AND f.pos = 1
  JOIN o l ON l.trip_id = a.trip_id AND l.rpos = 1
)"""

# Route baselines from the history: last labelled snapshot per trip, then trip-weighted means.
BASELINES = f"""
lab AS (
  SELECT * FROM trip_snapshots
  WHERE label_final_acc_sec IS NOT NULL AND route_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_ts DESC, batch_id DESC) = 1
),
base AS (
  SELECT route_id, count(*) AS n_trips,
    {mean_hu('sum(label_final_acc_sec * 100)', 'count(label_final_acc_sec)')} AS mean_duration_s,
    {mean_hu('sum(CAST(round(avg_speed * 100) AS BIGINT))', 'count(avg_speed)')} AS mean_speed,
    {mean_hu('sum(CAST(round(avg_acceleration * 100) AS BIGINT))', 'count(avg_acceleration)')} AS mean_acceleration,
    {mean_hu('sum(CASE WHEN isnan(avg_consumption) THEN NULL ELSE CAST(round(avg_consumption * 100) AS BIGINT) END)', 'count(CASE WHEN isnan(avg_consumption) THEN NULL ELSE avg_consumption END)')} AS mean_consumption
  FROM lab GROUP BY route_id
)"""

# Wide per-truck status rows (publishable trips, latest per truck).
STATUS = TRIPS + "," + BASELINES + f""",
ts AS (
  SELECT t.*,
    coalesce(CAST(round(rt.distance_meters) AS BIGINT), 100000) AS route_length_m,
    coalesce(b.mean_duration_s, 15000.0) AS mean_duration_s
  FROM trips t
  LEFT JOIN routes rt ON rt.route_id = t.route_id
  LEFT JOIN base b ON b.route_id = t.route_id
  WHERE t.n_arrivals < 2
),
st AS (
  SELECT *,
    {frac_even4('distance_m', 'route_length_m')} AS progress_fraction,
    first_s AS departure_s,
    first_s + trunc(mean_duration_s)::BIGINT AS arrival_s,
    CAST(0 AS BIGINT) AS delay_s,
    0 AS driver_class
  FROM ts
  WHERE truck_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY truck_id ORDER BY last_s DESC, first_s DESC, trip_id DESC) = 1
),
cur AS (
  SELECT *, {hu('l_consumption', 2)} AS cur_cons,
    CASE WHEN avg_consumption IS NULL OR l_consumption IS NULL OR isnan(avg_consumption) OR isnan(l_consumption) THEN NULL
         WHEN {hu('l_consumption', 2)} = 0 THEN CASE WHEN avg_consumption > 0 THEN 0 ELSE 2 END
         WHEN avg_consumption / {hu('l_consumption', 2)} >= 1 THEN 0
         WHEN avg_consumption / {hu('l_consumption', 2)} + 0.05 >= 1 THEN 1
         ELSE 2 END AS cons_tier
  FROM st
),
warn AS (
  SELECT *,
    (coalesce(l_acceleration_tier = 1, false)::INT + coalesce(l_speed_tier = 1, false)::INT
     + coalesce(l_brake_tier = 1, false)::INT + coalesce(l_engine_tier = 1, false)::INT
     + coalesce(l_tyre_tier = 1, false)::INT + coalesce(l_condition_tier = 1, false)::INT
     + coalesce(cons_tier = 1, false)::INT) AS n_tier1,
    (coalesce(l_acceleration_tier = 2, false)::INT + coalesce(l_speed_tier = 2, false)::INT
     + coalesce(l_brake_tier = 2, false)::INT + coalesce(l_engine_tier = 2, false)::INT
     + coalesce(l_tyre_tier = 2, false)::INT + coalesce(l_condition_tier = 2, false)::INT
     + coalesce(cons_tier = 2, false)::INT) AS n_tier2,
    {div_hu('delay_s', '60')} AS delay_min
  FROM cur
)"""

TRIP_STATE = "WITH " + TRIPS + """
SELECT trip_id, truck_id, route_id, plate, mass, first_s, last_s, duration_s, last_lat, last_lon,
  last_speed, last_road_type, last_arrived, avg_speed, avg_acceleration, avg_consumption,
  distance_m, n_readings, n_arrivals
FROM trips"""

NORMALIZED_READINGS = f"""
SELECT seq, {hu('speed', 2)} AS speed, {hu('consumption', 2)} AS consumption,
  {hu('acceleration', 2)} AS acceleration, {hu('interval_speed * interval_s', 2)} AS interval_m,
  {ts_s('ts_ms')} AS ts_s
FROM readings"""

TRIP_SERIES = "WITH " + ORDERED_READINGS + f"""
SELECT trip_id, pos, ts_ms, lat, lon, im AS interval_m, {hu('speed', 2)} AS speed,
  {hu('consumption', 2)} AS consumption, {hu('acceleration', 2)} AS acceleration,
  speed_tier, brake_tier, acceleration_tier, incident, tyre_tier, engine_tier, arrived
FROM o"""

_RUNNING = ORDERED_READINGS + f""",
run AS (
  SELECT o.*,
    first_value(route_id) OVER w AS first_route_id,
    {ts_s('ts_ms')} - {ts_s('first_value(ts_ms) OVER w')} AS elapsed_s,
    {half_even_int(f"sum(coalesce({hund('im')}, 0)) OVER w")} AS cum_m,
    sum({hund('speed')}) OVER w AS sp_h, count({hund('speed')}) OVER w AS sp_n,
    coalesce(bool_or(isnan(speed)) OVER w, false) AS sp_nan,
    sum({hund('acceleration')}) OVER w AS ac_h, count({hund('acceleration')}) OVER w AS ac_n,
    coalesce(bool_or(isnan(acceleration)) OVER w, false) AS ac_nan,
    sum({hund('consumption')}) OVER w AS co_h, count({hund('consumption')}) OVER w AS co_n,
    coalesce(bool_or(isnan(consumption)) OVER w, false) AS co_nan
  FROM o
  WINDOW w AS (PARTITION BY trip_id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
runl AS (
  SELECT run.*, coalesce(CAST(round(rt.distance_meters) AS BIGINT), 100000) AS route_length_m
  FROM run LEFT JOIN routes rt ON rt.route_id = run.first_route_id
)"""

READING_PROGRESS = "WITH " + _RUNNING + f"""
SELECT trip_id, pos, elapsed_s, cum_m, {frac_even4('cum_m', 'route_length_m')} AS progress
FROM runl"""

TRIP_HISTORY_SNAPSHOTS = "WITH " + _RUNNING + f""",
lbl AS (
  SELECT trip_id, arg_max(elapsed_s, pos) AS label_final_s
  FROM run WHERE arrived = 1 GROUP BY trip_id
)
SELECT runl.trip_id, seq, ts_ms, truck_id, route_id, elapsed_s, cum_m AS distance_m,
  {frac_even4('cum_m', 'route_length_m')} AS progress,
  CASE WHEN sp_nan THEN 'NaN'::DOUBLE ELSE {mean_hu('sp_h', 'sp_n')} END AS avg_speed,
  CASE WHEN ac_nan THEN 'NaN'::DOUBLE ELSE {mean_hu('ac_h', 'ac_n')} END AS avg_acceleration,
  CASE WHEN co_nan THEN 'NaN'::DOUBLE ELSE {mean_hu('co_h', 'co_n')} END AS avg_consumption,
  arrived, lbl.label_final_s
FROM runl LEFT JOIN lbl ON lbl.trip_id = runl.trip_id"""

ARRIVED_TRIPS = "WITH " + TRIPS + """
SELECT trip_id, truck_id, duration_s AS elapsed_s FROM trips WHERE l_arrived_text = 'arr_true'"""

PUBLISHABLE_TRIPS = "WITH " + TRIPS + """
SELECT trip_id, n_arrivals FROM trips WHERE n_arrivals < 2"""

SPEED_MOVING_AVERAGE = "WITH " + ORDERED_READINGS + f"""
SELECT trip_id, pos,
  avg({hu('speed', 2)}) OVER (PARTITION BY trip_id ORDER BY ts_ms, seq ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev3_speed
FROM o"""

ARRIVAL_LABELS = "WITH " + ORDERED_READINGS + f"""
SELECT a.trip_id, {ts_s('a.ts_ms')} - {ts_s('f.ts_ms')} AS final_duration_s, a.ts_ms AS arrived_ms, a.n AS n_arrivals
FROM (
  SELECT trip_id, ts_ms, count(*) OVER (PARTITION BY trip_id) AS n
  FROM o WHERE arrived = 1
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ts_ms DESC, seq DESC) = 1
) a JOIN o f ON f.trip_id = a.trip_id AND f.pos = 1"""

ARRIVAL_ESTIMATES = "WITH " + TRIPS + "," + BASELINES + """
SELECT t.trip_id, t.first_s, coalesce(b.mean_duration_s, 15000.0) AS mean_duration_s,
  t.first_s + trunc(coalesce(b.mean_duration_s, 15000.0))::BIGINT AS arrival_s, CAST(0 AS BIGINT) AS delay_s
FROM trips t LEFT JOIN base b ON b.route_id = t.route_id"""

ARRIVAL_FORECAST_ERRORS = "WITH " + TRIPS + """,
arrived AS (
  SELECT trip_id, route_id, duration_s,
    (SELECT max(version) FROM published_baselines WHERE epoch(strptime(version, '%Y-%m-%d_%H-%M')) <= first_s) AS version
  FROM trips WHERE l_arrived_text = 'arr_true' AND route_id IS NOT NULL
),
errors AS (
  SELECT a.route_id, b.mean_duration_s, duration_s - CAST(trunc(coalesce(b.mean_duration_s, 15000)) AS BIGINT) AS error_s
  FROM arrived a LEFT JOIN (SELECT DISTINCT version, route_id, mean_duration_s FROM published_baselines) b
    ON a.version = b.version AND a.route_id = b.route_id
)
SELECT route_id, count(*) AS n_trips, count(*) FILTER (WHERE mean_duration_s IS NULL) AS n_default,
  avg(error_s) AS mean_error_s, avg(abs(error_s)) AS mean_abs_error_s
FROM errors GROUP BY route_id"""

DECODED_CODES = "WITH " + TRIPS + """
SELECT trip_id,
  CASE l.last_road_type WHEN 0 THEN 'URBAN' WHEN 1 THEN 'INTERURBAN' WHEN 2 THEN 'HIGHWAY'
    WHEN 3 THEN 'FREEWAY' WHEN 5 THEN 'TRUCKARRIVED' ELSE 'NO ROAD' END AS road_name,
  CASE l.l_truck_type WHEN 0 THEN 'LOCAL' WHEN 1 THEN 'LONG_DISTANCE'
    WHEN 2 THEN 'LONG_DISTANCE_TRAILER' ELSE 'NO TRUCK' END AS truck_type_name
FROM trips l"""

SERVICE_SCHEDULE = f"""
SELECT truck_id, CAST(15000 - 500 * (2020 - year) AS INTEGER) AS interval_km,
  CASE WHEN year IS NULL OR next_service_km IS NULL OR 15000 - 500 * (2020 - year) = 0 THEN NULL
       ELSE CAST({hu('(1 - next_service_km / (15000 - 500 * (2020 - year))::DOUBLE) * 100', 0)} AS INTEGER) END AS progress_pct
FROM trucks"""

CURRENT_FLEET_STATUS = "WITH " + STATUS + """
SELECT truck_id, trip_id, route_id, last_s, last_lat AS lat, last_lon AS lon, last_speed AS speed,
  CASE WHEN progress_fraction IS NULL THEN NULL ELSE CAST(trunc(progress_fraction * 100) AS INTEGER) END AS progress_pct,
  departure_s, arrival_s, delay_s, driver_class, last_arrived AS arrived
FROM st"""

CONSUMPTION_STATUS = "WITH " + STATUS + """
SELECT truck_id, avg_consumption AS normal, cur_cons AS current, cons_tier AS tier FROM cur"""

WARNING_COUNTS = "WITH " + STATUS + """
SELECT truck_id, n_tier1, n_tier2, n_tier1 + n_tier2 > 0 AS any_warning FROM warn"""

ECO_SCORE = "WITH " + STATUS + f""",
eco AS (
  SELECT truck_id,
    {hu('(6 - (l_acceleration_tier + l_speed_tier + l_brake_tier)) / 6.0 * avg_consumption / (CASE WHEN cur_cons = 0 THEN 0.1 ELSE cur_cons END) * 100', 1)} AS score
  FROM cur
)
SELECT truck_id, score, least(score, 100.0) AS gauge FROM eco"""

ABOVE_AVERAGE_FLAGS = "WITH " + STATUS + f"""
SELECT truck_id,
  {hu('last_speed', 2)} > avg_speed AS speed_above,
  {hu('l_acceleration', 2)} > avg_acceleration AS acceleration_above,
  cur_cons > avg_consumption AS consumption_above
FROM cur"""

DRIVER_FLAGS = "WITH " + STATUS + f"""
SELECT truck_id,
  CAST(coalesce(l_acceleration_tier > 0, false)::INT + coalesce(l_speed_tier > 0, false)::INT
       + coalesce(l_brake_tier > 0, false)::INT AS INTEGER) AS n_driver_warnings,
  l_incident AS in_incident,
  {hu('last_speed * 3.6', 1)} > 0 AS moving
FROM st"""

FILTERED_BY_DELAY_ALERTS = "WITH " + STATUS + """
SELECT truck_id, delay_min, n_tier1 + n_tier2 > 0 AS any_warning
FROM warn
WHERE ((delay_min >= 0 AND delay_min <= 90) OR delay_min < 0 OR delay_min > 90) AND n_tier1 + n_tier2 > 0"""

FLEET_KPIS = "WITH " + STATUS + """,
p AS (
  SELECT *, coalesce(((delay_min >= 0 AND delay_min <= 90) OR delay_min < 0 OR delay_min > 90)
                     AND n_tier1 + n_tier2 > 0, false) AS passing
  FROM warn
)
SELECT CAST(coalesce(sum(n_tier1 + n_tier2) FILTER (WHERE passing), 0) AS BIGINT) AS total_warnings,
  count(*) FILTER (WHERE passing AND n_tier1 + n_tier2 > 0) AS trucks_warned,
  count(*) FILTER (WHERE passing AND delay_s > 0) AS trucks_late,
  count(*) FILTER (WHERE passing) AS n_passing,
  count(*) AS n_trucks
FROM p"""

DELAY_HISTOGRAM = "WITH " + STATUS + """,
buckets(bucket, lo, hi) AS (
  VALUES ('early', NULL, -1), ('0', 0, 0), ('1-15', 1, 15), ('16-30', 16, 30),
         ('31-45', 31, 45), ('46-60', 46, 60), ('over 60', 61, NULL)
)
SELECT b.bucket, count(w.truck_id) AS trucks
FROM buckets b LEFT JOIN warn w
  ON w.delay_min IS NOT NULL AND (b.lo IS NULL OR w.delay_min >= b.lo) AND (b.hi IS NULL OR w.delay_min <= b.hi)
GROUP BY b.bucket"""

FLEET_DISPLAY = "WITH " + STATUS + f"""
SELECT truck_id, {hu('last_speed * 3.6', 1)} AS speed_kmh, {hu('mass / 1000', 1)} AS tonnes,
  CASE WHEN delay_min > 0 THEN '+' || delay_min::VARCHAR ELSE delay_min::VARCHAR END AS delay_text,
  strftime(timezone('Europe/Berlin', to_timestamp(departure_s)), '%-H:%M') AS departure_clock,
  strftime(timezone('Europe/Berlin', to_timestamp(arrival_s)), '%-H:%M') AS arrival_clock
FROM warn"""

SORTED_FLEET = "WITH " + STATUS + """
SELECT truck_id, last_speed AS speed,
  CAST(row_number() OVER (ORDER BY truck_id ASC NULLS LAST) AS INTEGER) AS rank
FROM st"""

TRIP_FINALS = """
SELECT trip_id, route_id, label_final_acc_sec, avg_speed, avg_acceleration, avg_consumption, batch_id
FROM trip_snapshots
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_ts DESC, batch_id DESC) = 1"""

ROUTE_BASELINES = "WITH " + BASELINES + """
SELECT route_id, n_trips, mean_duration_s, mean_speed, mean_acceleration, mean_consumption FROM base"""

_DELAY_LABELS = BASELINES + f""",
dl AS (
  SELECT s.trip_id, s.batch_id, s.route_id, s.label_final_acc_sec, b.mean_duration_s,
    {hu('b.mean_duration_s - s.label_final_acc_sec', 2)} AS label
  FROM (SELECT * FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trip_id, batch_id ORDER BY snapshot_ts) = 1) s
  LEFT JOIN base b ON b.route_id = s.route_id
)"""

DELAY_LABELS = "WITH " + _DELAY_LABELS + """
SELECT trip_id, batch_id, route_id, label_final_acc_sec, mean_duration_s, label, -label AS delay_s FROM dl"""

STANDARDIZED_LABELS = "WITH " + _DELAY_LABELS + """,
s AS (SELECT avg(label) AS m, stddev_samp(label) AS sd FROM dl WHERE label IS NOT NULL)
SELECT trip_id, batch_id, label, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (label - m) / sd END AS z
FROM dl, s WHERE label IS NOT NULL"""

LABELLED_SNAPSHOTS = """
SELECT trip_id, batch_id, route_id, acc_sec, label_final_acc_sec
FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL"""

ROUTE_DURATION_BY_SNAPSHOT = """
SELECT route_id, count(*) AS n_snapshots, avg(label_final_acc_sec) AS mean_duration_s
FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL AND route_id IS NOT NULL
GROUP BY route_id"""


def _last(col: str, typ: str) -> str:
    parsed = f"try_cast(json(lower({col})) AS {typ}[])"
    return (f"(CASE WHEN {col} IS NULL OR {col} = '' THEN NULL "
            f"WHEN json_valid(lower({col})) AND json_type(lower({col})) = 'ARRAY' AND {parsed} IS NOT NULL "
            f"THEN {parsed}[-1] ELSE 0 END)")


LAST_OF_SERIES = f"""
SELECT trip_id, batch_id,
  CAST({_last('ts_acc_meters', 'BIGINT')} AS BIGINT) AS last_meters,
  CAST({_last('ts_distance_pct', 'DOUBLE')} AS DOUBLE) AS last_pct,
  CAST({_last('ts_acc_warn', 'INTEGER')} AS INTEGER) AS last_acc_warn,
  CAST({_last('ts_brake_warn', 'INTEGER')} AS INTEGER) AS last_brake_warn,
  CAST({_last('ts_speed_warn', 'INTEGER')} AS INTEGER) AS last_speed_warn
FROM trip_snapshots"""

TRAINING_SAMPLE = """
SELECT trip_id, batch_id,
  row_number() OVER (ORDER BY md5(trip_id || ':' || CAST(batch_id AS VARCHAR) || ':1')) AS rank
FROM (SELECT DISTINCT trip_id, batch_id FROM trip_snapshots WHERE label_final_acc_sec IS NOT NULL)"""

BY_JOB = {
    "trip_state": TRIP_STATE,
    "normalize_readings": NORMALIZED_READINGS,
    "trip_series": TRIP_SERIES,
    "reading_progress_series": READING_PROGRESS,
    "trip_history_snapshots": TRIP_HISTORY_SNAPSHOTS,
    "arrived_trips": ARRIVED_TRIPS,
    "publishable_trips": PUBLISHABLE_TRIPS,
    "arrival_forecast_errors": ARRIVAL_FORECAST_ERRORS,
    "speed_moving_average": SPEED_MOVING_AVERAGE,
    "arrival_labels": ARRIVAL_LABELS,
    "arrival_estimates": ARRIVAL_ESTIMATES,
    "decode_codes": DECODED_CODES,
    "service_schedule": SERVICE_SCHEDULE,
    "current_fleet_status": CURRENT_FLEET_STATUS,
    "consumption_status": CONSUMPTION_STATUS,
    "warning_counts": WARNING_COUNTS,
    "eco_score": ECO_SCORE,
    "above_average_flags": ABOVE_AVERAGE_FLAGS,
    "driver_flags": DRIVER_FLAGS,
    "filter_by_delay_alerts": FILTERED_BY_DELAY_ALERTS,
    "fleet_kpis": FLEET_KPIS,
    "delay_histogram": DELAY_HISTOGRAM,
    "fleet_display": FLEET_DISPLAY,
    "sort_fleet": SORTED_FLEET,
    "trip_finals": TRIP_FINALS,
    "route_baselines": ROUTE_BASELINES,
    "delay_labels": DELAY_LABELS,
    "standardize_labels": STANDARDIZED_LABELS,
    "labelled_snapshots": LABELLED_SNAPSHOTS,
    "route_duration_by_snapshot": ROUTE_DURATION_BY_SNAPSHOT,
    "last_of_series": LAST_OF_SERIES,
    "training_sample": TRAINING_SAMPLE,
}
