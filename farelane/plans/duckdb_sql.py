"""Portable SQL statements of the questions, for DuckDB over views named like the tables.

The views are ``geo_trips``, ``zoned_trips``, ``zones`` and ``trip_lines``.
Each statement states what its question returns independently of the Spark
code path, so tests run both and compare the results. Shared fragments (the
strict parse of text fields, the valid-trip measures) are composed into the
statements below.
"""

from farelane.functions.parsing import INTEGER_PATTERN, LENIENT_TIMESTAMP_PATTERN, NUMBER_PATTERN


def _num(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{NUMBER_PATTERN}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{LENIENT_TIMESTAMP_PATTERN}') THEN TRY_CAST(trim({c}) AS TIMESTAMP) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{INTEGER_PATTERN}') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _money(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


# Parsed vendor, times and coordinates of every coordinate trip.
PARSED_GEO_TRIPS = f"""
SELECT {_int('VendorID')} AS vendor_id,
       {_ts('tpep_pickup_datetime')} AS pickup_time,
       {_ts('tpep_dropoff_datetime')} AS dropoff_time,
       {_num('pickup_longitude')} AS pu_lon, {_num('pickup_latitude')} AS pu_lat,
       {_num('dropoff_longitude')} AS do_lon, {_num('dropoff_latitude')} AS do_lat
FROM geo_trips
"""

# Valid coordinate trips with great-circle km and metered minutes.
VALID_TRIP_MEASURES = f"""
SELECT vendor_id, pickup_time, dropoff_time,
       2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km,
       date_diff('microsecond', pickup_time, dropoff_time) / 60000000.0::DOUBLE AS duration_minutes
FROM (
    SELECT *,
           pow(sin(radians(do_lat - pu_lat) / 2), 2)
           + cos(radians(pu_lat)) * cos(radians(do_lat)) * pow(sin(radians(do_lon - pu_lon) / 2), 2) AS a
    FROM ({PARSED_GEO_TRIPS})
    WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
      AND pu_lon BETWEEN -180 AND 180 AND pu_lat BETWEEN -90 AND 90
      AND do_lon BETWEEN -180 AND 180 AND do_lat BETWEEN -90 AND 90
)
"""

TRIP_METRICS = f"""
SELECT vendor_id, pickup_time, dropoff_time, distance_km, duration_minutes FROM ({VALID_TRIP_MEASURES})
"""

LONGEST_TRIP_PER_VENDOR = f"""
SELECT vendor_id, distance_km, duration_minutes, pickup_time, dropoff_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id
                                 ORDER BY distance_km DESC, pickup_time, dropoff_time) AS n
    FROM ({VALID_TRIP_MEASURES})
) WHERE n = 1
"""

LONGEST_TRIPS_TOP3_PER_VENDOR = f"""
SELECT vendor_id, CAST(n AS INTEGER) AS rank, distance_km, duration_minutes, pickup_time, dropoff_time
FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id
                                 ORDER BY distance_km DESC, pickup_time, dropoff_time) AS n
    FROM ({VALID_TRIP_MEASURES})
) WHERE n <= 3
"""

LONGEST_TRIP_PER_VENDOR_DAY = f"""
SELECT vendor_id, pickup_date, distance_km, duration_minutes, pickup_time, dropoff_time
FROM (
    SELECT *, CAST(pickup_time AS DATE) AS pickup_date,
           row_number() OVER (PARTITION BY vendor_id, CAST(pickup_time AS DATE)
                              ORDER BY distance_km DESC, pickup_time, dropoff_time) AS n
    FROM ({VALID_TRIP_MEASURES})
) WHERE n = 1
"""

HOURLY_PICKUP_CENTROID = f"""
SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, avg(pu_lon) AS avg_lon, avg(pu_lat) AS avg_lat
FROM ({PARSED_GEO_TRIPS})
WHERE pu_lon <> 0 AND pu_lat <> 0 AND pickup_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

HOURLY_PICKUP_CENTROID_KEEP_UNKNOWN = f"""
SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, avg(pu_lon) AS avg_lon, avg(pu_lat) AS avg_lat
FROM ({PARSED_GEO_TRIPS})
WHERE pu_lon <> 0 AND pu_lat <> 0
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

PICKUP_CENTROID_BY_VENDOR_HOUR = f"""
SELECT vendor_id, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips,
       avg(pu_lon) AS avg_lon, avg(pu_lat) AS avg_lat
FROM ({PARSED_GEO_TRIPS})
WHERE pu_lon <> 0 AND pu_lat <> 0 AND pickup_time IS NOT NULL
GROUP BY 1, 2
"""

DROPOFF_CENTROID_BY_HOUR = f"""
SELECT CAST(hour(dropoff_time) AS INTEGER) AS hour, count(*) AS trips,
       avg(do_lon) AS avg_lon, avg(do_lat) AS avg_lat
FROM ({PARSED_GEO_TRIPS})
WHERE do_lon <> 0 AND do_lat <> 0 AND dropoff_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

AVG_SPEED_BY_HOUR = f"""
SELECT CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips, sum(distance_km) AS total_km,
       sum(duration_minutes / 60.0) AS total_hours, sum(distance_km) / sum(duration_minutes / 60.0) AS speed_kmh
FROM ({VALID_TRIP_MEASURES})
WHERE dropoff_time > pickup_time
GROUP BY 1 ORDER BY 1
"""

IMPLAUSIBLE_SPEED_TRIPS = f"""
SELECT vendor_id, pickup_time, dropoff_time, distance_km, duration_minutes,
       distance_km / (duration_minutes / 60.0) AS speed_kmh
FROM ({VALID_TRIP_MEASURES})
WHERE dropoff_time > pickup_time AND distance_km / (duration_minutes / 60.0) > 120
"""

DISTANCE_HISTOGRAM = f"""
SELECT CAST(least(floor(distance_km), 50) AS INTEGER) AS band, count(*) AS trips,
       count(*) / (SELECT count(*) FROM ({VALID_TRIP_MEASURES}))::DOUBLE AS share
FROM ({VALID_TRIP_MEASURES})
GROUP BY 1 ORDER BY 1
"""

ZERO_FIX_RATE_BY_VENDOR = f"""
SELECT vendor_id, count(*) AS rows,
       count(*) FILTER (WHERE pu_lon = 0 OR pu_lat = 0) AS zero_fix,
       (count(*) FILTER (WHERE pu_lon = 0 OR pu_lat = 0)) / count(*)::DOUBLE AS share
FROM ({PARSED_GEO_TRIPS})
GROUP BY 1
"""

PICKUP_GRID_DENSITY = f"""
SELECT CAST(floor(lon * 100) AS INTEGER) AS cell_x, CAST(floor(lat * 100) AS INTEGER) AS cell_y, count(*) AS trips
FROM (
    SELECT CASE WHEN regexp_matches(trim(pickup_longitude), '{NUMBER_PATTERN}')
                THEN TRY_CAST(trim(pickup_longitude) AS DECIMAL(30,15)) END AS lon,
           CASE WHEN regexp_matches(trim(pickup_latitude), '{NUMBER_PATTERN}')
                THEN TRY_CAST(trim(pickup_latitude) AS DECIMAL(30,15)) END AS lat
    FROM geo_trips
)
WHERE lon <> 0 AND lat <> 0 AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
GROUP BY 1, 2
"""

CONFORM_GEO_TRIPS = f"""
SELECT {_int('VendorID')} AS vendor_id,
       {_ts('tpep_pickup_datetime')} AS pickup_time,
       {_ts('tpep_dropoff_datetime')} AS dropoff_time,
       {_int('passenger_count')} AS passenger_count,
       {_num('trip_distance')} AS trip_distance,
       {_num('pickup_longitude')} AS pickup_longitude,
       {_num('pickup_latitude')} AS pickup_latitude,
       {_int('RateCodeID')} AS rate_code_id,
       nullif(trim(store_and_fwd_flag), '') AS store_and_fwd_flag,
       {_num('dropoff_longitude')} AS dropoff_longitude,
       {_num('dropoff_latitude')} AS dropoff_latitude,
       {_int('payment_type')} AS payment_type,
       {_num('fare_amount')} AS fare_amount,
       {_num('tip_amount')} AS tip_amount,
       {_num('total_amount')} AS total_amount
FROM geo_trips
"""

QUARANTINE_GEO_ROWS = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN {_ts('tpep_pickup_datetime')} IS NULL THEN 'bad_pickup_time'
        WHEN {_ts('tpep_dropoff_datetime')} IS NULL THEN 'bad_dropoff_time'
        WHEN NOT coalesce({_num('pickup_longitude')} BETWEEN -180 AND 180
                          AND {_num('pickup_latitude')} BETWEEN -90 AND 90, false) THEN 'bad_pickup_coord'
        WHEN NOT coalesce({_num('dropoff_longitude')} BETWEEN -180 AND 180
                          AND {_num('dropoff_latitude')} BETWEEN -90 AND 90, false) THEN 'bad_dropoff_coord'
    END AS reason
    FROM geo_trips
) WHERE reason IS NOT NULL
"""

# ---- zone-id trips ----------------------------------------------------------------------

SAME_BOROUGH_TRIPS = """
SELECT pu.Borough AS borough, count(*) AS total_trips
FROM zoned_trips t
JOIN zones pu ON t.PULocationID = pu.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE pu.Borough = dz.Borough
GROUP BY 1 ORDER BY total_trips DESC, borough
"""

NIGHT_TRIPS_PER_VENDOR = """
SELECT VendorID AS vendor_id, count(*) AS night_trips
FROM zoned_trips
WHERE hour(tpep_pickup_datetime) >= 23 OR hour(tpep_pickup_datetime) < 7
GROUP BY 1 ORDER BY night_trips DESC, vendor_id NULLS LAST
"""

LAST_DROPOFF_BEFORE_PICKUP = """
WITH one AS (SELECT DISTINCT trip_id, PULocationID AS pu, DOLocationID AS dz, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM zoned_trips)
SELECT p.trip_id, p.pu AS pickup_id, p.a AS pickup_time, max(d.b) AS last_dropoff, epoch(p.a - max(d.b)) / 60 AS wait_minutes
FROM (SELECT *, row_number() OVER () AS n FROM one WHERE pu IS NOT NULL) p
LEFT JOIN one d ON d.dz = p.pu AND d.b <= p.a AND d.trip_id <> p.trip_id
GROUP BY n, p.trip_id, p.pu, p.a
"""

ZONE_PAIR_FLOWS = """
SELECT pu.Zone AS pickup_zone, dz.Zone AS dropoff_zone, count(*) AS total_trips
FROM zoned_trips t
JOIN zones pu ON t.PULocationID = pu.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
WHERE pu.Zone <> dz.Zone
GROUP BY 1, 2 ORDER BY total_trips DESC, pickup_zone, dropoff_zone
"""

ZONE_PAIR_FLOWS_TOP5 = ZONE_PAIR_FLOWS + " LIMIT 5"

REVENUE_BY_BOROUGH = f"""
SELECT z.Borough AS borough,
       {_money('fare_amount')} AS fare, {_money('tip_amount')} AS tips, {_money('tolls_amount')} AS tolls,
       {_money('extra')} AS extras, {_money('mta_tax')} AS mta_tax, {_money('congestion_surcharge')} AS congestion,
       {_money('airport_fee')} AS airport_fee, {_money('total_amount')} AS total_revenue
FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1 ORDER BY total_revenue DESC, borough
"""

BOROUGH_FLOW_MATRIX = """
SELECT pu.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips
FROM zoned_trips t
JOIN zones pu ON t.PULocationID = pu.LocationID
JOIN zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2
"""

HOURLY_TRIPS_BY_BOROUGH = f"""
SELECT z.Borough AS borough, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       {_money('fare_amount')} AS fare
FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""

NIGHT_TRIPS_PER_BOROUGH = """
SELECT borough, night_trips, night_trips / rows::DOUBLE AS share FROM (
    SELECT z.Borough AS borough, count(*) AS rows,
           count(*) FILTER (WHERE hour(tpep_pickup_datetime) >= 23 OR hour(tpep_pickup_datetime) < 7) AS night_trips
    FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
    GROUP BY 1
) WHERE night_trips > 0
ORDER BY night_trips DESC, borough NULLS LAST
"""

RUSH_HOUR_TRIPS_BY_BOROUGH = """
SELECT z.Borough AS borough, count(*) AS trips
FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
WHERE hour(tpep_pickup_datetime) >= 16 AND hour(tpep_pickup_datetime) < 20
GROUP BY 1
"""

REVENUE_BY_ZONE = f"""
SELECT t.PULocationID AS location_id, z.Zone AS zone, z.Borough AS borough, count(*) AS trips,
       {_money('fare_amount')} AS fare, {_money('total_amount')} AS total_revenue
FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3
"""

DAILY_REVENUE_BY_VENDOR = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID AS vendor_id, count(*) AS trips,
       {_money('total_amount')} AS total_revenue, {_money('tip_amount')} AS tips
FROM zoned_trips GROUP BY 1, 2
"""

DAILY_TRIP_COUNTS = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(trip_distance) AS miles,
       {_money('total_amount')} AS total_revenue
FROM zoned_trips GROUP BY 1 ORDER BY 1
"""

FARE_TOTAL_MISMATCH = """
SELECT trip_id, received_at, total_amount, CAST(s AS DOUBLE) AS component_sum,
       CAST(CAST(total_amount AS DECIMAL(18,2)) - s AS DOUBLE) AS difference
FROM (
    SELECT *, coalesce(CAST(fare_amount AS DECIMAL(18,2)), 0) + coalesce(CAST(extra AS DECIMAL(18,2)), 0)
            + coalesce(CAST(mta_tax AS DECIMAL(18,2)), 0) + coalesce(CAST(tip_amount AS DECIMAL(18,2)), 0)
            + coalesce(CAST(tolls_amount AS DECIMAL(18,2)), 0)
            + coalesce(CAST(improvement_surcharge AS DECIMAL(18,2)), 0)
            + coalesce(CAST(congestion_surcharge AS DECIMAL(18,2)), 0)
            + coalesce(CAST(airport_fee AS DECIMAL(18,2)), 0) AS s
    FROM zoned_trips
) WHERE CAST(total_amount AS DECIMAL(18,2)) - s <> 0
"""

REFUND_TRIPS_BY_VENDOR = """
SELECT vendor_id, refunds, refunded, refunds / rows::DOUBLE AS share FROM (
    SELECT VendorID AS vendor_id, count(*) AS rows, count(*) FILTER (WHERE total_amount < 0) AS refunds,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE total_amount < 0) AS DOUBLE) AS refunded
    FROM zoned_trips GROUP BY 1
) WHERE refunds > 0
"""

TRIP_DURATION_STATS_BY_VENDOR = """
SELECT VendorID AS vendor_id, count(*) AS trips, count(*) FILTER (WHERE m < 0) AS negative,
       min(m) AS min_minutes, max(m) AS max_minutes, avg(m) AS avg_minutes
FROM (SELECT VendorID, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0::DOUBLE AS m
      FROM zoned_trips)
GROUP BY 1
"""

TIP_RATE_BY_BOROUGH = f"""
SELECT borough, card_trips, tips, fares, tips / fares AS tip_rate FROM (
    SELECT z.Borough AS borough, count(*) AS card_trips, {_money('tip_amount')} AS tips, {_money('fare_amount')} AS fares
    FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
    WHERE payment_type = 1 AND fare_amount > 0
    GROUP BY 1
)
"""

BUSIEST_PICKUP_ZONE_PER_HOUR = """
SELECT hour, location_id, zone, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY trips DESC, location_id) AS n FROM (
        SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, t.PULocationID AS location_id,
               z.Zone AS zone, count(*) AS trips
        FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
        GROUP BY 1, 2, 3
    )
) WHERE n = 1 ORDER BY hour
"""

SAME_ZONE_SHARE_BY_ZONE = """
SELECT PULocationID AS location_id, count(*) AS trips,
       count(*) FILTER (WHERE DOLocationID = PULocationID) AS same_zone_trips,
       (count(*) FILTER (WHERE DOLocationID = PULocationID)) / count(*)::DOUBLE AS share
FROM zoned_trips WHERE PULocationID IN (SELECT LocationID FROM zones)
GROUP BY 1
"""

PAYMENT_MIX_BY_BOROUGH = """
SELECT borough, payment_type, trips, trips / sum(trips) OVER (PARTITION BY borough)::DOUBLE AS share FROM (
    SELECT z.Borough AS borough, payment_type, count(*) AS trips
    FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID
    GROUP BY 1, 2
)
"""

AIRPORT_PICKUPS_BY_HOUR = f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, {_money('airport_fee')} AS fees
FROM zoned_trips WHERE airport_fee > 0 GROUP BY 1 ORDER BY 1
"""

REVENUE_ROLLUP_BOROUGH_ZONE = f"""
SELECT CASE grouping(borough, location_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       borough, location_id, count(*) AS trips, {_money('total_amount')} AS total_revenue
FROM (SELECT z.Borough AS borough, t.PULocationID AS location_id, total_amount
      FROM zoned_trips t JOIN zones z ON t.PULocationID = z.LocationID)
GROUP BY ROLLUP (borough, location_id)
"""

VENDOR_SHARE_BY_MONTH = """
SELECT month, vendor_id, trips, trips / sum(trips) OVER (PARTITION BY month)::DOUBLE AS share FROM (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, VendorID AS vendor_id, count(*) AS trips
    FROM zoned_trips GROUP BY 1, 2
)
"""

DUPLICATE_DELIVERY_REPORT = """
SELECT trip_id, sum(c) AS deliveries, count(*) AS versions, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM (SELECT zoned_trips.*, count(*) AS c FROM zoned_trips GROUP BY ALL) AS versions_of_rows
GROUP BY trip_id HAVING sum(c) > 1
"""

LATE_ARRIVAL_BY_DAY = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS rows,
       count(*) FILTER (WHERE lag > 24) AS late, max(lag) AS max_lag_hours
FROM (SELECT tpep_pickup_datetime,
             date_diff('microsecond', greatest(tpep_pickup_datetime, tpep_dropoff_datetime), received_at)
             / 3600000000.0::DOUBLE AS lag
      FROM zoned_trips)
GROUP BY 1 ORDER BY 1
"""

OUT_OF_SPAN_TRIPS = """
SELECT trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_time, received_at
FROM zoned_trips
WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01 00:00:00'
"""

UNMATCHED_ZONE_IDS = """
SELECT location_id, sum(pickups) AS pickups, sum(dropoffs) AS dropoffs FROM (
    SELECT PULocationID AS location_id, 1 AS pickups, 0 AS dropoffs FROM zoned_trips
    UNION ALL
    SELECT DOLocationID, 0, 1 FROM zoned_trips
) e
WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM zones)
GROUP BY 1
"""

ZONE_LABEL_COLLISIONS = """
SELECT norm_label, list_sort(list(DISTINCT LocationID)) AS location_ids, list_sort(list(DISTINCT Zone)) AS labels
FROM (SELECT LocationID, Zone, lower(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g')) AS norm_label
      FROM zones WHERE Zone IS NOT NULL)
GROUP BY 1 HAVING count(DISTINCT LocationID) >= 2
"""

LATEST_TRIP_VERSIONS = """
SELECT * EXCLUDE (n) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id
                                 ORDER BY received_at DESC, total_amount DESC NULLS LAST,
                                          tip_amount DESC NULLS LAST) AS n
    FROM zoned_trips
) WHERE n = 1
"""

# ---- raw lines --------------------------------------------------------------------------

_STRICT_TS = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _strict(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_STRICT_TS}') THEN TRY_CAST({c} AS TIMESTAMP) END"


_LINE_FIELDS = """
SELECT line_no, string_split(value, ',') AS f
FROM trip_lines
WHERE value <> (SELECT value FROM trip_lines ORDER BY line_no LIMIT 1)
"""

PARSE_TRIP_LINES = f"""
SELECT line_no, CAST(len(f) AS INTEGER) AS field_count,
       {_int('f[1]')} AS vendor_id, {_strict('f[2]')} AS pickup_time, {_strict('f[3]')} AS dropoff_time,
       {_num('f[6]')} AS pickup_longitude, {_num('f[7]')} AS pickup_latitude,
       {_num('f[10]')} AS dropoff_longitude, {_num('f[11]')} AS dropoff_latitude
FROM ({_LINE_FIELDS}) WHERE len(f) >= 11
"""

HOURLY_PICKUP_CENTROID_FROM_LINES = f"""
SELECT *, printf('%d,%.6f,%.6f', hour, round(avg_lon, 6), round(avg_lat, 6)) AS line FROM (
SELECT CAST(hour(t) AS INTEGER) AS hour, avg(lon) AS avg_lon, avg(lat) AS avg_lat
FROM (SELECT {_strict('f[2]')} AS t, {_num('f[6]')} AS lon, {_num('f[7]')} AS lat FROM ({_LINE_FIELDS}))
WHERE t IS NOT NULL AND lon <> 0 AND lat <> 0
GROUP BY 1) ORDER BY 1
"""

LONGEST_TRIP_HEAD_SAMPLE = f"""
SELECT vendor_id, distance_km, duration_minutes, pickup_time, dropoff_time FROM (
    SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY distance_km DESC, pickup_time, dropoff_time) AS n
    FROM (
        SELECT vendor_id, pickup_time, dropoff_time,
               2 * 6371.0 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km,
               date_diff('microsecond', pickup_time, dropoff_time) / 60000000.0::DOUBLE AS duration_minutes
        FROM (
            SELECT *, pow(sin(radians(do_lat - pu_lat) / 2), 2)
                      + cos(radians(pu_lat)) * cos(radians(do_lat)) * pow(sin(radians(do_lon - pu_lon) / 2), 2) AS a
            FROM (
                SELECT {_int('f[1]')} AS vendor_id, {_strict('f[2]')} AS pickup_time, {_strict('f[3]')} AS dropoff_time,
                       {_num('f[6]')} AS pu_lon, {_num('f[7]')} AS pu_lat, {_num('f[10]')} AS do_lon, {_num('f[11]')} AS do_lat
                FROM (
                    SELECT string_split(value, ',') AS f FROM (
                        SELECT * FROM trip_lines ORDER BY line_no LIMIT 500
                    ) head
                    WHERE value <> (SELECT value FROM trip_lines ORDER BY line_no LIMIT 1)
                ) WHERE len(f) >= 11
            )
            WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL
              AND pu_lon BETWEEN -180 AND 180 AND pu_lat BETWEEN -90 AND 90
              AND do_lon BETWEEN -180 AND 180 AND do_lat BETWEEN -90 AND 90
        )
    )
) WHERE n = 1
"""

FARE_PER_MILE_FIT_BY_VENDOR = """
SELECT VendorID AS vendor_id, count(*) AS n,
       regr_intercept(fare_amount, trip_distance) AS intercept, regr_slope(fare_amount, trip_distance) AS slope,
       CASE WHEN min(fare_amount) < max(fare_amount) THEN regr_r2(fare_amount, trip_distance) END AS r2
FROM zoned_trips
WHERE trip_distance > 0 AND fare_amount > 0 AND RatecodeID = 1
GROUP BY 1 HAVING min(trip_distance) < max(trip_distance)
"""

# Zone-flow graph questions. Edges are bounded by the zone count squared, so
# the recursive forms below stay small: they enumerate (zone, label) and
# (zone, hops) pairs, each at most zones x zones.
_ZONE_FLOW_EDGES = """
SELECT PULocationID AS src, DOLocationID AS dst, count(*) AS w
FROM zoned_trips
WHERE PULocationID <> DOLocationID
  AND PULocationID IN (SELECT LocationID FROM zones) AND DOLocationID IN (SELECT LocationID FROM zones)
GROUP BY 1, 2
"""

ZONE_FLOW_COMPONENTS = f"""
WITH RECURSIVE pairs AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(w) AS w FROM ({_ZONE_FLOW_EDGES}) GROUP BY 1, 2
), links AS (
    SELECT a AS src, b AS dst FROM pairs WHERE w >= (SELECT count(*) FROM zoned_trips) * 0.0002
    UNION SELECT b, a FROM pairs WHERE w >= (SELECT count(*) FROM zoned_trips) * 0.0002
), reach(id, label) AS (
    SELECT DISTINCT LocationID, LocationID FROM zones
    UNION
    SELECT l.dst, r.label FROM reach r JOIN links l ON l.src = r.id
)
SELECT CAST(id AS INTEGER) AS location_id, CAST(min(label) AS INTEGER) AS component FROM reach GROUP BY id
"""

HOPS_FROM_HOT_ZONE = f"""
WITH RECURSIVE links AS (
    SELECT src, dst FROM ({_ZONE_FLOW_EDGES}) WHERE w >= (SELECT count(*) FROM zoned_trips) * 0.0005
), walk(id, hops) AS (
    SELECT DISTINCT LocationID, 0 FROM zones WHERE LocationID = 161
    UNION
    SELECT l.dst, w.hops + 1 FROM walk w JOIN links l ON l.src = w.id
    WHERE w.hops < (SELECT count(*) FROM zones)
)
SELECT CAST(id AS INTEGER) AS location_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY id
"""

PARTITION_TRIPS_BY_MONTH = """
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM zoned_trips
"""

# The report as of every arrival day; a row last changed on the latest day on which it differed from the day before.
DAILY_ZONE_REPORT = """
WITH days AS (
  SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT CAST(received_at AS DATE) AS d FROM zoned_trips)
), held AS (
  SELECT n, d, t.*, row_number() OVER (PARTITION BY n, trip_id ORDER BY received_at DESC, total_amount DESC NULLS LAST,
         tpep_pickup_datetime NULLS LAST, PULocationID NULLS LAST) AS place
  FROM days JOIN zoned_trips t ON CAST(received_at AS DATE) <= d
), report AS (
  SELECT n, d, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID AS zone_id, COUNT(*) AS trips,
         SUM(COALESCE(CAST(total_amount AS DECIMAL(18,2)), 0)) AS revenue
  FROM held WHERE place = 1 GROUP BY ALL
), compared AS (
  SELECT *, lag(n) OVER w AS n0, lag(trips) OVER w AS trips0, lag(revenue) OVER w AS revenue0
  FROM report WINDOW w AS (PARTITION BY pickup_date, zone_id ORDER BY n)
)
SELECT pickup_date, zone_id, max_by(trips, n) AS trips, CAST(max_by(revenue, n) AS DOUBLE) AS revenue,
       MAX(CASE WHEN n0 IS NULL OR n0 < n - 1 OR trips <> trips0 OR revenue <> revenue0 THEN d END) AS last_changed
FROM compared GROUP BY pickup_date, zone_id HAVING MAX(n) = (SELECT MAX(n) FROM days)
"""

# Worked out for every month from all deliveries up to its end.
MONTHLY_VENDOR_STATEMENTS = """
WITH rows AS (
    SELECT trip_id, VendorID AS vendor_id, total_amount, received_at,
           min(date_trunc('month', received_at)) OVER (PARTITION BY trip_id) AS first_month
    FROM zoned_trips
), months AS (
    SELECT DISTINCT date_trunc('month', received_at) AS month FROM zoned_trips
), standing AS (
    SELECT month, first_month, vendor_id, coalesce(round(total_amount * 100)::HUGEINT, 0) AS cents
    FROM months JOIN rows ON received_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month, trip_id ORDER BY received_at DESC, total_amount DESC NULLS LAST, vendor_id NULLS LAST
    ) = 1
), seen AS (
    SELECT DISTINCT month, vendor_id FROM months JOIN rows ON received_at < month + INTERVAL 1 MONTH
), sums AS (
    SELECT seen.month, seen.vendor_id,
           count(*) FILTER (first_month = seen.month) AS new_trips,
           coalesce(sum(cents) FILTER (first_month = seen.month), 0) AS billed,
           coalesce(sum(cents), 0) AS balance
    FROM seen LEFT JOIN standing ON seen.month = standing.month AND seen.vendor_id IS NOT DISTINCT FROM standing.vendor_id
    GROUP BY ALL
)
SELECT month::DATE AS statement_month, vendor_id, new_trips, billed / 100 AS billed,
       (balance - billed - coalesce(lag(balance) OVER (PARTITION BY vendor_id ORDER BY month), 0)) / 100 AS adjustments,
       balance / 100 AS balance
FROM sums
"""

STATEMENTS: dict[str, str] = {
    "partition_trips_by_month": PARTITION_TRIPS_BY_MONTH,
    "incremental_trip_merge": LATEST_TRIP_VERSIONS,
    "zone_flow_components": ZONE_FLOW_COMPONENTS,
    "hops_from_hot_zone": HOPS_FROM_HOT_ZONE,
    "fare_per_mile_fit_by_vendor": FARE_PER_MILE_FIT_BY_VENDOR,
    "trip_metrics": TRIP_METRICS,
    "longest_trip_per_vendor": LONGEST_TRIP_PER_VENDOR,
    "longest_trips_top3_per_vendor": LONGEST_TRIPS_TOP3_PER_VENDOR,
    "longest_trip_per_vendor_day": LONGEST_TRIP_PER_VENDOR_DAY,
    "hourly_pickup_centroid": HOURLY_PICKUP_CENTROID,
    "hourly_pickup_centroid_keep_unknown": HOURLY_PICKUP_CENTROID_KEEP_UNKNOWN,
    "pickup_centroid_by_vendor_hour": PICKUP_CENTROID_BY_VENDOR_HOUR,
    "dropoff_centroid_by_hour": DROPOFF_CENTROID_BY_HOUR,
    "avg_speed_by_hour": AVG_SPEED_BY_HOUR,
    "implausible_speed_trips": IMPLAUSIBLE_SPEED_TRIPS,
    "distance_histogram": DISTANCE_HISTOGRAM,
    "zero_fix_rate_by_vendor": ZERO_FIX_RATE_BY_VENDOR,
    "pickup_grid_density": PICKUP_GRID_DENSITY,
    "conform_geo_trips": CONFORM_GEO_TRIPS,
    "quarantine_geo_rows": QUARANTINE_GEO_ROWS,
    "same_borough_trips": SAME_BOROUGH_TRIPS,
    "night_trips_per_vendor": NIGHT_TRIPS_PER_VENDOR,
    "last_dropoff_before_pickup": LAST_DROPOFF_BEFORE_PICKUP,
    "zone_pair_flows": ZONE_PAIR_FLOWS,
    "zone_pair_flows_top5": ZONE_PAIR_FLOWS_TOP5,
    "revenue_by_borough": REVENUE_BY_BOROUGH,
    "borough_flow_matrix": BOROUGH_FLOW_MATRIX,
    "hourly_trips_by_borough": HOURLY_TRIPS_BY_BOROUGH,
    "night_trips_per_borough": NIGHT_TRIPS_PER_BOROUGH,
    "rush_hour_trips_by_borough": RUSH_HOUR_TRIPS_BY_BOROUGH,
    "revenue_by_zone": REVENUE_BY_ZONE,
    "daily_revenue_by_vendor": DAILY_REVENUE_BY_VENDOR,
    "daily_trip_counts": DAILY_TRIP_COUNTS,
    "fare_total_mismatch": FARE_TOTAL_MISMATCH,
    "refund_trips_by_vendor": REFUND_TRIPS_BY_VENDOR,
    "trip_duration_stats_by_vendor": TRIP_DURATION_STATS_BY_VENDOR,
    "tip_rate_by_borough": TIP_RATE_BY_BOROUGH,
    "busiest_pickup_zone_per_hour": BUSIEST_PICKUP_ZONE_PER_HOUR,
    "same_zone_share_by_zone": SAME_ZONE_SHARE_BY_ZONE,
    "payment_mix_by_borough": PAYMENT_MIX_BY_BOROUGH,
    "airport_pickups_by_hour": AIRPORT_PICKUPS_BY_HOUR,
    "revenue_rollup_borough_zone": REVENUE_ROLLUP_BOROUGH_ZONE,
    "vendor_share_by_month": VENDOR_SHARE_BY_MONTH,
    "late_arrival_by_day": LATE_ARRIVAL_BY_DAY,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "out_of_span_trips": OUT_OF_SPAN_TRIPS,
    "unmatched_zone_ids": UNMATCHED_ZONE_IDS,
    "zone_label_collisions": ZONE_LABEL_COLLISIONS,
    "refresh_daily_zone_report": DAILY_ZONE_REPORT,
    "close_monthly_vendor_statements": MONTHLY_VENDOR_STATEMENTS,
    "latest_trip_versions": LATEST_TRIP_VERSIONS,
    "parse_trip_lines": PARSE_TRIP_LINES,
    "hourly_pickup_centroid_text": HOURLY_PICKUP_CENTROID_FROM_LINES,
    "longest_trip_head_sample": LONGEST_TRIP_HEAD_SAMPLE,
}
