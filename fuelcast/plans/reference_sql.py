"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each constant is a complete query over the delivered tables registered as
views named ``archive_prices``, ``fuel_stations`` and ``price_envelopes``; the
test suite runs it in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from fuelcast.plans.sql_views import (
    ARCHIVE_READ, CALENDAR, CLEAN_ARCHIVE, DAILY_FIRST, DECODED, DOCUMENTS, HISTORY,
    LIVE_DAY_PRICES, LIVE_LINES, MODELS, models_view, with_views,
)

READ_PRICE_ARCHIVE_SQL = with_views(ARCHIVE_READ, "SELECT * FROM archive_read")

STRIP_BANNER_SQL = with_views(ARCHIVE_READ, """
SELECT f.file_name, b.file_name IS NOT NULL AS has_banner,
       CAST(CASE WHEN b.file_name IS NOT NULL THEN 2 ELSE 1 END AS INTEGER) AS first_data_line
FROM (SELECT DISTINCT file_name FROM archive_prices) f
LEFT JOIN banner_files b ON b.file_name = f.file_name""")

LOAD_STATION_REGISTRY_SQL = """
SELECT station_id, operator, brand, station_type, station_name, address, municipality,
       province, lat, lon
FROM fuel_stations"""

CLEAN_ARCHIVE_PRICES_SQL = with_views(CLEAN_ARCHIVE, """
SELECT snapshot_date, file_name, line_no, station_id, fuel, price, operator, brand,
       station_name, address, municipality, lat, lon
FROM clean_archive""")

CLEAN_LIVE_PRICES_SQL = with_views(CLEAN_ARCHIVE, """
SELECT snapshot_date, file_name, line_no, station_id, fuel, price, operator, brand,
       station_name, address, municipality, lat, lon
FROM clean_archive WHERE station_type = 'Stradale'""")

SNAPSHOT_CALENDAR_SQL = with_views(CALENDAR, """
SELECT snapshot_date, next_date, CAST(date_diff('day', snapshot_date, next_date) AS INTEGER) AS gap_days,
       n_files
FROM calendar""")

MISSING_SNAPSHOT_DATES_SQL = with_views(CALENDAR, """
SELECT CAST(d AS DATE) AS missing_date, c.snapshot_date AS prev_date, c.next_date
FROM calendar c,
     unnest(generate_series(c.snapshot_date + 1, c.next_date - 1, INTERVAL 1 DAY)) t(d)
WHERE date_diff('day', c.snapshot_date, c.next_date) > 1""")

DAILY_FIRST_PRICES_SQL = with_views(CLEAN_ARCHIVE + "," + DAILY_FIRST,
                                    "SELECT * FROM daily_first")

DAILY_PRICE_STATS_SQL = with_views(CLEAN_ARCHIVE + "," + DAILY_FIRST, """
SELECT snapshot_date, fuel, count(*) AS n_series, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM daily_first GROUP BY snapshot_date, fuel""")

PRICE_CHANGE_REPORT_SQL = with_views(CLEAN_ARCHIVE + "," + DAILY_FIRST, """
SELECT station_id, fuel, snapshot_date, prev_date, prev_price, price, price - prev_price AS change,
       CAST(date_diff('day', prev_date, snapshot_date) AS INTEGER) AS days_between
FROM (SELECT station_id, fuel, snapshot_date, price,
             lag(snapshot_date) OVER (PARTITION BY station_id, fuel ORDER BY snapshot_date) AS prev_date,
             lag(price) OVER (PARTITION BY station_id, fuel ORDER BY snapshot_date) AS prev_price
      FROM daily_first) t
WHERE prev_price IS NOT NULL AND price <> prev_price""")

BUILD_HISTORY_SQL = with_views(HISTORY, "SELECT * FROM history")

HISTORY_TAIL_SQL = with_views(HISTORY, """
SELECT station_id, fuel, seq, x, y, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, fuel ORDER BY seq DESC) AS rn
  FROM history) t
WHERE rn = 1""")

FIT_SERIES_MODELS_SQL = with_views(HISTORY + "," + MODELS, "SELECT * FROM models")

FIT_SERIES_MODELS_IGNORE_MISSING_SQL = with_views(
    HISTORY + "," + models_view(where="x > 0 AND y > 0"), "SELECT * FROM models")

HISTORY_SENTINEL_SHARE_SQL = with_views(HISTORY, """
SELECT fuel, count(*) AS n_rows, count(*) FILTER (WHERE x = -1 OR y = -1) AS n_sentinel,
       (count(*) FILTER (WHERE x = -1 OR y = -1)) / count(*) AS share
FROM history GROUP BY fuel""")

MODEL_SLOPE_SUMMARY_SQL = with_views(HISTORY + "," + MODELS, """
SELECT m.fuel, count(*) AS n_models, count(*) FILTER (WHERE m.slope = 0) AS n_zero_slope,
       count(*) FILTER (WHERE s.polluted) AS n_sentinel,
       avg(m.intercept) FILTER (WHERE m.slope = 0) AS mean_intercept
FROM models m
LEFT JOIN (SELECT station_id, fuel, bool_or(x = -1 OR y = -1) AS polluted
           FROM history GROUP BY station_id, fuel) s
  ON s.station_id = m.station_id AND s.fuel = m.fuel
GROUP BY m.fuel""")

DECODE_ENVELOPE_STREAM_SQL = with_views(DECODED, """
SELECT "partition", "offset", "timestamp", hash, received_at, snapshot_date, body FROM decoded""")

DEDUP_SNAPSHOTS_SQL = with_views(DECODED, """
SELECT hash, "partition", "offset", "timestamp", received_at, snapshot_date FROM snapshots""")

STRIP_PREAMBLE_SQL = with_views(DECODED, """
SELECT "partition", "offset", hash,
       CASE WHEN len(string_split(body, chr(10))) >= 3
            THEN substr(body, strlen(split_part(body, chr(10), 1)) + strlen(split_part(body, chr(10), 2)) + 3)
       END AS rest
FROM decoded""")

SNAPSHOT_LINES_SQL = with_views(LIVE_LINES, "SELECT hash, line_no, line FROM snapshot_lines")

PARSE_PRICE_LINES_SQL = with_views(LIVE_LINES, """
SELECT hash, line_no, station_id, fuel_name, price, is_self, reported_at, corrupt
FROM parsed_lines""")

CLEAN_ENVELOPES_SQL = with_views(LIVE_LINES, "SELECT * FROM clean_live")

FINGERPRINT_PLAIN_SQL = with_views(DECODED, "SELECT hash, sha256(body) AS sha256 FROM snapshots")

NEXT_DAY_FORECAST_SQL = with_views(DOCUMENTS, """
SELECT hash, line_no, snapshot_date, station_id, fuel, price, prediction
FROM docs WHERE snapshot_date = (SELECT max(snapshot_date) FROM clean_live)""")

SCORE_PRICES_SQL = with_views(DOCUMENTS, """
SELECT hash, line_no, station_id, fuel, price, prediction FROM docs""")

FORECAST_DOCUMENTS_SQL = with_views(DOCUMENTS, """
SELECT hash, line_no, snapshot_date, ts, station_id, fuel_name, price, prediction, operator,
       brand, station_name, address, municipality, [lon, lat] AS location
FROM docs""")

FILTER_DASHBOARD_SQL = with_views(DOCUMENTS, """
SELECT hash, line_no, ts, station_id, fuel_name, price, prediction, brand, municipality
FROM docs
WHERE ts BETWEEN TIMESTAMPTZ '2024-04-21 10:00:00+00' AND TIMESTAMPTZ '2024-04-21 12:00:00+00'""")

STATION_OPTIONS_SQL = with_views(DOCUMENTS, """
SELECT station_id, n_docs, CAST(row_number() OVER (ORDER BY n_docs DESC, station_id) AS INTEGER) AS rank
FROM (SELECT station_id, count(*) AS n_docs FROM docs GROUP BY station_id) t
QUALIFY rank <= 5""")

FUEL_OPTIONS_SQL = with_views(DOCUMENTS, """
SELECT fuel_name, n_docs, CAST(row_number() OVER (ORDER BY n_docs DESC, fuel_name) AS INTEGER) AS rank
FROM (SELECT fuel_name, count(*) AS n_docs FROM docs WHERE station_id = 7 GROUP BY fuel_name) t
QUALIFY rank <= 5""")

PRICE_VS_FORECAST_SQL = with_views(DOCUMENTS, """
SELECT time_bucket(INTERVAL 1 DAY, ts, TIMESTAMPTZ '2024-04-01 00:00:00+00') AS bucket_start,
       arg_max(price, (ts, station_id, line_no, hash)) FILTER (WHERE price IS NOT NULL) AS last_price,
       arg_max(prediction, (ts, station_id, line_no, hash)) FILTER (WHERE prediction IS NOT NULL)
         AS last_prediction
FROM docs
WHERE fuel_name = 'Benzina'
  AND ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-22 00:00:00+00'
GROUP BY 1""")

RECORD_HISTOGRAM_SQL = with_views(DOCUMENTS, """
SELECT b.bucket_start, c.n_docs
FROM (SELECT unnest(generate_series(TIMESTAMPTZ '2024-04-01 00:00:00+00',
                                    TIMESTAMPTZ '2024-04-21 23:00:00+00', INTERVAL 1 HOUR)) AS bucket_start) b
LEFT JOIN (SELECT date_trunc('hour', ts) AS bucket_start, count(*) AS n_docs FROM docs
           WHERE ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-22 00:00:00+00'
           GROUP BY 1) c
  ON c.bucket_start = b.bucket_start""")

RECORD_HISTOGRAM_STREAM_SQL = with_views(DOCUMENTS, """
SELECT date_trunc('hour', ts) AS bucket_start, count(*) AS n_docs FROM docs GROUP BY 1""")

STATIONS_IN_VIEW_SQL = with_views(DOCUMENTS, """
SELECT hash, line_no, station_id, fuel_name, brand, station_name, price, prediction, ts
FROM docs
WHERE lon IS NOT NULL AND lat IS NOT NULL
  AND lon BETWEEN 14.9 AND 15.2 AND lat BETWEEN 37.4 AND 37.7
ORDER BY ts DESC, hash, line_no""")

MUNICIPALITY_SHARE_SQL = with_views(DOCUMENTS, """
SELECT municipality, n_docs, round(100.0 * n_docs / sum(n_docs) OVER (), 2) AS percent
FROM (SELECT municipality, count(*) AS n_docs FROM docs WHERE municipality IS NOT NULL
      GROUP BY municipality ORDER BY municipality LIMIT 59) t""")

MUNICIPALITY_SHARE_BY_COUNT_SQL = with_views(DOCUMENTS, """
SELECT municipality, n_docs, round(100.0 * n_docs / sum(n_docs) OVER (), 2) AS percent
FROM (SELECT municipality, count(*) AS n_docs FROM docs WHERE municipality IS NOT NULL
      GROUP BY municipality ORDER BY n_docs DESC, municipality LIMIT 59) t""")

BRAND_CLOUD_SQL = with_views(DOCUMENTS, """
SELECT brand, CAST(1 AS BIGINT) AS weight,
       CAST(row_number() OVER (ORDER BY brand) AS INTEGER) AS rank
FROM (SELECT DISTINCT brand FROM docs WHERE brand IS NOT NULL) t
QUALIFY rank <= 30""")

BRAND_CLOUD_BY_STATIONS_SQL = with_views(DOCUMENTS, """
SELECT brand, weight, CAST(row_number() OVER (ORDER BY weight DESC, brand) AS INTEGER) AS rank
FROM (SELECT brand, count(DISTINCT station_id) AS weight FROM docs WHERE brand IS NOT NULL
      GROUP BY brand) t
QUALIFY rank <= 30""")

_TILES = """
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND abs(lat) <= 85.0511287798
            THEN CAST(floor((lon + 180.0) / 360.0 * 2048) AS INTEGER) END AS tile_x,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL AND abs(lat) <= 85.0511287798
            THEN CAST(floor((1.0 - ln(tan(radians(lat)) + 1.0 / cos(radians(lat))) / pi()) / 2.0 * 2048)
                      AS INTEGER) END AS tile_y"""

MAP_TILES_SQL = with_views(DOCUMENTS, "SELECT hash, line_no, station_id," + _TILES + " FROM docs")

TILE_POINT_COUNTS_SQL = with_views(DOCUMENTS + ",\ntiles AS (SELECT station_id, price," + _TILES + " FROM docs)", """
SELECT tile_x, tile_y, count(*) AS n_docs, count(DISTINCT station_id) AS n_stations,
       avg(price) AS avg_price
FROM tiles
WHERE tile_x IS NOT NULL AND tile_y IS NOT NULL
GROUP BY tile_x, tile_y""")

PRICE_SCALE_SQL = with_views(DOCUMENTS + """,
f AS (
  SELECT * FROM docs
  WHERE ts BETWEEN TIMESTAMPTZ '2024-04-21 10:00:00+00' AND TIMESTAMPTZ '2024-04-21 12:00:00+00'),
r AS (
  SELECT greatest(min(price), avg(price) - 3 * stddev_pop(price)) AS lo,
         least(max(price), avg(price) + 3 * stddev_pop(price)) AS hi
  FROM f)""", """
SELECT hash, line_no, price, lo, hi,
       CASE WHEN price IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE least(greatest((price - lo) / (hi - lo), 0.0), 1.0) END AS scaled
FROM f, r""")

LATEST_PER_STATION_SQL = with_views(DOCUMENTS, """
SELECT station_id, hash, line_no, ts, fuel_name, price, prediction FROM docs
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC NULLS LAST, hash, line_no) = 1""")

UNKNOWN_STATION_REPORTS_SQL = with_views(ARCHIVE_READ, """
SELECT station_id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM archive_read
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM fuel_stations)
GROUP BY station_id""")

DUPLICATE_PRICE_REPORTS_SQL = with_views(ARCHIVE_READ, """
SELECT file_name, station_id, fuel_name, is_self, count(*) AS n_rows,
       min(line_no) AS first_line_no, (array_agg(price ORDER BY line_no))[1] AS first_price,
       count(DISTINCT price) AS n_prices
FROM archive_read WHERE station_id IS NOT NULL
GROUP BY file_name, station_id, fuel_name, is_self
HAVING count(*) >= 2""")

MALFORMED_PRICE_LINES_SQL = with_views(ARCHIVE_READ, """
SELECT a.file_name, a.line_no, a.bad_line,
       CAST(len(string_split(a.bad_line, ';')) AS INTEGER) AS n_fields,
       CASE WHEN len(string_split(a.bad_line, ';')) <> 5 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM archive_prices a
WHERE a.bad_line IS NOT NULL AND a.line_no <> 0
  AND NOT (a.line_no = 1 AND a.file_name IN (SELECT file_name FROM banner_files))""")

ARCHIVE_FILE_REPORT_SQL = with_views(CLEAN_ARCHIVE, """
SELECT f.file_name,
       TRY_CAST(regexp_extract(f.file_name, 'prezzi_(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS snapshot_date,
       f.n_lines, f.has_banner, f.n_empty,
       coalesce(m.n_malformed, 0) AS n_malformed, coalesce(u.n_unknown, 0) AS n_unknown,
       coalesce(c.n_clean, 0) AS n_clean
FROM (SELECT file_name, count(*) AS n_lines,
             coalesce(bool_or(line_no = 0 AND starts_with(bad_line, 'Estrazione')), false) AS has_banner,
             count(*) FILTER (WHERE station_id IS NULL AND fuel_name IS NULL AND price IS NULL
                              AND is_self IS NULL AND reported_at IS NULL AND bad_line IS NULL) AS n_empty
      FROM archive_prices GROUP BY file_name) f
LEFT JOIN (SELECT file_name, count(*) AS n_malformed FROM archive_prices a
           WHERE bad_line IS NOT NULL AND line_no <> 0
             AND NOT (line_no = 1 AND file_name IN (SELECT file_name FROM banner_files))
           GROUP BY file_name) m ON m.file_name = f.file_name
LEFT JOIN (SELECT file_name, count(*) AS n_unknown FROM archive_read
           WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM fuel_stations)
           GROUP BY file_name) u ON u.file_name = f.file_name
LEFT JOIN (SELECT file_name, count(*) AS n_clean FROM clean_archive GROUP BY file_name) c
  ON c.file_name = f.file_name""")

REGISTRY_QUALITY_SQL = """
SELECT * FROM (
  SELECT station_id,
         (lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)) AS no_position,
         coalesce(station_type NOT IN ('Stradale', 'Autostradale', 'Altro'), true) AS odd_type,
         coalesce(municipality <> trim(municipality), false) AS untrimmed,
         coalesce(municipality <> nfc_normalize(municipality)
                  OR station_name <> nfc_normalize(station_name), false) AS not_nfc,
         coalesce(trim(station_name) = '', false) AS empty_name
  FROM fuel_stations) t
WHERE no_position OR odd_type OR untrimmed OR not_nfc OR empty_name"""

STATION_PRESENCE_SQL = with_views(HISTORY + """,
days AS (
  SELECT c.station_id, c.snapshot_date, k.idx
  FROM (SELECT DISTINCT station_id, snapshot_date FROM clean_archive) c
  JOIN (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx FROM calendar) k
    ON k.snapshot_date = c.snapshot_date),
spans AS (
  SELECT station_id, count(*) AS days_present, min(snapshot_date) AS first_date,
         max(snapshot_date) AS last_date, max(idx) - min(idx) + 1 - count(*) AS absent_between
  FROM days GROUP BY station_id),
pairs AS (SELECT station_id, count(DISTINCT seq) AS n_pairs FROM history GROUP BY station_id)""", """
SELECT s.station_id, coalesce(sp.days_present, 0) AS days_present, sp.first_date, sp.last_date,
       coalesce(sp.absent_between, 0) AS absent_between, coalesce(p.n_pairs, 0) AS n_pairs
FROM fuel_stations s
LEFT JOIN spans sp ON sp.station_id = s.station_id
LEFT JOIN pairs p ON p.station_id = s.station_id""")

BROKEN_ENVELOPES_SQL = with_views(DECODED, """
SELECT "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN j IS NULL THEN 'bad_json'
            ELSE 'missing_field' END AS reason
FROM message_fields
WHERE value IS NULL OR j IS NULL OR hash_type IS DISTINCT FROM 'VARCHAR'
   OR body_type IS DISTINCT FROM 'VARCHAR'""")

LATE_SNAPSHOTS_SQL = with_views(DECODED, """
SELECT "partition", "offset", hash, "timestamp", snapshot_date, newest_before FROM (
  SELECT *, max(snapshot_date) OVER (ORDER BY "timestamp", "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM decoded) t
WHERE snapshot_date < newest_before""")

LIVE_LINE_REJECTS_SQL = with_views(LIVE_LINES, """
SELECT l.hash, l.line_no,
       CASE WHEN l.line = '' THEN 'empty'
            WHEN p.is_self IS DISTINCT FROM 1 THEN 'not_self'
            WHEN p.fuel_name IS NULL OR p.fuel_name NOT IN ('Benzina', 'Gasolio') THEN 'other_fuel'
            WHEN s.station_id IS NULL THEN 'unknown_station'
            ELSE 'not_road' END AS reason,
       coalesce(p.corrupt, false) AS corrupt
FROM snapshot_lines l
LEFT JOIN parsed_lines p ON p.hash = l.hash AND p.line_no = l.line_no
LEFT JOIN fuel_stations s ON s.station_id = p.station_id
WHERE NOT EXISTS (SELECT 1 FROM clean_live c WHERE c.hash = l.hash AND c.line_no = l.line_no)""")

FORECAST_PAIRS = DOCUMENTS + "," + LIVE_DAY_PRICES + """,
next_live AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM clean_live) t),
pairs AS (
  SELECT d.hash, d.line_no, d.snapshot_date, d.station_id, d.fuel, d.price, d.prediction,
         n.next_date, a.price AS actual, d.prediction - a.price AS error
  FROM docs d
  LEFT JOIN next_live n ON n.snapshot_date = d.snapshot_date
  LEFT JOIN live_day a ON a.snapshot_date = n.next_date AND a.station_id = d.station_id
                      AND a.fuel = d.fuel)"""

FORECAST_VS_ACTUAL_SQL = with_views(FORECAST_PAIRS, "SELECT * FROM pairs")

FORECAST_ERROR_BY_FUEL_SQL = with_views(FORECAST_PAIRS, """
SELECT fuel, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(error) AS bias, avg(abs(price - actual)) AS naive_mae
FROM pairs WHERE error IS NOT NULL GROUP BY fuel""")


REBUILD_HISTORY_WITH_LIVE_SQL = with_views(CLEAN_ARCHIVE + "," + CALENDAR + "," + LIVE_LINES + """,
rb_rows AS (
  SELECT snapshot_date, station_id, fuel, price, 0 AS src, file_name,
         CAST(NULL AS INTEGER) AS part, line_no, CAST(NULL AS VARCHAR) AS hash
  FROM clean_archive
  UNION ALL
  SELECT snapshot_date, station_id, fuel, price, 1, NULL, "partition", line_no, hash FROM clean_live
),
rb_calendar AS (
  SELECT d AS snapshot_date, lead(d) OVER (ORDER BY d) AS next_date FROM (
    SELECT snapshot_date AS d FROM archive_dates WHERE snapshot_date IS NOT NULL
    UNION SELECT snapshot_date FROM snapshots WHERE snapshot_date IS NOT NULL) t
),
rb_present AS (SELECT DISTINCT station_id, snapshot_date FROM rb_rows),
rb_first AS (
  SELECT snapshot_date, station_id, fuel, price FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, station_id, fuel
                                 ORDER BY src, file_name, part, line_no, hash) AS rn
    FROM rb_rows WHERE price IS NOT NULL) t
  WHERE rn = 1
),
rb_pairs AS (
  SELECT p.station_id, c.snapshot_date AS d1, c.next_date AS d2,
         row_number() OVER (PARTITION BY p.station_id ORDER BY c.snapshot_date) - 1 AS seq
  FROM rb_present p
  JOIN rb_calendar c ON c.snapshot_date = p.snapshot_date
  JOIN rb_present q ON q.station_id = p.station_id AND q.snapshot_date = c.next_date
)""", """
SELECT n.station_id, f.fuel, CAST(n.seq AS INTEGER) AS seq,
       coalesce(a.price, -1.0) AS x, coalesce(b.price, -1.0) AS y, n.d2 AS snapshot_date
FROM rb_pairs n
CROSS JOIN (VALUES (0), (1)) f(fuel)
LEFT JOIN rb_first a ON a.station_id = n.station_id AND a.fuel = f.fuel AND a.snapshot_date = n.d1
LEFT JOIN rb_first b ON b.station_id = n.station_id AND b.fuel = f.fuel AND b.snapshot_date = n.d2""")

REPAIR_REGISTRY_SQL = """
WITH tidy AS (
  SELECT station_id, municipality, province, station_type,
         upper(left(trim(station_type), 1)) || lower(substr(trim(station_type), 2)) AS kind,
         nfc_normalize(upper(trim(municipality))) AS town,
         lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) AS missing, lat, lon
  FROM fuel_stations
),
middle AS (SELECT median(lat) AS c_lat, median(lon) AS c_lon FROM tidy WHERE NOT missing),
judged AS (
  SELECT t.*, NOT missing AND abs(lat - c_lon) < abs(lat - c_lat) AND abs(lon - c_lat) < abs(lon - c_lon) AS swapped
  FROM tidy t, middle
),
placed AS (
  SELECT *, CASE WHEN swapped THEN lon WHEN NOT missing THEN lat END AS new_lat,
         CASE WHEN swapped THEN lat WHEN NOT missing THEN lon END AS new_lon
  FROM judged
),
towns AS (SELECT town, median(new_lat) AS t_lat, median(new_lon) AS t_lon FROM placed GROUP BY town)
SELECT station_id, kind AS station_type, town AS municipality, upper(trim(province)) AS province,
       coalesce(new_lat, t_lat) AS lat, coalesce(new_lon, t_lon) AS lon,
       CASE WHEN swapped THEN 'swapped' WHEN NOT missing THEN 'given' WHEN t_lat IS NOT NULL THEN 'estimated'
            ELSE 'none' END AS position_source
FROM placed LEFT JOIN towns USING (town)"""

WEEKLY_PRICE_REPORT_SQL = with_views(ARCHIVE_READ + "," + LIVE_LINES + """,
reported AS (
  SELECT snapshot_date, station_id, fuel_name, is_self, price, 0 AS source, file_name AS k1, line_no AS k2, '' AS k3
  FROM archive_read
  UNION ALL
  SELECT snapshot_date, station_id, fuel_name, is_self, price, 1, lpad(CAST("partition" AS VARCHAR), 10, '0'), line_no, hash
  FROM parsed_lines
),
firsts AS (
  SELECT snapshot_date, station_id, upper(trim(fuel_name, ' ' || chr(160) || chr(9))) AS product, is_self,
         arg_min(price, (source, k1, k2, k3)) AS price
  FROM reported WHERE price > 0 AND is_self IN (0, 1) AND fuel_name IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT f.*, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start,
         nfc_normalize(upper(trim(s.province))) AS province, nfc_normalize(upper(trim(s.municipality))) AS municipality
  FROM firsts f JOIN fuel_stations s USING (station_id)
),
areas AS (
  SELECT *, 'all' AS level, '' AS area FROM placed
  UNION ALL SELECT *, 'province', province FROM placed
  UNION ALL SELECT *, 'municipality', municipality FROM placed
),
weeks AS (
  SELECT week_start, product, is_self, level, area, count(DISTINCT station_id) AS n_stations, median(price) AS mid
  FROM areas GROUP BY ALL
)""", """
SELECT w.week_start, w.product, w.is_self, w.level, w.area, w.n_stations, round(w.mid, 4) AS median_price,
       round(w.mid - b.mid, 4) AS change
FROM weeks w LEFT JOIN weeks b ON b.week_start = w.week_start - 7 AND b.product = w.product
  AND b.is_self = w.is_self AND b.level = w.level AND b.area = w.area""")


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "read_price_archive": READ_PRICE_ARCHIVE_SQL,
        "strip_banner": STRIP_BANNER_SQL,
        "load_station_registry": LOAD_STATION_REGISTRY_SQL,
        "clean_archive_prices": CLEAN_ARCHIVE_PRICES_SQL,
        "clean_live_prices": CLEAN_LIVE_PRICES_SQL,
        "snapshot_calendar": SNAPSHOT_CALENDAR_SQL,
        "missing_snapshot_dates": MISSING_SNAPSHOT_DATES_SQL,
        "daily_first_prices": DAILY_FIRST_PRICES_SQL,
        "daily_price_stats": DAILY_PRICE_STATS_SQL,
        "price_change_report": PRICE_CHANGE_REPORT_SQL,
        "build_history": BUILD_HISTORY_SQL,
        "rebuild_history_with_live": REBUILD_HISTORY_WITH_LIVE_SQL,
        "history_tail": HISTORY_TAIL_SQL,
        "fit_series_models": FIT_SERIES_MODELS_SQL,
        "get_models": FIT_SERIES_MODELS_SQL,
        "fit_series_models_ignore_missing": FIT_SERIES_MODELS_IGNORE_MISSING_SQL,
        "history_sentinel_share": HISTORY_SENTINEL_SHARE_SQL,
        "model_slope_summary": MODEL_SLOPE_SUMMARY_SQL,
        "next_day_forecast": NEXT_DAY_FORECAST_SQL,
        "score_prices": SCORE_PRICES_SQL,
        "forecast_documents": FORECAST_DOCUMENTS_SQL,
        "filter_dashboard": FILTER_DASHBOARD_SQL,
        "station_options": STATION_OPTIONS_SQL,
        "fuel_options": FUEL_OPTIONS_SQL,
        "price_vs_forecast": PRICE_VS_FORECAST_SQL,
        "record_histogram": RECORD_HISTOGRAM_SQL,
        "stations_in_view": STATIONS_IN_VIEW_SQL,
        "municipality_share": MUNICIPALITY_SHARE_SQL,
        "municipality_share_by_count": MUNICIPALITY_SHARE_BY_COUNT_SQL,
        "brand_cloud": BRAND_CLOUD_SQL,
        "brand_cloud_by_stations": BRAND_CLOUD_BY_STATIONS_SQL,
        "map_tiles": MAP_TILES_SQL,
        "tile_point_counts": TILE_POINT_COUNTS_SQL,
        "price_scale": PRICE_SCALE_SQL,
        "latest_per_station": LATEST_PER_STATION_SQL,
        "unknown_station_reports": UNKNOWN_STATION_REPORTS_SQL,
        "duplicate_price_reports": DUPLICATE_PRICE_REPORTS_SQL,
        "malformed_price_lines": MALFORMED_PRICE_LINES_SQL,
        "archive_file_report": ARCHIVE_FILE_REPORT_SQL,
        "registry_quality": REGISTRY_QUALITY_SQL,
        "repair_registry": REPAIR_REGISTRY_SQL,
        "weekly_price_report": WEEKLY_PRICE_REPORT_SQL,
        "station_presence": STATION_PRESENCE_SQL,
        "forecast_vs_actual": FORECAST_VS_ACTUAL_SQL,
        "forecast_error_by_fuel": FORECAST_ERROR_BY_FUEL_SQL,
    }
