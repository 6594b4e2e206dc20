"""Reference SQL views (DuckDB dialect) over the three delivered tables.

These common table expressions state the data model's derived views in plain
SQL: archive lines without banners and headers, clean archive rows, the
calendar, the bootstrap history, the models, decoded and deduplicated feed
messages and clean live rows. The per-query reference SQL next to each job is
built from them and serves as an independent statement of what the job
returns.
"""

from __future__ import annotations

ARCHIVE_READ = r"""
banner_files AS (
  SELECT DISTINCT file_name FROM archive_prices
  WHERE line_no = 0 AND starts_with(bad_line, 'Estrazione')
),
archive_read AS (
  SELECT TRY_CAST(regexp_extract(a.file_name, 'prezzi_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS snapshot_date,
         a.file_name, a.line_no, a.station_id, a.fuel_name, a.price, a.is_self, a.reported_at
  FROM archive_prices a
  WHERE a.line_no <> 0
    AND NOT (a.line_no = 1 AND a.file_name IN (SELECT file_name FROM banner_files))
    AND NOT (a.station_id IS NULL AND a.fuel_name IS NULL AND a.price IS NULL
             AND a.is_self IS NULL AND a.reported_at IS NULL AND a.bad_line IS NULL)
    AND NOT coalesce(length(a.bad_line) - length(replace(a.bad_line, ';', '')) > 4, false)
)"""

CLEAN_ARCHIVE = ARCHIVE_READ + r""",
clean_archive AS (
  SELECT r.snapshot_date, r.file_name, r.line_no, r.station_id,
         CASE WHEN r.fuel_name = 'Benzina' THEN 0 ELSE 1 END AS fuel, r.price,
         s.operator, s.brand, s.station_name, s.address, s.municipality, s.lat, s.lon,
         s.station_type
  FROM archive_read r JOIN fuel_stations s ON s.station_id = r.station_id
  WHERE r.is_self = 1 AND r.fuel_name IN ('Benzina', 'Gasolio')
)"""

CALENDAR = r"""
archive_dates AS (
  SELECT TRY_CAST(regexp_extract(file_name, 'prezzi_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS snapshot_date,
         count(DISTINCT file_name) AS n_files
  FROM archive_prices GROUP BY 1
),
calendar AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date, n_files
  FROM archive_dates WHERE snapshot_date IS NOT NULL
)"""

DAILY_FIRST = r"""
daily_first AS (
  SELECT snapshot_date, station_id, fuel, price, n_rows FROM (
    SELECT snapshot_date, station_id, fuel, price,
           count(*) OVER (PARTITION BY snapshot_date, station_id, fuel) AS n_rows,
           row_number() OVER (PARTITION BY snapshot_date, station_id, fuel
                              ORDER BY file_name, line_no) AS rn
    FROM clean_archive WHERE price IS NOT NULL) t
  WHERE rn = 1
)"""

HISTORY = CLEAN_ARCHIVE + "," + CALENDAR + "," + DAILY_FIRST + r""",
present AS (SELECT DISTINCT station_id, snapshot_date FROM clean_archive),
station_pairs AS (
  SELECT p.station_id, c.snapshot_date AS d1, c.next_date AS d2
  FROM present p
  JOIN calendar c ON c.snapshot_date = p.snapshot_date
  JOIN present q ON q.station_id = p.station_id AND q.snapshot_date = c.next_date
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY d1) - 1 AS seq FROM station_pairs
),
history AS (
  SELECT n.station_id, f.fuel, CAST(n.seq AS INTEGER) AS seq,
         coalesce(a.price, -1.0) AS x, coalesce(b.price, -1.0) AS y, n.d2 AS snapshot_date
  FROM numbered n
  CROSS JOIN (VALUES (0), (1)) f(fuel)
  LEFT JOIN daily_first a ON a.station_id = n.station_id AND a.fuel = f.fuel AND a.snapshot_date = n.d1
  LEFT JOIN daily_first b ON b.station_id = n.station_id AND b.fuel = f.fuel AND b.snapshot_date = n.d2
)"""


def models_view(source: str = "history", name: str = "models", where: str = "TRUE") -> str:
    """Closed-form elastic-net fit per series (lambda 0.3, alpha 0.8) over ``source``."""
    slope = ("CASE WHEN flat THEN 0.0 ELSE sign(cxy / sx) * greatest(abs(cxy / sx) - 0.24, 0.0)"
             " / (sx * (1.0 + 0.06 / sy)) END")
    return rf"""
{name}_moments AS (
  SELECT station_id, fuel, count(*) AS n_pairs, avg(x) AS mx, avg(y) AS my,
         stddev_pop(x) AS sx, stddev_pop(y) AS sy, covar_pop(x, y) AS cxy,
         (min(x) = max(x) OR min(y) = max(y)) AS flat
  FROM {source} WHERE {where} GROUP BY station_id, fuel
),
{name} AS (
  SELECT station_id, fuel, n_pairs, {slope} AS slope, my - ({slope}) * mx AS intercept
  FROM {name}_moments
)"""


MODELS = models_view()

DECODED = r"""
message_text AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS txt
  FROM price_envelopes
),
message_json AS (
  SELECT "partition", "offset", "timestamp", value, txt,
         CASE WHEN json_valid(txt) THEN CAST(txt AS JSON) END AS j
  FROM message_text
),
message_fields AS (
  SELECT "partition", "offset", "timestamp", value, j,
         json_type(j, '$.hash') AS hash_type,
         json_type(j, '$.event.original') AS body_type,
         json_extract_string(j, '$.hash') AS hash,
         TRY_CAST(json_extract_string(j, '$."@timestamp"') AS TIMESTAMPTZ) AS received_at,
         json_extract_string(j, '$.event.original') AS body
  FROM message_json
),
decoded AS (
  SELECT "partition", "offset", "timestamp", hash, received_at, body,
         coalesce(
           TRY_CAST(regexp_extract(split_part(body, chr(10), 1),
                                   '^Estrazione del (\d{4}-\d{2}-\d{2})\r?$', 1) AS DATE),
           CAST(timezone('UTC', received_at) AS DATE)) AS snapshot_date
  FROM message_fields
  WHERE hash_type = 'VARCHAR' AND body_type = 'VARCHAR'
),
snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hash ORDER BY "timestamp", "partition", "offset") AS rn
    FROM decoded) t
  WHERE rn = 1
)"""

PRICE_LINES = r"""
exploded AS (
  SELECT hash, "partition", received_at, snapshot_date, parts,
         unnest(range(len(parts))) AS pos
  FROM (SELECT *, string_split(body, chr(10)) AS parts FROM snapshots) s
),
snapshot_lines AS (
  SELECT hash, "partition", received_at, snapshot_date, CAST(pos AS INTEGER) AS line_no,
         regexp_replace(parts[pos + 1], '\r$', '') AS line
  FROM exploded WHERE pos >= 2
),
parsed_lines AS (
  SELECT hash, "partition", received_at, snapshot_date, line_no, line,
         TRY_CAST(f[1] AS BIGINT) AS station_id, f[2] AS fuel_name,
         TRY_CAST(f[3] AS DOUBLE) AS price, TRY_CAST(f[4] AS INTEGER) AS is_self,
         f[5] AS reported_at,
         (len(f) <> 5
          OR (f[1] IS NOT NULL AND TRY_CAST(f[1] AS BIGINT) IS NULL)
          OR (f[3] IS NOT NULL AND TRY_CAST(f[3] AS DOUBLE) IS NULL)
          OR (f[4] IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NULL)) AS corrupt
  FROM (SELECT *, string_split(line, ';') AS f FROM snapshot_lines WHERE line <> '') t
),
clean_live AS (
  SELECT p.hash, p."partition", p.received_at, p.snapshot_date, p.line_no, p.station_id,
         CASE WHEN p.fuel_name = 'Benzina' THEN 0 ELSE 1 END AS fuel, p.price,
         s.operator, s.brand, s.station_name, s.address, s.municipality, s.lat, s.lon
  FROM parsed_lines p JOIN fuel_stations s ON s.station_id = p.station_id
  WHERE p.is_self = 1 AND p.fuel_name IN ('Benzina', 'Gasolio') AND s.station_type = 'Stradale'
)"""

# Decoded snapshots, their price lines and the clean live rows.
LIVE_LINES = DECODED + "," + PRICE_LINES

# Forecast documents: every clean live row scored with the archive-trained models.
DOCUMENTS = HISTORY + "," + MODELS + "," + LIVE_LINES + r""",
docs AS (
  SELECT c.hash, c.line_no, c.snapshot_date, date_trunc('second', c.received_at) AS ts,
         c.station_id, CASE WHEN c.fuel = 0 THEN 'Benzina' ELSE 'Gasolio' END AS fuel_name,
         c.fuel, c.price, m.intercept + m.slope * c.price AS prediction,
         c.operator, c.brand, c.station_name, c.address, c.municipality, c.lon, c.lat
  FROM clean_live c LEFT JOIN models m ON m.station_id = c.station_id AND m.fuel = c.fuel
)"""

LIVE_DAY_PRICES = r"""
live_day AS (
  SELECT snapshot_date, station_id, fuel, price FROM (
    SELECT snapshot_date, station_id, fuel, price,
           row_number() OVER (PARTITION BY snapshot_date, station_id, fuel
                              ORDER BY "partition", line_no, hash) AS rn
    FROM clean_live WHERE price IS NOT NULL) t
  WHERE rn = 1
)"""


def with_views(views: str, select: str) -> str:
    """A query with the given common table expressions in front."""
    return "WITH " + views.strip() + "\n" + select.strip() + "\n"
