"""Schemas, names and constants of the fuel-price data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Names of the input tables inside a data folder (``<folder>/<name>.parquet``).
ARCHIVE_TABLE = "archive_prices"
STATIONS_TABLE = "fuel_stations"
ENVELOPES_TABLE = "price_envelopes"

# Fuel labels kept by the cleaning, with their model codes: petrol 0, diesel 1.
FUEL_CODES = {"Benzina": 0, "Gasolio": 1}
# Labels written on forecast documents: code 0, then every other code.
LIVE_FUEL_LABELS = ("Benzina", "Gasolio")
# Station type of an ordinary road station, the only one the live path keeps.
ROAD_STATION_TYPE = "Stradale"
# Canonical station types of the registry.
STATION_TYPES = ("Stradale", "Autostradale", "Altro")
# First word of the banner line that opens a snapshot file.
BANNER_PREFIX = "Estrazione"
# Field separator and field count of a price line.
FIELD_SEPARATOR = ";"
PRICE_FIELDS = 5

# Price stand-ins: a pair side without a price in the bootstrap, and a series
# without a price in a live update.
MISSING_PRICE_ARCHIVE = -1.0
MISSING_PRICE_LIVE = 0.0

# Elastic-net settings of the per-series next-day regression.
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8

# Default key of the feed's keyed fingerprint.
DEFAULT_FEED_KEY = "price-feed-key"

# The five fields of a price line, as a DDL schema.
PRICE_LINE_DDL = (
    "idImpianto INT, descCarburante STRING, prezzo DOUBLE, isSelf INT, dtComu STRING"
)

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("station_id", T.LongType()),
    T.StructField("fuel_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_self", T.IntegerType()),
    T.StructField("reported_at", T.StringType()),
    T.StructField("bad_line", T.StringType()),
])

# A message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("operator", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("station_type", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("fuel", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("fuel", T.IntegerType()),
    T.StructField("n_pairs", T.LongType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
])

# Registry attributes carried onto every clean price row.
REGISTRY_ATTRIBUTES = (
    "operator", "brand", "station_name", "address", "municipality", "lat", "lon",
)

HISTORY_COLUMNS = ("station_id", "fuel", "seq", "x", "y", "snapshot_date")
MODEL_COLUMNS = ("station_id", "fuel", "n_pairs", "slope", "intercept")
DOCUMENT_COLUMNS = (
    "hash", "line_no", "snapshot_date", "ts", "station_id", "fuel_name", "price",
    "prediction", "operator", "brand", "station_name", "address", "municipality",
    "location",
)

# Published documents as every sink holds them, with the batch that wrote each.
FORECAST_SINK_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("fuel_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("operator", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("location", T.ArrayType(T.DoubleType())),
    T.StructField("batch_id", T.IntegerType()),
])
