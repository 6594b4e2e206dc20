"""Validation and quarantine reports over the archive, the registry and the feed.

Each report aggregates before it joins: rows are first reduced per file and
station (or per station and day), so the registry lookup sees one row per
group and a station that fills a large share of the archive never becomes one
oversized task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelcast.functions.columns import encode_fuel, is_banner, snapshot_date_from_name
from fuelcast.functions.parsing import field_count, parse_price_line
from fuelcast.operators.clean import CLEAN_LIVE_COLUMNS, candidate_prices, kept_fuel
from fuelcast.operators.parse import snapshot_lines
from fuelcast.schemas import PRICE_FIELDS, REGISTRY_ATTRIBUTES, ROAD_STATION_TYPE, STATION_TYPES
from fuelcast.sources.archive import (
    LINE_BANNER, LINE_DATA, LINE_HEADER, classify_lines, empty_line,
)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"


def _quarantined() -> F.Column:
    return F.col("bad_line").isNotNull() & ~F.col("line_kind").isin(LINE_BANNER, LINE_HEADER)


def malformed_price_lines(lines: DataFrame) -> DataFrame:
    """Archive lines that do not fit the five-field schema, with their raw text and a reason.

    Banner and header lines are not reported.
    """
    n_fields = field_count("bad_line")
    return (classify_lines(lines).filter(_quarantined())
            .select("file_name", "line_no", "bad_line", n_fields.cast("int").alias("n_fields"),
                    F.when(n_fields != PRICE_FIELDS, F.lit(REASON_FIELD_COUNT))
                    .otherwise(F.lit(REASON_BAD_VALUE)).alias("reason")))


def unknown_station_reports(archive_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids reporting prices in the archive but absent from the registry."""
    per_file = (archive_rows.filter(F.col("station_id").isNotNull())
                .groupBy("station_id", "file_name")
                .agg(F.count(F.lit(1)).alias("n"), F.min("snapshot_date").alias("d")))
    unknown = per_file.join(stations.select("station_id"), "station_id", "left_anti")
    return (unknown.groupBy("station_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
                 F.min("d").alias("first_date"), F.max("d").alias("last_date")))


def archive_file_report(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Per archive file: lines, banner, empty, malformed, unknown-station and clean rows."""
    kinds = classify_lines(lines)
    data = F.col("line_kind") == LINE_DATA
    candidate = data & (F.col("is_self") == 1) & kept_fuel()
    per = kinds.groupBy("file_name", "station_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 0, is_banner("bad_line"))).alias("has_banner"),
        F.count_if(empty_line()).alias("n_empty"),
        F.count_if(_quarantined()).alias("n_malformed"),
        F.count_if(data).alias("n_data"),
        F.count_if(candidate).alias("n_candidate"),
    )
    known = stations.select("station_id", F.lit(True).alias("_known"))
    unknown = F.col("station_id").isNotNull() & F.col("_known").isNull()
    zero = F.lit(0).cast("bigint")
    return (per.join(known, "station_id", "left")
            .groupBy("file_name")
            .agg(F.sum("n_lines").alias("n_lines"),
                 F.coalesce(F.max("has_banner"), F.lit(False)).alias("has_banner"),
                 F.sum("n_empty").alias("n_empty"),
                 F.sum("n_malformed").alias("n_malformed"),
                 F.coalesce(F.sum(F.when(unknown, F.col("n_data"))), zero).alias("n_unknown"),
                 F.coalesce(F.sum(F.when(F.col("_known"), F.col("n_candidate"))), zero).alias("n_clean"))
            .select("file_name", snapshot_date_from_name("file_name").alias("snapshot_date"),
                    "n_lines", "has_banner", "n_empty", "n_malformed", "n_unknown", "n_clean"))


def duplicate_price_reports(archive_rows: DataFrame) -> DataFrame:
    """Series reported more than once in one archive file, with the first (winning) price.

    Grouped by file, station, exact fuel name and service mode (a null mode
    is a value of its own); partial aggregation keeps a heavily repeated
    series to one row per map task before the shuffle.
    """
    return (archive_rows.filter(F.col("station_id").isNotNull())
            .groupBy("file_name", "station_id", "fuel_name", "is_self")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("line_no").alias("first_line_no"),
                 F.min_by("price", "line_no").alias("first_price"),
                 F.count_distinct("price").alias("n_prices"))
            .filter(F.col("n_rows") >= 2))


def station_presence(archive_rows: DataFrame, stations: DataFrame, calendar: DataFrame,
                     hist: DataFrame) -> DataFrame:
    """Per registered station: days present in the archive, gaps inside its span, and pairs."""
    numbered = F.broadcast(calendar.select(
        "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("_idx")))
    days = (candidate_prices(archive_rows).select("station_id", "snapshot_date").distinct()
            .join(stations.select("station_id"), "station_id", "left_semi")
            .join(numbered, "snapshot_date"))
    spans = (days.groupBy("station_id")
             .agg(F.count(F.lit(1)).alias("days_present"),
                  F.min("snapshot_date").alias("first_date"),
                  F.max("snapshot_date").alias("last_date"),
                  (F.max("_idx") - F.min("_idx") + 1 - F.count(F.lit(1))).cast("bigint")
                  .alias("absent_between")))
    pairs = hist.groupBy("station_id").agg(F.count_distinct("seq").alias("n_pairs"))
    zero = F.lit(0).cast("bigint")
    return (stations.select("station_id")
            .join(spans, "station_id", "left")
            .join(pairs, "station_id", "left")
            .select("station_id",
                    F.coalesce("days_present", zero).alias("days_present"),
                    "first_date", "last_date",
                    F.coalesce("absent_between", zero).alias("absent_between"),
                    F.coalesce("n_pairs", zero).alias("n_pairs")))


@F.pandas_udf(T.BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    """Whether each text is in Unicode normal form NFC (null stays null)."""
    return text.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))


def registry_quality(stations: DataFrame) -> DataFrame:
    """Registry rows with at least one quality flag.

    Unicode normalisation has no built-in Spark expression, so the NFC test is
    a vectorised pandas UDF; it runs on the registry only.
    """
    lat, lon = F.col("lat"), F.col("lon")
    flags = stations.select(
        "station_id",
        (lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))).alias("no_position"),
        F.coalesce(~F.col("station_type").isin(*STATION_TYPES), F.lit(True)).alias("odd_type"),
        F.coalesce(F.col("municipality") != F.trim("municipality"), F.lit(False)).alias("untrimmed"),
        F.coalesce(~(is_nfc("municipality") & is_nfc("station_name")), F.lit(False)).alias("not_nfc"),
        F.coalesce(F.trim("station_name") == "", F.lit(False)).alias("empty_name"),
    )
    names = ["no_position", "odd_type", "untrimmed", "not_nfc", "empty_name"]
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.col(n)
    return flags.filter(any_flag)


def late_snapshots(decoded: DataFrame) -> DataFrame:
    """Messages arriving after a message of a newer snapshot date.

    The newest date seen before a message equals the greatest date whose
    first arrival precedes it, so the messages are never sorted globally:
    the first arrival of every snapshot date (one row per date, bounded by
    days) is gathered into one array by a scalar subquery, and each message
    looks up the dates that arrived before it.
    """
    key = F.struct("timestamp", "partition", "offset")
    firsts = (decoded.filter(F.col("snapshot_date").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("snapshot_date").agg(F.min(key).alias("k")))
    arrivals = firsts.select(F.collect_list(F.struct("k", "snapshot_date"))).scalar()
    earlier = F.filter("_arrivals", lambda e: e["k"] < key)
    newest_before = F.array_max(F.transform(earlier, lambda e: e["snapshot_date"]))
    return (decoded.withColumn("_arrivals", arrivals)
            .withColumn("newest_before", newest_before)
            .filter(F.col("snapshot_date") < F.col("newest_before"))
            .select("partition", "offset", "hash", "timestamp", "snapshot_date", "newest_before"))


REJECT_EMPTY = "empty"
REJECT_NOT_SELF = "not_self"
REJECT_OTHER_FUEL = "other_fuel"
REJECT_UNKNOWN_STATION = "unknown_station"
REJECT_NOT_ROAD = "not_road"


def judged_lines(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Every streamed price line, parsed and enriched, with the first rule it fails as ``reason``.

    The lines without a reason are the clean rows. Lines without a station id
    match nothing in the registry; a second key spreads them, so that they
    don't all meet in one task.
    """
    lines = snapshot_lines(snapshots.select("hash", "partition", "received_at", "snapshot_date", "body"))
    parsed = lines.withColumn("p", parse_price_line("line")).select(
        *lines.columns, "p.fuel_name", "p.price", "p.is_self", "p.corrupt", "p.station_id",
        F.when(F.col("p.station_id").isNull(), F.concat("hash", "line_no")).otherwise("").alias("_spread"))
    known = stations.select(F.col("station_id").alias("_station"), F.lit("").alias("_none"),
                            F.col("station_type").alias("_type"), *REGISTRY_ATTRIBUTES)
    matched = parsed.join(known, (F.coalesce("station_id", F.lit(0)) == F.col("_station"))
                          & (F.col("_spread") == F.col("_none")), "left")
    reason = (F.when(F.col("line") == "", F.lit(REJECT_EMPTY))
              .when(~F.coalesce(F.col("is_self") == 1, F.lit(False)), F.lit(REJECT_NOT_SELF))
              .when(~F.coalesce(kept_fuel(), F.lit(False)), F.lit(REJECT_OTHER_FUEL))
              .when(F.col("_station").isNull() | F.col("_type").isNull(), F.lit(REJECT_UNKNOWN_STATION))
              .when(F.col("_type") != ROAD_STATION_TYPE, F.lit(REJECT_NOT_ROAD)))
    return matched.withColumns({
        "reason": reason, "corrupt": F.when(F.col("line") == "", F.lit(False)).otherwise(F.col("corrupt")),
        "fuel": encode_fuel("fuel_name")}).select(*CLEAN_LIVE_COLUMNS, "corrupt", "reason")


def live_line_rejects(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Every streamed price line that does not become a clean row, with the first rule it fails."""
    return judged_lines(snapshots, stations).select("hash", "line_no", "reason", "corrupt").filter(F.col("reason").isNotNull())
