"""The training history: (today, next snapshot) price pairs per station and fuel.

Every operator here first reduces price rows to one row per station and
snapshot date (a partial, map-side aggregation), so a station that reports
thousands of rows a day costs no more downstream than any other, and the
per-station windows that number the pairs see at most one row per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import fill_missing_price, snapshot_date_from_name
from fuelcast.operators.clean import candidate_prices
from fuelcast.schemas import HISTORY_COLUMNS, MISSING_PRICE_ARCHIVE, MISSING_PRICE_LIVE

SERIES_KEYS = ("station_id", "fuel")


# --------------------------------------------------------------------------
# Calendar
# --------------------------------------------------------------------------

def archive_dates(lines: DataFrame) -> DataFrame:
    """One row per distinct snapshot date named by an archive file, with its file count.

    Taken from every file, before any filtering. Files are reduced to their
    distinct names first, so only one row per file is shuffled.
    """
    files = lines.select("file_name").distinct()
    return (files.select(snapshot_date_from_name("file_name").alias("snapshot_date"))
            .filter(F.col("snapshot_date").isNotNull())
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("n_files")))


def with_successor(dates: DataFrame) -> DataFrame:
    """Attach each date's successor (the next greater listed date) and the gap in days.

    The input has one row per calendar date, so the single ordered window
    spans the calendar (bounded by days), not the data.
    """
    order = Window.orderBy("snapshot_date")
    return (dates
            .withColumn("next_date", F.lead("snapshot_date").over(order))
            .withColumn("gap_days", F.datediff("next_date", "snapshot_date").cast("int")))


def snapshot_calendar(lines: DataFrame) -> DataFrame:
    """Archive snapshot dates with their successors, the order the bootstrap pairs them in."""
    return (with_successor(archive_dates(lines))
            .select("snapshot_date", "next_date", "gap_days", "n_files"))


def missing_snapshot_dates(lines: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last archive date that have no file."""
    cal = snapshot_calendar(lines).filter(F.col("gap_days") > 1)
    return cal.select(
        F.explode(F.sequence(F.date_add("snapshot_date", 1), F.date_sub("next_date", 1)))
        .alias("missing_date"),
        F.col("snapshot_date").alias("prev_date"),
        "next_date",
    )


# --------------------------------------------------------------------------
# First prices
# --------------------------------------------------------------------------

def _priced(fuel: int | None = None) -> F.Column:
    cond = F.col("price").isNotNull()
    return cond if fuel is None else cond & (F.col("fuel") == fuel)


def number_files(lines: DataFrame) -> DataFrame:
    """``file_name, file_no``: the archive files of each snapshot date, numbered in name order."""
    files = lines.select("file_name").distinct()
    by_date = Window.partitionBy(snapshot_date_from_name("file_name")).orderBy("file_name")
    return files.select("file_name", F.row_number().over(by_date).alias("file_no"))


def with_place(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``place``, one integer that sorts a date's archive rows by (file_name, line_no).

    ``files`` are ``number_files`` (one row per file), so they are broadcast.
    """
    return rows.join(F.broadcast(files), "file_name").withColumn(
        "place", F.shiftleft(F.col("file_no").cast("bigint"), 32) + F.col("line_no"))


def live_order(line: F.Column) -> F.Column:
    """Live rows of one date come first by (partition, line_no, hash)."""
    return F.struct(F.col("partition"), line, F.col("hash"))


def first_prices(rows: DataFrame, keys: list[str], file_keys: list[str],
                 order: Callable[[F.Column], F.Column]) -> DataFrame:
    """First non-null price per ``keys`` by file order and line, in two aggregation phases.

    Phase one groups by ``keys`` plus the file (``file_keys``) and keeps the
    price of the smallest ``line_no``. Its ordering is an integer, so Spark
    runs it as a hash aggregation with map-side partial results, and a
    heavily repeated series collapses before the shuffle. Phase two runs over
    one row per key and file and picks the file that comes first by
    ``order(winning line)``. Result: ``keys``, ``price`` and ``n_rows``
    (rows with a price).
    """
    per_file = (rows.filter(_priced())
                .groupBy(*keys, *file_keys)
                .agg(F.min_by("price", "line_no").alias("price"),
                     F.min("line_no").alias("line_no"),
                     F.count(F.lit(1)).alias("n_rows")))
    return (per_file.groupBy(*keys)
            .agg(F.min_by("price", order(F.col("line_no"))).alias("price"),
                 F.sum("n_rows").alias("n_rows")))


def first_archive_prices(rows: DataFrame, keys: list[str], files: DataFrame) -> DataFrame:
    """First non-null price per ``keys``, which include the snapshot date, by (file_name, line_no).

    Result as ``first_prices``. A row's place is an integer, so one hash
    aggregation with map-side partial results does it, without sorting.
    """
    return (with_place(rows.filter(_priced()), files).groupBy(*keys)
            .agg(F.min_by("price", "place").alias("price"), F.count(F.lit(1)).alias("n_rows")))


def daily_first_prices(rows: DataFrame, files: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """One price per day, station and fuel: the first non-null one in file order.

    ``files`` are the archive's ``number_files``. ``n_rows`` counts the
    group's rows with a price, so values above 1 mark repeated reports. The
    fuels of a station's day are reduced together and told apart afterwards,
    so a task holds one row for both.

    With ``stations``, only registered stations count. They are looked up
    after the reduction, so a registry too large to broadcast sorts one row
    per station and day, not every price row. A station listed twice counts
    its rows twice, as in ``enrich_stations``.
    """
    days = archive_station_days(rows.filter(_priced()), files)
    if stations is not None:
        listed = stations.groupBy("station_id").agg(F.count(F.lit(1)).alias("_listed"))
        days = days.join(listed, "station_id").withColumns({n: F.col(n) * F.col("_listed") for n in ("n0", "n1")})
    petrol = F.col("fuel") == 0
    return (days.withColumn("fuel", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("snapshot_date", "station_id", "fuel",
                    F.when(petrol, F.col("p0")).otherwise(F.col("p1")).alias("price"),
                    F.when(petrol, F.col("n0")).otherwise(F.col("n1")).alias("n_rows"))
            .filter(_priced()))


def daily_price_stats(first: DataFrame) -> DataFrame:
    """Per day and fuel: number of reporting series and their low, high and mean first price."""
    return (first.groupBy("snapshot_date", "fuel")
            .agg(F.count(F.lit(1)).alias("n_series"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.avg("price").alias("avg_price")))


def price_changes(first: DataFrame) -> DataFrame:
    """Days on which a series' first price differs from its previous priced day.

    ``first`` is ``daily_first_prices`` (one row per day and series), so the
    per-series window sees at most one row per day. ``change`` is the new
    price minus the previous one and ``days_between`` the calendar gap.
    """
    by_series = Window.partitionBy("station_id", "fuel").orderBy("snapshot_date")
    return (first.select("station_id", "fuel", "snapshot_date", "price",
                         F.lag("snapshot_date").over(by_series).alias("prev_date"),
                         F.lag("price").over(by_series).alias("prev_price"))
            .filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("station_id", "fuel", "snapshot_date", "prev_date", "prev_price", "price",
                    (F.col("price") - F.col("prev_price")).alias("change"),
                    F.datediff("snapshot_date", "prev_date").cast("int").alias("days_between")))


def live_day_prices(clean_live: DataFrame) -> DataFrame:
    """Per live snapshot date and series, the first non-null price by (partition, line_no, hash)."""
    return (first_prices(clean_live, ["snapshot_date", "station_id", "fuel"],
                         ["partition", "hash"], live_order)
            .drop("n_rows"))


def station_days(rows: DataFrame, file_keys: list[str],
                 order: Callable[[F.Column], F.Column]) -> DataFrame:
    """One row per station and date it is present on, with each fuel's first price.

    ``rows`` carry ``snapshot_date, station_id, fuel, price, line_no`` and the
    file keys. A station is present on a date when it has any row then, of
    either fuel and with or without a price; ``p0`` and ``p1`` are null when
    that fuel has no price. Two phases as in ``first_prices``: a hash
    aggregation per station, date and file over the raw rows, then the pick
    of the first file over the reduced rows.
    """
    def at_first_line(fuel: int) -> list:
        line = F.when(_priced(fuel), F.col("line_no"))
        return [F.min_by("price", line).alias(f"_p{fuel}"), F.min(line).alias(f"_l{fuel}")]

    per_file = (rows.groupBy("station_id", "snapshot_date", *file_keys)
                .agg(*at_first_line(0), *at_first_line(1)))

    def pick(fuel: int) -> F.Column:
        p = F.col(f"_p{fuel}")
        return F.min_by(p, F.when(p.isNotNull(), order(F.col(f"_l{fuel}")))).alias(f"p{fuel}")

    return per_file.groupBy("station_id", "snapshot_date").agg(pick(0), pick(1))


def archive_station_days(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``station_days`` of archive rows, by one hash aggregation; ``files`` are ``number_files``.

    ``n0`` and ``n1`` count each fuel's rows with a price.
    """
    def first(fuel: int) -> F.Column:
        return F.min_by("price", F.when(_priced(fuel), F.col("place"))).alias(f"p{fuel}")

    def count(fuel: int) -> F.Column:
        return F.count_if(_priced(fuel)).alias(f"n{fuel}")

    return with_place(rows, files).groupBy("station_id", "snapshot_date").agg(first(0), first(1), count(0), count(1))


# --------------------------------------------------------------------------
# Pairs
# --------------------------------------------------------------------------

def series_grid(stations: DataFrame, fuels=(0, 1)) -> DataFrame:
    """Every station paired with every fuel code: one row per possible series."""
    return stations.select("station_id", F.explode(F.array(*[F.lit(f) for f in fuels])).alias("fuel"))


def number_pairs(pairs: DataFrame) -> DataFrame:
    """Number a station's pairs from 0 in date order (``seq``); the fuels of one pair share it."""
    by_station = Window.partitionBy("station_id").orderBy("snapshot_date")
    return pairs.withColumn("seq", (F.row_number().over(by_station) - 1).cast("int"))


def pair_adjacent_snapshots(days: DataFrame, calendar: DataFrame,
                            missing: float = MISSING_PRICE_ARCHIVE) -> DataFrame:
    """Pair a station on each date with itself on the next calendar date.

    A pair exists only when the station is present on both dates; a missing
    file is bridged (the successor is the next listed date) but a station's
    own absence is not. Each pair yields one row per fuel with ``missing``
    where a side has no price; ``seq`` numbers a station's pairs from 0 in
    date order and both fuels share it. ``calendar`` has one row per date
    (bounded by days), so it is broadcast.
    """
    by_station = Window.partitionBy("station_id").orderBy("snapshot_date")
    succ = F.broadcast(calendar.select("snapshot_date", "next_date"))
    paired = (days.join(succ, "snapshot_date")
              .select("station_id", "snapshot_date", "next_date", "p0", "p1",
                      F.lead("snapshot_date").over(by_station).alias("_d2"),
                      F.lead("p0").over(by_station).alias("_q0"),
                      F.lead("p1").over(by_station).alias("_q1"))
              .filter(F.col("_d2") == F.col("next_date")))
    numbered = number_pairs(paired)
    sides = F.array(*[
        F.struct(F.lit(fuel).alias("fuel"),
                 fill_missing_price(f"p{fuel}", missing).alias("x"),
                 fill_missing_price(f"_q{fuel}", missing).alias("y"))
        for fuel in (0, 1)])
    return (numbered.select("station_id", "seq", F.col("_d2").alias("snapshot_date"),
                            F.inline(sides))
            .select(*HISTORY_COLUMNS))


def build_history(archive_rows: DataFrame, stations: DataFrame, calendar: DataFrame,
                  files: DataFrame | None = None) -> DataFrame:
    """Bootstrap pairs from the archive.

    ``archive_rows`` are ``read_price_archive`` rows, ``calendar`` the
    snapshot calendar and ``files`` the archive's ``number_files`` (without
    them, those of the rows). Rows are reduced to one per station and date before
    the registry is consulted (a semi-join on the reduced rows), which equals
    cleaning first because registry membership is per station.
    """
    cand = candidate_prices(archive_rows)
    days = archive_station_days(cand, number_files(archive_rows) if files is None else files)
    known = days.join(stations.select("station_id"), "station_id", "left_semi")
    return pair_adjacent_snapshots(known, calendar)


def rebuild_history_with_live(archive_rows: DataFrame, stations: DataFrame,
                              archive_calendar_dates: DataFrame, live_dates: DataFrame,
                              clean_live: DataFrame) -> DataFrame:
    """The bootstrap rule over archive and live snapshots together.

    The calendar is the archive dates plus the live snapshot dates; on live
    dates first means the smallest (partition, line_no, hash), on archive
    dates the smallest (file_name, line_no).
    """
    def order(line: F.Column) -> F.Column:
        return F.struct(F.col("_src"), F.col("file_name"), F.col("partition"), line, F.col("hash"))

    archive = (candidate_prices(archive_rows)
               .select("snapshot_date", "station_id", "fuel", "price",
                       F.lit(0).alias("_src"), "file_name",
                       F.lit(None).cast("int").alias("partition"), "line_no",
                       F.lit(None).cast("string").alias("hash")))
    live = clean_live.select("snapshot_date", "station_id", "fuel", "price",
                             F.lit(1).alias("_src"), F.lit(None).cast("string").alias("file_name"),
                             "partition", "line_no", "hash")
    days = station_days(archive.unionByName(live), ["_src", "file_name", "partition", "hash"],
                        order)
    known = days.join(stations.select("station_id"), "station_id", "left_semi")
    dates = (archive_calendar_dates.select("snapshot_date")
             .unionByName(live_dates.select("snapshot_date"))
             .filter(F.col("snapshot_date").isNotNull())
             .distinct())
    return pair_adjacent_snapshots(known, with_successor(dates))


# --------------------------------------------------------------------------
# Tail and rolling forward
# --------------------------------------------------------------------------

def last_row_columns() -> list:
    """The greatest ``seq`` of a series and ``x``, ``y``, ``snapshot_date`` of that row.

    One ``max_by`` per field keeps every aggregation buffer fixed-width, so
    Spark runs it as a hash aggregation with map-side partial results.
    """
    return [F.max("seq").alias("seq"), F.max_by("x", "seq").alias("x"),
            F.max_by("y", "seq").alias("y"), F.max_by("snapshot_date", "seq").alias("snapshot_date")]


def history_tail(hist: DataFrame) -> DataFrame:
    """The row with the greatest ``seq`` of every series, by one grouped aggregate."""
    return hist.groupBy(*SERIES_KEYS).agg(*last_row_columns())


def roll_forward(hist: DataFrame, day_prices: DataFrame, dates: DataFrame,
                 missing: float = MISSING_PRICE_LIVE) -> DataFrame:
    """Extend every series of ``hist`` through ``dates``; see ``roll_forward_from_tail``."""
    return roll_forward_from_tail(history_tail(hist), day_prices, dates, missing)


def roll_forward_from_tail(tail: DataFrame, day_prices: DataFrame, dates: DataFrame,
                           missing: float = MISSING_PRICE_LIVE) -> DataFrame:
    """Extend every series through ``dates`` in date order, returning only the new rows.

    Closed form of applying one live update per date: at every step each
    series already in the history gets ``seq + 1``, ``x`` = its last ``y`` and
    ``y`` = that date's price or ``missing``; a series first priced on a date
    starts there with ``seq`` 0 and ``x`` = ``missing``. The steps are not
    run one by one: each series gets one row per date from its start
    (``explode(sequence(...))``) and reads today's and yesterday's price from
    its own per-date prices, which hold at most one entry per date in
    ``dates``.

    ``tail``: the last ``seq`` and ``y`` of every series; ``day_prices``:
    ``snapshot_date, station_id, fuel, price`` (non-null, one per series and
    date); ``dates``: the dates to apply, one row each.
    """
    steps = (dates.select("snapshot_date").filter(F.col("snapshot_date").isNotNull()).distinct()
             .withColumn("idx", F.row_number().over(Window.orderBy("snapshot_date"))))
    last_step = steps.select(F.max("idx")).scalar()
    priced = day_prices.join(F.broadcast(steps), "snapshot_date")
    per_series = (priced.groupBy(*SERIES_KEYS)
                  .agg(F.min("idx").alias("_first"),
                       F.map_from_entries(F.collect_list(F.struct("idx", "price"))).alias("_prices")))
    tail = tail.select(*SERIES_KEYS, F.col("seq").alias("_tail_seq"), F.col("y").alias("_tail_y"))
    series = (tail.join(per_series, list(SERIES_KEYS), "full")
              .withColumn("_start", F.when(F.col("_tail_seq").isNotNull(), F.lit(1))
                          .otherwise(F.col("_first"))))
    grid = series.select("*", F.explode(F.sequence("_start", last_step)).alias("idx"))
    y = fill_missing_price(F.try_element_at("_prices", F.col("idx")), missing)
    x = F.when(F.col("idx") == F.col("_start"), fill_missing_price("_tail_y", missing)).otherwise(
        fill_missing_price(F.try_element_at("_prices", F.col("idx") - 1), missing))
    seq = F.when(F.col("_tail_seq").isNotNull(),
                 F.col("_tail_seq") + F.col("idx") - F.col("_start") + 1).otherwise(
        F.col("idx") - F.col("_start"))
    return (grid.join(F.broadcast(steps), "idx")
            .select("station_id", "fuel", seq.cast("int").alias("seq"),
                    x.alias("x"), y.alias("y"), "snapshot_date"))


def live_dates(clean_live: DataFrame) -> DataFrame:
    """The distinct snapshot dates of clean live rows."""
    return clean_live.select("snapshot_date").distinct()


def roll_history(hist: DataFrame, clean_live: DataFrame) -> DataFrame:
    """One live update: the history extended by the earliest live snapshot date."""
    dates = live_dates(clean_live)
    first = dates.select(F.min("snapshot_date").alias("snapshot_date"))
    today = live_day_prices(clean_live).join(first, "snapshot_date", "left_semi")
    return roll_forward(hist, today, first)


def roll_history_through_live(hist: DataFrame, clean_live: DataFrame) -> DataFrame:
    """Every live snapshot date fed into the history in date order; only added rows."""
    return roll_forward(hist, live_day_prices(clean_live), live_dates(clean_live))


def extend_history(hist: DataFrame, rows: DataFrame) -> DataFrame:
    """The history with new rows appended, duplicates kept."""
    return hist.select(*HISTORY_COLUMNS).unionByName(rows.select(*HISTORY_COLUMNS))


def history_invariants(bootstrap: DataFrame, rolled: DataFrame) -> DataFrame:
    """Per series: row count, gaps in ``seq``, and rolled rows whose ``x`` is not the previous ``y``.

    Rows are sorted once per series. Distinct ``seq`` values are told apart in
    that order, so no second copy of the rows is held to count them.
    """
    rows = (bootstrap.select(*SERIES_KEYS, "seq", "x", "y", F.lit(False).alias("_rolled"))
            .unionByName(rolled.select(*SERIES_KEYS, "seq", "x", "y", F.lit(True).alias("_rolled"))))
    by_seq = Window.partitionBy(*SERIES_KEYS).orderBy("seq")
    prev_seq = F.lag("seq").over(by_seq)
    prev_y = F.lag("y").over(by_seq)
    flagged = rows.select(
        "*",
        (F.col("_rolled") & (F.col("seq") > 0) & (prev_seq == F.col("seq") - 1)
         & (F.col("x") != prev_y)).alias("_break"),
        F.coalesce(prev_seq != F.col("seq"), F.lit(True)).alias("_new_seq"))
    return (flagged.groupBy(*SERIES_KEYS)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.max("seq") + 1 - F.count_if("_new_seq")).cast("bigint").alias("seq_gaps"),
                 F.count_if(F.coalesce("_break", F.lit(False))).alias("roll_breaks")))


def history_sentinel_share(hist: DataFrame, sentinel: float = MISSING_PRICE_ARCHIVE) -> DataFrame:
    """Per fuel: history rows, rows with a sentinel side, and their share."""
    s = F.lit(float(sentinel))
    return (hist.groupBy("fuel")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if((F.col("x") == s) | (F.col("y") == s)).alias("n_sentinel"))
            .withColumn("share", F.col("n_sentinel") / F.col("n_rows")))
