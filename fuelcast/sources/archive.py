"""The archive of daily snapshot files.

Snapshots arrive either as the lines a CSV reader delivers (one row per
physical line, parsed with the fixed five-field schema, with the raw text of
lines that do not fit) or as whole text files in storage. Both end up in the
same line shape, on which banner and header removal work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import is_banner, snapshot_date_from_name
from fuelcast.functions.parsing import field_count, parse_price_line
from fuelcast.schemas import ARCHIVE_LINE_SCHEMA, BANNER_PREFIX, PRICE_FIELDS

PARSED_FIELDS = ("station_id", "fuel_name", "price", "is_self", "reported_at")
ARCHIVE_COLUMNS = ("snapshot_date", "file_name", "line_no") + PARSED_FIELDS

LINE_BANNER = "banner"
LINE_HEADER = "header"
LINE_EMPTY = "empty"
LINE_OVERLONG = "overlong"
LINE_DATA = "data"


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered archive lines with their declared schema (nothing inferred)."""
    return spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(path)


def empty_line() -> F.Column:
    """A line whose parsed fields and raw text are all null."""
    cond = F.col("bad_line").isNull()
    for c in PARSED_FIELDS:
        cond = cond & F.col(c).isNull()
    return cond


def overlong_line() -> F.Column:
    """A malformed line with more than five fields."""
    return F.col("bad_line").isNotNull() & (field_count("bad_line") > PRICE_FIELDS)


def banner_line(prefix: str = BANNER_PREFIX) -> F.Column:
    """Line 0 of a file when it starts with the banner prefix."""
    return (F.col("line_no") == 0) & is_banner("bad_line", prefix)


def strip_banner(lines: DataFrame, prefix: str = BANNER_PREFIX) -> DataFrame:
    """Per file: does it open with the banner, and at which line do data rows start.

    With a banner (line 0 starting with ``prefix``), the banner and one
    header line are skipped (data from line 2); without, only the header
    (data from line 1).
    """
    flag = F.when(F.col("line_no") == 0, is_banner("bad_line", prefix))
    return (lines.groupBy("file_name")
            .agg(F.coalesce(F.max(flag), F.lit(False)).alias("has_banner"))
            .select("file_name", "has_banner",
                    F.when(F.col("has_banner"), 2).otherwise(1).cast("int")
                    .alias("first_data_line")))


def classify_lines(lines: DataFrame, prefix: str = BANNER_PREFIX) -> DataFrame:
    """Add ``line_kind`` to every line: banner, header, empty, overlong or data.

    Line 0 is always the banner or the header. Line 1 is the header only when
    line 0 is a banner, so the first two lines of each file are looked at
    together; every other line is classified on its own and never shuffled.
    """
    opening = lines.filter(F.col("line_no") <= 1).withColumn(
        "after_banner", F.max(banner_line(prefix)).over(Window.partitionBy("file_name")))
    others = lines.filter(F.col("line_no") > 1).withColumn("after_banner", F.lit(None).cast("boolean"))
    kind = (F.when(F.col("line_no") == 0,
                   F.when(is_banner("bad_line", prefix), F.lit(LINE_BANNER)).otherwise(F.lit(LINE_HEADER)))
            .when(F.coalesce(F.col("after_banner"), F.lit(False)), F.lit(LINE_HEADER))
            .when(empty_line(), F.lit(LINE_EMPTY))
            .when(overlong_line(), F.lit(LINE_OVERLONG))
            .otherwise(F.lit(LINE_DATA)))
    return (others.unionByName(opening)
            .withColumn("line_kind", kind)
            .drop("after_banner"))


def read_price_archive(lines: DataFrame) -> DataFrame:
    """Typed price rows in file and line order.

    Banners, headers, empty lines and lines with more than five fields are
    dropped; other malformed lines stay with their null fields. Repeated rows
    stay and nothing is trimmed or case-folded.
    """
    return (classify_lines(lines)
            .filter(F.col("line_kind") == LINE_DATA)
            .select(snapshot_date_from_name("file_name").alias("snapshot_date"),
                    "file_name", "line_no", *PARSED_FIELDS))


def read_snapshot_files(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot files that have landed in storage, one row per whole file.

    ``file_name`` is the base name of the file, ``file_path`` its full path
    and ``body`` its whole text.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_path").alias("file_path"),
                        F.col("value").alias("body"))


def snapshot_file_lines(files: DataFrame) -> DataFrame:
    """Explode whole snapshot files into the archive's line shape.

    Lines end in ``\\n`` with an optional ``\\r``; the final line break ends
    the last line rather than opening an empty one. Each line is parsed with
    the five-field schema and keeps its raw text in ``bad_line`` when it does
    not fit.
    """
    pieces = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("body", r"\r?\n\z", ""), r"\r?\n")).alias("line_no", "line"),
    )
    return parse_snapshot_lines(
        pieces.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line"))


def read_snapshot_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of snapshot files in storage with their 0-based line numbers, any file size.

    Files are read line by line, so a large file is split into blocks read by
    separate tasks. A line's number is the number of lines in the earlier
    blocks of its file (a running sum over the blocks of each file, one row
    per block) plus its position within its block. Rows of one block are
    consecutive within a task, so that position is the distance of the row's
    ``monotonically_increasing_id`` from the first one of the block. Lines
    end at ``\n``; a trailing ``\r`` is dropped. The offsets table has one
    row per file block (input size divided by the split size); Spark
    broadcasts it while its measured size allows.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.regexp_replace("value", r"\r\z", "").alias("line")))
    blocks = (raw.groupBy("file_path", "_block")
              .agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")))
    by_file = (Window.partitionBy("file_path").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(by_file), F.lit(0)))
    return (raw.join(offsets.select("file_path", "_block", "_first_id", "_offset"), ["file_path", "_block"])
            .select("file_name", "file_path",
                    (F.col("_offset") + F.col("_id") - F.col("_first_id")).cast("int").alias("line_no"),
                    "line"))


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered snapshot lines into the archive's line shape (raw text kept when it does not fit)."""
    parsed = lines.select("file_name", "line_no", "line", parse_price_line("line").alias("p"))
    is_empty = F.col("line") == ""
    return parsed.select(
        "file_name", "line_no",
        *[F.when(~is_empty, F.col(f"p.{c}")).alias(c) for c in PARSED_FIELDS],
        F.when(~is_empty & F.col("p.corrupt"), F.col("line")).alias("bad_line"),
    )


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed price rows straight from archive files in storage (``path`` may be a glob).

    Files are read line by line (large files in parallel blocks), parsed with
    the five-field schema and stripped of banners, headers, empty and
    overlong lines, keeping file and line order.
    """
    return read_price_archive(parse_snapshot_lines(read_snapshot_lines(spark, path)))
