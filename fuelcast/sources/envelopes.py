"""The live feed: one message per poll, each wrapping a whole snapshot extract.

Messages have the record shape of a Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``); the
value is a JSON envelope ``{"@timestamp", "@version", "hash", "column1",
"event": {"original": <body>}}``. The source format and its options are
parameters, so the same code reads a Kafka topic in production and files of
recorded messages in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.columns import banner_date, read_utc_time, utc_date
from fuelcast.schemas import MESSAGE_SCHEMA

DECODED_COLUMNS = ("partition", "offset", "timestamp", "hash", "received_at",
                   "snapshot_date", "body")

REASON_NULL_VALUE = "null_value"
REASON_BAD_JSON = "bad_json"
REASON_MISSING_FIELD = "missing_field"


def read_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Read feed messages as a batch or a stream.

    For Kafka pass ``fmt="kafka"`` and options such as
    ``{"kafka.bootstrap.servers": ..., "subscribe": "prices"}``; file formats
    read recorded messages from ``path`` with the declared message schema.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        reader = reader.schema(MESSAGE_SCHEMA)
    df = reader.load(path) if path is not None else reader.load()
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


END_MARK = "end of message"
ENVELOPE = "array<struct<hash: variant, `@timestamp`: variant, event: struct<original: variant>>>"


def _text_of(value: F.Column) -> F.Column:
    """The text of a variant that holds a string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every message, keeping broken ones with the reason they are unusable.

    A message is usable when its value is valid UTF-8 JSON holding a string
    ``hash`` and a string ``event.original``. The parser ignores what follows a
    complete value, so the text is parsed as the first element of an array
    whose second is a known mark: anything after the object displaces it. The
    parsed value passes through ``inline``, below which Spark moves no filter,
    so every body is parsed once. Only where that parser gives up, as it does
    when an object repeats a key, a second one reads the needed fields; the
    last of equal keys counts. ``received_at`` is ``@timestamp`` as an instant,
    UTC if it names no zone; ``snapshot_date`` comes from the body's banner
    line, else from the UTC date of ``received_at``.
    """
    text = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))

    def marked(mark: str) -> F.Column:
        return F.concat(F.lit("["), text, F.lit(f", {mark}]"))

    whole = F.try_parse_json(marked(f'"{END_MARK}"'))
    once = messages.select("*", F.inline(F.array(F.struct(whole.alias("_whole")))))
    again = F.when(F.col("_whole").isNull(), F.from_json(marked(f'{{"hash": "{END_MARK}"}}'), ENVELOPE))
    once = once.select("*", F.inline(F.array(F.struct(again.alias("_again")))))
    first, end = F.get("_again", F.lit(0)), F.get("_again", F.lit(1))
    ends = F.coalesce(F.try_variant_get("_whole", "$[1]", "string") == END_MARK,
                      (F.size("_again") == 2) & (_text_of(end["hash"]) == END_MARK), F.lit(False))

    def field(path: str, other: F.Column) -> F.Column:
        return F.when(ends, F.coalesce(_text_of(F.variant_get("_whole", f"$[0]{path}", "variant")), _text_of(other)))

    fields = once.select(
        "partition", "offset", "timestamp", "value", ends.alias("_ends"), field(".hash", first["hash"]).alias("hash"),
        field("['@timestamp']", first["@timestamp"]).alias("sent"),
        field(".event.original", first["event"]["original"]).alias("body"))
    reason = (F.when(F.col("value").isNull(), F.lit(REASON_NULL_VALUE))
              .when(~F.col("_ends"), F.lit(REASON_BAD_JSON))
              .when(F.col("hash").isNull() | F.col("body").isNull(), F.lit(REASON_MISSING_FIELD)))
    decoded = fields.select("partition", "offset", "timestamp", reason.alias("reason"), "hash",
                            read_utc_time("sent").alias("received_at"), "body")
    return decoded.withColumn(
        "snapshot_date", F.coalesce(banner_date("body"), utc_date("received_at")))


def decode_envelope_stream(messages: DataFrame) -> DataFrame:
    """Usable messages with their envelope fields; broken ones give no row.

    Works on batch and streaming input; a broken message never stops a stream.
    """
    return (decode_messages(messages)
            .filter(F.col("reason").isNull())
            .select(*DECODED_COLUMNS))


def broken_envelopes(messages: DataFrame) -> DataFrame:
    """Messages that carry no usable snapshot, with the reason."""
    return (decode_messages(messages)
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "reason"))


ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """Keep the first message of every snapshot hash, by (timestamp, partition, offset).

    Batch form of the deduplication; repeats of one hash are few (the polls
    of one day plus replays), so the hash partitioning carries no hot key.
    """
    order = Window.partitionBy("hash").orderBy(*ARRIVAL_ORDER)
    return (decoded.withColumn("_rank", F.row_number().over(order))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))
