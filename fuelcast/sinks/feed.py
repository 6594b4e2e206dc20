"""Publishing landed snapshots to the price topic as JSON envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.columns import first_line, hmac_sha256_hex
from fuelcast.schemas import DEFAULT_FEED_KEY

PRICE_TOPIC = "prices"


def envelope_records(snapshots: DataFrame, key: str = DEFAULT_FEED_KEY,
                     topic: str = PRICE_TOPIC, received_at: str | None = None) -> DataFrame:
    """Wrap each snapshot ``body`` in an envelope keyed by its keyed SHA-256.

    The value is ``{"@timestamp", "@version", "hash", "column1", "event":
    {"original"}}`` as JSON; ``@timestamp`` is the ``received_at`` column when
    given, else the current time, written in UTC with milliseconds.
    """
    ts = F.current_timestamp() if received_at is None else F.col(received_at)
    digest = hmac_sha256_hex("body", key)
    envelope = F.struct(
        F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("@timestamp"),
        F.lit("1").alias("@version"),
        digest.alias("hash"),
        first_line("body").alias("column1"),
        F.struct(F.col("body").alias("original")).alias("event"),
    )
    return snapshots.select(digest.cast("binary").alias("key"),
                            F.to_json(envelope).cast("binary").alias("value"),
                            F.lit(topic).alias("topic"))


def publish_envelopes(snapshots: DataFrame, sink: str | None = None, fmt: str = "kafka",
                      options: dict[str, str] | None = None, key: str = DEFAULT_FEED_KEY,
                      topic: str = PRICE_TOPIC, received_at: str | None = None) -> None:
    """Send the envelopes to the topic (``fmt="kafka"``) or to files of message records."""
    records = envelope_records(snapshots, key, topic, received_at)
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("topic", topic).save()
    else:
        writer.mode("append").save(sink)
