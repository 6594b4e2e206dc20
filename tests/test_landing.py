"""Landed snapshot files and published envelopes round-trip through the readers.

The snapshot texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from fuelcast.session import run_folder
from fuelcast.sinks.feed import envelope_records, publish_envelopes
from fuelcast.sources.archive import read_price_archive, read_snapshot_files, snapshot_file_lines
from fuelcast.sources.envelopes import decode_envelope_stream, read_messages

SNAPSHOTS = {
    "prezzi_2024-01-01_shard000.csv":
        "Estrazione del 2024-01-01\nidImpianto;descCarburante;prezzo;isSelf;dtComu\n"
        "1;Benzina;1.800;1;31/12/2023 07:05:09\n1;Benzina;n.d.;1;31/12/2023 07:05:09\n"
        "2;Gasolio;1.700;1;31/12/2023 07:05:09;SELF\n\n",
    "prezzi_2024-01-02_shard000.csv":
        "idImpianto;descCarburante;prezzo;isSelf;dtComu\r\n1;Benzina;1.820;1;01/01/2024 07:05:09\r\n",
}


def _land(spark) -> str:
    folder = run_folder(spark, "landing")
    rows = [(name, body) for name, body in SNAPSHOTS.items()]
    (spark.createDataFrame(rows, "file_name string, value string").repartition(1, "file_name")
     .select("value", "file_name").write.partitionBy("file_name").text(folder))
    return folder


def test_files_parse_into_archive_lines(spark):
    folder = _land(spark)
    files = read_snapshot_files(spark, f"{folder}/*/*.txt")
    assert files.count() == 2
    named = files.selectExpr("regexp_extract(file_path, 'file_name=([^/]+)/', 1) AS file_name", "body")
    rows = sorted((r.file_name, r.line_no, r.station_id, r.price)
                  for r in read_price_archive(snapshot_file_lines(named)).collect())
    assert rows == [
        ("prezzi_2024-01-01_shard000.csv", 2, 1, 1.8),
        ("prezzi_2024-01-01_shard000.csv", 3, 1, None),
        ("prezzi_2024-01-02_shard000.csv", 1, 1, 1.82),
    ]


def test_files_stream_equals_batch(spark):
    folder = _land(spark)
    batch = read_snapshot_files(spark, f"{folder}/*/*.txt").select("body")
    stream = read_snapshot_files(spark, f"{folder}/*/*.txt", streaming=True).select("body")
    out = run_folder(spark, "landing-stream")
    q = (stream.writeStream.format("parquet").option("path", f"{out}/table")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{out}/table")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_envelopes_round_trip(spark):
    key = "price-feed-key"
    snaps = spark.createDataFrame([(b, dt.datetime(2024, 4, 1, 11, 0, 7)) for b in SNAPSHOTS.values()],
                                  "body string, received_at timestamp")
    sink = run_folder(spark, "published")
    publish_envelopes(snaps, sink=sink, fmt="parquet", key=key, received_at="received_at")
    decoded = decode_envelope_stream(read_messages(spark, sink)).collect()
    assert sorted(r.body for r in decoded) == sorted(SNAPSHOTS.values())
    for r in decoded:
        assert r.hash == hmac.new(key.encode(), r.body.encode(), hashlib.sha256).hexdigest()
        assert r.received_at == dt.datetime(2024, 4, 1, 11, 0, 7)
    assert {r.snapshot_date for r in decoded} == {dt.date(2024, 1, 1), dt.date(2024, 4, 1)}
    keys = envelope_records(snaps, key).select("key", "topic").collect()
    assert all(k.topic == "prices" and len(k.key) == 64 for k in keys)


def test_line_reader_numbers_lines_across_blocks(spark):
    """Files split into many small blocks still number their lines from 0 in order."""
    from fuelcast.sources.archive import read_snapshot_lines

    # made-up snapshot bodies, long enough to span many 256-byte blocks
    bodies = {
        f"prezzi_2024-02-0{i}_shard000.csv":
            f"Estrazione del 2024-02-0{i}\nidImpianto;descCarburante;prezzo;isSelf;dtComu\n"
            + "".join(f"{1000 + n};Benzina;1.{n % 1000:03d};1;0{i}/02/2024 07:05:09\r\n" for n in range(300))
        for i in (1, 2)
    }
    folder = run_folder(spark, "blocks")
    (spark.createDataFrame(list(bodies.items()), "file_name string, value string").repartition(1, "file_name")
     .select("value", "file_name").write.partitionBy("file_name").text(folder))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_snapshot_lines(spark, f"{folder}/*/*.txt")
        assert got.select("file_path").distinct().count() == 2
        assert spark.read.text(f"{folder}/*/*.txt").rdd.getNumPartitions() > 10
        rows = sorted((r.file_path.split("file_name=")[1].split("/")[0], r.line_no, r.line)
                      for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # the text writer ends each file with one more line break after the body
    want = sorted((name, n, text[:-1] if text.endswith("\r") else text)
                  for name, body in bodies.items()
                  for n, text in enumerate(body.split("\n")))
    assert rows == want
