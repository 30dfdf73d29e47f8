"""Sales message stream: parsing, windows, lateness, replay-safe writes and merges."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from shoplens.sources.messages import MESSAGE_SCHEMA, read_message_stream
from shoplens.streaming.keyed_table import KeyedTable
from shoplens.streaming.sales import (
    encode_messages, metrics_table, parse_transactions, sales_stream_pipeline, sales_windows_batch,
    stream_accounting, upsert_accumulate,
)


def _msg(offset, payload):
    value = payload if isinstance(payload, str) else json.dumps(payload)
    return (b"k", value.encode(), "sales", 0, offset, None, 0)


def _messages(spark, payloads):
    return spark.createDataFrame([_msg(i, p) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def test_parse_keeps_good_fields_and_nulls_bad_ones(spark):
    # made-up messages: a quoted price, a cut-off object and plain text
    df = _messages(spark, [
        {"transaction_id": 1, "timestamp": 60, "category": "home", "price": "12.5", "quantity": 2},
        '{"transaction_id": 2, "price": 3',
        "not json",
    ])
    rows = parse_transactions(df).orderBy("offset").collect()
    assert rows[0].transaction_id == 1 and rows[0].price is None and rows[0].quantity == 2
    assert rows[0].event_timestamp is not None
    assert all(getattr(rows[1], f) is None for f in ("transaction_id", "price", "event_timestamp"))
    assert rows[2].transaction_id is None


def test_only_one_whole_object_is_a_message(spark):
    # made-up values: more than one object, other quotes, repeated fields and wrong types
    values = {'{"category": "home"}]': None, "{'category': 'home'}": None, '{"category": "a"},{"category": "b"}': None,
              '{"category": "a"} x': None, '{"category": "a", "price": NaN}': None, "null": None, "": None, "[1]": None,
              ' {"category": "a", "note": 1, "note": 2} ': "a", '{"category": 5}': None, '{"category": "\\u00e9]"}': "\u00e9]"}
    got = parse_transactions(_messages(spark, list(values))).orderBy("offset").collect()
    assert [r.category for r in got] == list(values.values())


def test_window_totals(spark):
    df = _messages(spark, [
        {"transaction_id": 1, "timestamp": 5, "category": "home", "price": 367.42, "quantity": 2},
        {"transaction_id": 2, "timestamp": 6, "category": "books", "price": 69.36, "quantity": 4},
        {"transaction_id": 3, "timestamp": 7, "category": "books", "price": None, "quantity": 1},
    ])
    got = {r.category: r for r in sales_windows_batch(df).collect()}
    assert round(got["home"].total_sales, 2) == 734.84
    assert round(got["books"].total_sales, 2) == 277.44
    assert got["books"].num_transactions == 2 and got["books"].avg_price == 69.36


def test_stream_drops_late_rows_and_emits_closed_windows(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    topic = os.path.join(base, "topic")
    os.makedirs(topic)
    batches = [[10, 70], [400], [410], [20, 420]]
    offset = 0
    for i, secs in enumerate(batches):
        rows = []
        for s in secs:
            rows.append(_msg(offset, {"transaction_id": offset, "timestamp": s, "category": "c",
                                      "price": 1.0, "quantity": 1}))
            offset += 1
        path = os.path.join(base, f"b{i}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
        for j, f in enumerate(sorted(x for x in os.listdir(path) if x.endswith(".parquet"))):
            target = os.path.join(topic, f"{i:03d}-{j}.parquet")
            os.rename(os.path.join(path, f), target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    table = metrics_table(os.path.join(base, "out"))
    stream = read_message_stream(spark, "files", path=topic)
    q = sales_stream_pipeline(stream, [table.write], os.path.join(base, "ckpt"), trigger={"availableNow": True})
    q.awaitTermination()
    epoch = dt.datetime(1970, 1, 1)
    rows = {(r.window_start - epoch).total_seconds(): r.num_transactions for r in table.read(spark).collect()}
    assert rows[0.0] == 1 and rows[60.0] == 1
    assert 360.0 not in rows and 420.0 not in rows


def test_keyed_table_replaces_a_replayed_batch(spark):
    base = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(base, keys=["k"])
    first = spark.createDataFrame([(1, 10.0), (2, 20.0)], "k int, v double")
    table.write(first, 0)
    table.write(first, 0)
    table.write(spark.createDataFrame([(2, 25.0)], "k int, v double"), 1)
    assert sorted(table.read(spark).collect()) == [(1, 10.0), (2, 25.0)]


def test_merged_table_survives_replays_and_half_a_merge(spark):
    table = KeyedTable(os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t"), ["k"], "k int, v double")
    assert table.read(spark).collect() == [] and table.merge(spark) is None
    batches = [spark.createDataFrame([(b, 1.0), (b + 1, float(b))], "k int, v double") for b in range(5)]
    expected = [(0, 1.0), (1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0), (5, 4.0)]
    for i, batch in enumerate(batches):
        table.write(batch, i)
    before, files = table.read(spark), table.files(spark)
    table.merge(spark)
    assert table.files(spark) == 1 < files
    assert sorted(before.collect()) == sorted(table.read(spark).collect()) == expected  # old readers finish too
    table.write(batches[0], 0)  # an old batch must not replace the newer row of key 1
    assert sorted(table.read(spark).collect()) == expected
    os.makedirs(f"{table.path}/generation=2")  # as left by a merge that stopped
    table.write(spark.createDataFrame([(9, 9.0)], "k int, v double"), 5)
    assert sorted(table.read(spark).collect()) == [*expected, (9, 9.0)]
    table.merge(spark)
    assert table.files(spark) == 1 and sorted(table.read(spark).collect()) == [*expected, (9, 9.0)]


def test_additive_merge_is_not_replay_safe(spark):
    schema = ("window_start timestamp, window_end timestamp, category string, total_sales double, "
              "avg_price double, total_quantity long, num_transactions long")
    key = (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 1), "home")
    target = spark.createDataFrame([(*key, 100.0, 50.0, 3, 2)], schema)
    delta = spark.createDataFrame([(*key, 100.0, 10.0, 9, 2)], schema)
    once = upsert_accumulate(target, delta)
    twice = upsert_accumulate(once, delta).first()
    assert (twice.total_sales, twice.avg_price, twice.num_transactions, twice.total_quantity) == (300.0, 50.0, 6, 3)
    new_key = spark.createDataFrame([(key[0], key[1], "books", 5.0, 5.0, 1, 1)], schema)
    merged = {r.category: r for r in upsert_accumulate(target, new_key).collect()}
    assert merged["books"].total_sales == 5.0 and merged["home"].total_sales == 100.0


def test_encode_then_parse_round_trips(spark):
    df = _messages(spark, [
        {"transaction_id": 7, "timestamp": 1730419231, "user_id": 3, "product_id": 9, "category": "home",
         "price": 363.39, "quantity": 4, "payment_method": "paypal", "location": "Brindle Bay"},
        {"transaction_id": 8, "timestamp": 1730419300, "category": "books", "price": None, "quantity": 1},
    ])
    parsed = parse_transactions(df)
    encoded = encode_messages(parsed)
    back = parse_transactions(encoded.withColumn("topic", F.lit("t")))
    fields = ["transaction_id", "timestamp", "user_id", "product_id", "category", "price", "quantity",
              "payment_method", "location"]
    assert sorted(back.select(*fields).collect()) == sorted(parsed.select(*fields).collect())
    assert {bytes(r.key) for r in encoded.collect()} == {b"7", b"8"}


def _write_topic_file(spark, base, topic, i, rows):
    path = os.path.join(base, f"stage{i}")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
    for j, f in enumerate(sorted(x for x in os.listdir(path) if x.endswith(".parquet"))):
        target = os.path.join(topic, f"{i:03d}-{j}.parquet")
        os.rename(os.path.join(path, f), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _run(spark, topic, out, ckpt):
    table = metrics_table(out)
    q = sales_stream_pipeline(read_message_stream(spark, "files", path=topic), [table.write], ckpt,
                              trigger={"availableNow": True})
    q.awaitTermination()
    return table


def test_restart_resumes_without_loss_or_duplicate_keys(spark):
    base = tempfile.mkdtemp(prefix="restart-")
    topic = os.path.join(base, "topic")
    os.makedirs(topic)
    files = []
    offset = 0
    for i, start in enumerate([0, 100, 200, 300, 400, 500]):
        rows = []
        for k in range(20):
            rows.append(_msg(offset, {"transaction_id": offset, "timestamp": start + 3 * k,
                                      "category": ["home", "books"][k % 2], "price": 2.0, "quantity": 1}))
            offset += 1
        files.append(rows)
    for i in range(3):
        _write_topic_file(spark, base, topic, i, files[i])
    first = _run(spark, topic, os.path.join(base, "out"), os.path.join(base, "ckpt"))
    for i in range(3, 6):
        _write_topic_file(spark, base, topic, i, files[i])
    resumed = _run(spark, topic, os.path.join(base, "out"), os.path.join(base, "ckpt")).read(spark)
    once = _run(spark, topic, os.path.join(base, "out2"), os.path.join(base, "ckpt2")).read(spark)
    keys = ["window_start", "window_end", "category"]
    assert resumed.count() == resumed.select(*keys).distinct().count()
    assert sorted(resumed.collect()) == sorted(once.collect())
    assert first.read(spark).count() > 0


def test_every_message_is_accounted_for_after_a_restart(spark):
    base = tempfile.mkdtemp(prefix="accounts-")
    topic, out, checkpoint = (os.path.join(base, name) for name in ("topic", "out", "ckpt"))
    os.makedirs(topic)

    def write(i, *seconds):
        rows = [(b"k", json.dumps({"timestamp": s, "category": "home"} if s else {"category": "home"}).encode(), "sales",
                 0, 10 * i + n, dt.datetime(2024, 1, 1, 0, i), 0) for n, s in enumerate(seconds)]
        _write_topic_file(spark, base, topic, i, rows)

    def accounts():
        windows = _run(spark, topic, out, checkpoint).read(spark)
        return tuple(stream_accounting(spark.read.parquet(topic), windows, checkpoint).first())

    write(0, 10, 20, None)
    write(1, 400)
    assert accounts() == (4, 1, 2, 0, 1)
    write(2, 15, 16, 17, None, 401)  # three messages of one closed window
    write(3, 700)
    assert accounts() == (10, 2, 4, 3, 1) == accounts()
    with pytest.raises(RuntimeError, match="neither stored nor pending"):
        stream_accounting(spark.read.parquet(topic), metrics_table(f"{base}/none").read(spark), checkpoint)


def test_late_messages_match_running_maximum(spark, sf001):
    import pandas as pd

    from shoplens.sources.tables import read_table
    from shoplens.streaming.sales import late_messages
    messages = read_table(spark, sf001, "txn_messages")
    got = {(r.partition, r.offset) for r in late_messages(messages, rows_per_bucket=500).collect()}
    parsed = parse_transactions(messages.withColumnRenamed("timestamp", "broker"),
                                keep=("partition", "offset", "broker")).toPandas()
    parsed = parsed.sort_values("broker").reset_index(drop=True)
    ev = parsed["event_timestamp"]
    # highest event time among messages with a strictly earlier broker time
    per_time = parsed.groupby("broker")["event_timestamp"].max().cummax().ffill().shift(1)
    prior = parsed["broker"].map(per_time)
    window_end = ev.dt.floor("min") + pd.Timedelta(minutes=1)
    late = ev.notna() & prior.notna() & parsed["category"].notna() & (window_end <= prior - pd.Timedelta(seconds=60))
    expected = set(zip(parsed.loc[late, "partition"], parsed.loc[late, "offset"]))
    assert got == expected and len(got) > 0



@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_message_reports_match_their_sql(spark, sf):
    from shoplens.streaming import sales
    from tests.conftest import data_dir
    from tests.oracle import assert_same
    root = data_dir(sf)
    for run, sql in ((sales.run_transaction_message_parse, sales.TRANSACTION_MESSAGE_PARSE_SQL),
                     (sales.run_sales_windows_batch, sales.SALES_WINDOWS_BATCH_SQL),
                     (sales.run_sales_window_upsert, sales.SALES_WINDOW_UPSERT_SQL)):
        assert_same(run(spark, root), root, sql)
