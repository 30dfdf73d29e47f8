"""The archive of sales messages: statuses, replays, batches in any order and restarts."""

from __future__ import annotations

import json
import tempfile

from shoplens.sources.messages import MESSAGE_SCHEMA, publish_messages, read_message_stream
from shoplens.streaming.archive import COLUMNS, SalesArchive, archive_sales, with_status

# A made-up sale.
SALE = {"transaction_id": 1, "timestamp": 60, "user_id": 2, "product_id": 3, "category": "home", "price": 9.5,
        "quantity": 1, "payment_method": "card", "location": "Oslo"}


def sent(spark, *messages):
    """Messages with their key; the partition and offset differ each time."""
    return spark.createDataFrame([(k, v if isinstance(v, bytes) else json.dumps(v).encode(), "sales", i % 3, i, None, 0)
                                  for i, (k, v) in enumerate(messages)], MESSAGE_SCHEMA)


def test_each_message_is_kept_once(spark):
    base = tempfile.mkdtemp(prefix="archive-")
    partial = {**SALE, "price": "9.5"}
    topic = [[(b"1", SALE), (b"1", SALE), (b"2", SALE), (b"1", partial)],
             [(b"1", {**SALE, "quantity": 2}), (b"1", b"{}"), (b"1", b'{"price": 1')], [(b"1", SALE), (b"1", b"{}"), (b"3", b"")]]
    archive = SalesArchive(f"{base}/archive")
    assert archive.read(spark).columns == COLUMNS and archive.read(spark).count() == 0
    for batch in topic:  # the job stops and starts again after each
        publish_messages(sent(spark, *batch), "files", path=f"{base}/topic")
        stream = read_message_stream(spark, "files", path=f"{base}/topic")
        archive_sales(stream, archive, f"{base}/checkpoint", {"availableNow": True}).awaitTermination()

    def kept():
        return sorted(((bytes(r.key), r.status, r.quantity, r.price) for r in archive.read(spark).collect()), key=str)

    expected = [(b"1", "incomplete", 1, None), (b"1", "incomplete", None, None), (b"1", "stored", 1, 9.5),
                (b"1", "stored", 2, 9.5), (b"1", "unreadable", None, None), (b"2", "stored", 1, 9.5),
                (b"3", "unreadable", None, None)]
    assert kept() == expected and archive.sales.read(spark).count() == 3
    archive.merge(spark)
    assert kept() == expected


def test_each_message_is_decoded_once(spark):
    archive, decoded = SalesArchive(tempfile.mkdtemp(prefix="archive-")), spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            decoded.add(len(rows))
            yield rows

    messages = with_status(sent(spark, (b"1", SALE), (b"2", SALE), (b"3", b"{}")))
    archive.write(messages.mapInPandas(counted, messages.schema), 0)
    assert decoded.value == 3
    assert archive.sales.read(spark).count() == 2 and archive.quarantine.read(spark).count() == 1


def test_messages_sent_again_after_a_merge_are_kept_once(spark):
    archive = SalesArchive(tempfile.mkdtemp(prefix="archive-"))
    first, second = (with_status(sent(spark, *m)) for m in ([(b"1", SALE), (b"1", SALE)], [(b"1", SALE), (b"2", SALE)]))
    archive.write(first, 0)
    archive.merge(spark)
    assert archive.read(spark).count() == 1
    archive.write(second, 1)
    assert archive.read(spark).count() == 2
