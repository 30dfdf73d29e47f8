"""An archive of every sale in the message stream, with unusable messages set aside.

The stream keeps no state: both tables are keyed by the message itself, so a message that is
sent again, however late, or a batch that is repeated after a restart, replaces equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.keyed_table import KeyedTable
from shoplens.streaming.sales import FIELDS, TRANSACTION_SCHEMA, parse_transactions

MESSAGE = ("key", "value")
COLUMNS = [*MESSAGE, "status", *FIELDS, "event_timestamp"]
SCHEMA = ", ".join(["key binary", "value binary", "status string",
                    *[f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA.fields],
                    "event_timestamp timestamp"])
#: Messages in one merged file, about. They are wide, and each file is written by one task.
ROWS_PER_FILE = 500_000
STORED, INCOMPLETE, UNREADABLE = "stored", "incomplete", "unreadable"


def with_status(messages: DataFrame) -> DataFrame:
    """Decoded messages with what became of them: ``stored``; ``incomplete`` if any of the nine
    fields is NULL; ``unreadable`` if the value is not one JSON object."""
    complete = F.lit(True)
    for name in FIELDS:
        complete = complete & F.col(name).isNotNull()
    status = F.when(~F.col("__readable"), UNREADABLE).when(complete, STORED).otherwise(INCOMPLETE)
    return parse_transactions(messages, MESSAGE, readable="__readable").withColumn("status", status).select(*COLUMNS)


class SalesArchive:
    """The typed table of usable sales and the quarantine table, in two folders below ``path``."""

    def __init__(self, path: str):
        self.sales, self.quarantine = (KeyedTable(f"{path}/{name}", MESSAGE, SCHEMA) for name in ("sales", "quarantine"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of messages with their status; a batch that is sent again adds nothing."""
        usable = F.col("status") == STORED
        batch = batch.persist()  # the status needs the whole message, so decode it once for both tables
        try:
            self.sales.write(batch.where(usable), batch_id)
            self.quarantine.write(batch.where(~usable), batch_id)
        finally:
            batch.unpersist()

    def merge(self, spark: SparkSession) -> None:
        """Drop the repeats from storage and bring the rows of many batches together."""
        self.sales.merge(spark, ROWS_PER_FILE)
        self.quarantine.merge(spark, ROWS_PER_FILE)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every different message once, from both tables."""
        return self.sales.read(spark).unionByName(self.quarantine.read(spark)).select(*COLUMNS)


def archive_sales(messages: DataFrame, archive: SalesArchive, checkpoint: str, trigger: dict | None = None,
                  query_name: str = "sales_message_archive") -> StreamingQuery:
    """Start the job that adds a stream of messages to the archive, whatever their age.

    ``trigger`` defaults to one batch a minute; ``{"availableNow": True}`` reads the stream to
    its end and stops. A restart from ``checkpoint`` goes on where the last one stopped.
    """
    return (with_status(messages).writeStream.queryName(query_name).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(archive.write).start())
