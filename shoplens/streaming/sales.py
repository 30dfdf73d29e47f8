"""One-minute sales metrics per product category from a stream of transaction messages.

The same parse and window functions serve the streaming job and its batch counterpart.
The streaming job bounds its state with a one-minute watermark, emits only finalised
windows (append mode) and writes every micro-batch to a table keyed by (window start,
window end, category), replacing rows with the same key, so a replayed batch after a
restart neither fails nor duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.ranges import with_even_ranges
from shoplens.operators.skew import salted_join
from shoplens.session import work_dir
from shoplens.sources.messages import as_binary, publish_messages
from shoplens.sources.tables import read_table
from shoplens.streaming.keyed_table import KeyedTable

# The nine fields of a transaction message.
TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("location", T.StringType()),
])
FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]
# How a message is read: text fields keep their JSON type until it is checked.
MESSAGE_ITEM = T.StructType([
    *[T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
      for f in TRANSACTION_SCHEMA.fields],
    T.StructField("checksum", T.LongType())])
KEY = ("window_start", "window_end", "category")
METRICS_SCHEMA = ("window_start timestamp, window_end timestamp, category string, total_sales double, "
                  "avg_price double, total_quantity long, num_transactions long")


def parse_transactions(raw: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                       readable: str | None = None) -> DataFrame:
    """Decode the UTF-8 JSON value into the nine typed fields plus ``event_timestamp``.

    A value that is not one JSON object gives NULL in every field; a field that is
    missing, null or of the wrong JSON type is NULL on its own. Other fields are ignored.
    ``readable`` names an optional last column that tells whether the value was an object.
    """
    text, checksum = F.col("value").cast("string"), F.crc32("value")
    # The value is read as the first item of an array whose second one is its checksum, so
    # that more than one object, or anything after it, does not pass for a single object.
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"checksum":'), checksum.cast("string"), F.lit("}]")),
                        T.ArrayType(MESSAGE_ITEM), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(items) == 2) & (items[1]["checksum"] == checksum)
    rows = raw.select(*keep, F.when(whole, items[0]).alias("__t"))

    def field(f: T.StructField) -> Column:
        value = F.col(f"__t.{f.name}")
        if isinstance(f.dataType, T.StringType):  # other JSON types must not turn into text
            value = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        return value.alias(f.name)

    return rows.select(*keep, *[field(f) for f in TRANSACTION_SCHEMA.fields],
                       F.timestamp_seconds("__t.timestamp").alias("event_timestamp"),
                       *([F.col("__t").isNotNull().alias(readable)] if readable else []))


def with_lateness(parsed: DataFrame, delay: str = "1 minute") -> DataFrame:
    return parsed.withWatermark("event_timestamp", delay)


def windowed_sales(parsed: DataFrame, size: str = "1 minute", by: str = "category") -> DataFrame:
    """Tumbling-window metrics per category: total sales (price x quantity), unweighted
    average price, total quantity and the number of messages (NULL prices included).
    Messages without an event time or a category are left out."""
    rows = parsed.filter(F.col("event_timestamp").isNotNull() & F.col(by).isNotNull())
    return (rows.groupBy(F.window("event_timestamp", size).alias("w"), F.col(by))
            .agg(F.sum(F.col("price") * F.col("quantity")).alias("total_sales"),
                 F.avg("price").alias("avg_price"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.count(F.lit(1)).alias("num_transactions"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.col(by).alias("category"), "total_sales", "avg_price", "total_quantity",
                    "num_transactions"))


def sales_windows_batch(messages: DataFrame, size: str = "1 minute") -> DataFrame:
    """The window metrics over a whole message table, with no lateness limit."""
    return windowed_sales(parse_transactions(messages), size)


def metrics_table(path: str) -> KeyedTable:
    """The stored window metrics, one row per window and category."""
    return KeyedTable(path, KEY, METRICS_SCHEMA)


def console_writer(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch, fetching one partition at a time."""
    print(f"-- sales windows, batch {batch_id}")
    print(*batch.columns, sep="\t")
    for row in batch.orderBy(*KEY).toLocalIterator():
        print(*row, sep="\t")


def batch_sink(writers: Sequence[Callable[[DataFrame, int], None]]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function calling every writer on the same cached batch; empty
    batches are skipped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                for w in writers:
                    w(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def sales_stream_pipeline(messages: DataFrame, writers: Sequence[Callable[[DataFrame, int], None]],
                          checkpoint: str, query_name: str = "sales_window_metrics",
                          trigger: dict | None = None, size: str = "1 minute",
                          delay: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Start the streaming job: parse, watermark, aggregate per window and category, and
    append finalised windows to every writer. ``trigger`` defaults to a 10 second
    processing-time trigger; ``{"availableNow": True}`` drains the source and stops.

    The number of state partitions is fixed by the first run of a checkpoint; pass
    ``state_partitions`` on that first run to size it for the expected key volume. Large
    state is best kept in the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``), set on the session.
    """
    spark = messages.sparkSession
    metrics = windowed_sales(with_lateness(parse_transactions(messages, keep=()), delay), size)
    writer = (metrics.writeStream.outputMode("append").queryName(query_name)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "10 seconds"}))
              .foreachBatch(batch_sink(writers)))
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def with_highest_event(messages: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Decoded messages with the highest event time, in microseconds, of any message with an
    earlier broker timestamp (``__prior``) and with the same one (``__same``); ``__e`` is
    their own.

    Messages are first reduced to one row per broker timestamp (partial aggregation
    absorbs bursts). The running maximum over those unique timestamps is computed per
    time bucket and carried across buckets through the small per-bucket table, so no
    task sees the whole stream, and it is joined back to the messages with hot
    timestamps salted.
    """
    parsed = parse_transactions(messages.withColumnRenamed("timestamp", "broker_timestamp"),
                                keep=("partition", "offset", "broker_timestamp"))
    base = (parsed.withColumn("__t", F.unix_micros(F.col("broker_timestamp")))
            .withColumn("__e", F.unix_micros(F.col("event_timestamp"))))
    per_time = base.groupBy("__t").agg(F.max("__e").alias("__same"))
    keyed = with_even_ranges(per_time, "__t", "__b", rows_per_bucket)
    inside = Window.partitionBy("__b").orderBy("__t").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = keyed.groupBy("__b").agg(F.max("__same").alias("__bmax"))
    # One row per bucket: the prefix maximum over earlier buckets runs on a small table.
    carried = per_bucket.select(
        "__b", F.max("__bmax").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"))
    prior = (keyed.join(F.broadcast(carried), "__b", "left")
             .select("__t", "__same", F.greatest(F.max("__same").over(inside), F.col("__carry")).alias("__prior")))
    return salted_join(base, prior, ["__t"], salt_by=["partition", "offset"], how="left")


def late_messages(messages: DataFrame, delay_seconds: int = 60, window_seconds: int = 60,
                  rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Messages the streaming job drops as late: those whose window had closed, because it
    ended at least ``delay_seconds`` before the highest event time of any message with an
    earlier broker timestamp. Messages without a category belong to no window."""
    size = window_seconds * 1_000_000
    window_end = (F.floor(F.col("__e") / size) + 1) * size
    out = with_highest_event(messages, rows_per_bucket).filter(
        F.col("category").isNotNull() & (window_end <= F.col("__prior") - F.lit(delay_seconds * 1_000_000)))
    return out.select(
        "partition", "offset", "broker_timestamp", "event_timestamp",
        "category", F.timestamp_micros("__prior").alias("max_prior_event_timestamp"),
        ((F.col("__prior") - F.col("__e")) / F.lit(1_000_000.0)).alias("seconds_behind"))


def pending_messages(spark: SparkSession, checkpoint: str) -> int:
    """Messages in windows that the streaming job still keeps open, from its stored state."""
    state = spark.read.format("statestore").load(checkpoint).select("value.*")
    counts = state.toDF(*map(str, range(len(state.columns))))  # the number of messages comes last
    return counts.agg(F.sum(counts.columns[-1])).first()[0] or 0


def stream_accounting(messages: DataFrame, windows: DataFrame, checkpoint: str,
                      delay_seconds: int = 60) -> DataFrame:
    """What became of every message that the streaming job has read to its end.

    ``messages`` is what it read, in any order, ``windows`` its stored result and
    ``checkpoint`` its own. One row: ``messages_read``, ``unusable`` (no event time or no
    category), ``counted`` in stored windows, ``dropped_late`` because their window was final,
    and ``pending`` in windows still open.

    The stream reports late groups, not messages, and forgets them when it restarts. Late
    messages are therefore those usable ones that are neither stored nor pending. That number
    must fit the messages: the job fails if more are missing than were ever ``delay_seconds``
    behind the highest event time, or if some were counted twice.
    """
    spark = messages.sparkSession
    usable = F.col("event_timestamp").isNotNull() & F.col("category").isNotNull()
    behind = F.col("__e") < F.greatest("__prior", "__same") - delay_seconds * 1_000_000
    read, good, late = with_highest_event(messages).agg(
        F.count("*"), F.count_if(usable), F.count_if(usable & behind)).first()
    counted = windows.agg(F.sum("num_transactions")).first()[0] or 0
    pending = pending_messages(spark, checkpoint) if read else 0
    dropped = good - counted - pending
    if not 0 <= dropped <= late:
        raise RuntimeError(f"{dropped} messages are neither stored nor pending, but 0 to {late} can have been late")
    return spark.createDataFrame([(read, read - good, counted, dropped, pending)],
                                 "messages_read long, unusable long, counted long, dropped_late long, pending long")


def encode_messages(records: DataFrame, key: str = "transaction_id",
                    keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Transaction records as keyed messages: the key is the transaction id as text and
    the value the nine fields as a JSON object, both UTF-8 bytes."""
    return records.select(
        *keep, as_binary(F.col(key).cast("string")).alias("key"),
        as_binary(F.to_json(F.struct(*[F.col(f) for f in FIELDS]))).alias("value"))


def upsert_accumulate(target: DataFrame, delta: DataFrame, keys: Sequence[str] = KEY,
                      additive: Sequence[str] = ("total_sales", "num_transactions"),
                      kept: Sequence[str] = ("avg_price", "total_quantity")) -> DataFrame:
    """Merge ``delta`` into ``target`` by ``keys``: new keys are inserted, existing keys
    get the ``additive`` columns summed while ``kept`` columns keep the target's values.
    Duplicate keys in ``delta`` are combined the same way first. Not replay-safe: merging
    the same delta twice adds it twice."""
    keys = list(keys)
    d = delta.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in additive],
        F.min(F.struct(*[F.col(c) for c in kept])).alias("__kept"))
    d = d.select(*keys, *additive, *[F.col(f"__kept.{c}").alias(c) for c in kept])
    dd = d.alias("d")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in additive:
            cols.append(F.when(F.col(f"t.{c}").isNull() & F.col(f"d.{c}").isNull(), F.lit(None))
                        .otherwise(F.coalesce(F.col(f"t.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0)))
                        .cast(target.schema[c].dataType).alias(c))
        else:
            in_target = F.col("t.__present").isNotNull()
            cols.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"d.{c}")).alias(c))
    return target.withColumn("__present", F.lit(True)).alias("t").join(dd, keys, "full").select(*cols)


MESSAGES = "txn_messages"


def run_transaction_message_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_transactions(read_table(spark, root, MESSAGES))


def run_sales_windows_batch(spark: SparkSession, root: str) -> DataFrame:
    return sales_windows_batch(read_table(spark, root, MESSAGES))


def run_watermark_late_rows(spark: SparkSession, root: str) -> DataFrame:
    return late_messages(read_table(spark, root, MESSAGES))


def run_transaction_message_encode(spark: SparkSession, root: str) -> DataFrame:
    """Encode every decodable record and publish the messages to an offline topic folder,
    returning what was published."""
    records = parse_transactions(read_table(spark, root, MESSAGES)).filter(
        F.col("transaction_id").isNotNull())
    path = f"{work_dir(spark, 'published_messages')}/topic"
    publish_messages(encode_messages(records), sink="files", path=path)
    return spark.read.parquet(path)


def run_sales_window_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the window metrics of even offsets as the target table, then merge the
    metrics of odd offsets into it in one pass and store the merged table."""
    messages = read_table(spark, root, MESSAGES)
    base = work_dir(spark, "sales_window_upsert")
    sales_windows_batch(messages.filter(F.col("offset") % 2 == 0)).write.parquet(f"{base}/target")
    delta = sales_windows_batch(messages.filter(F.col("offset") % 2 == 1))
    merged = upsert_accumulate(spark.read.parquet(f"{base}/target"), delta)
    merged.write.parquet(f"{base}/merged")
    return spark.read.parquet(f"{base}/merged")


def _json_field_sql(name: str, kind: str) -> str:
    """SQL text for one message field: NULL unless the JSON value has the expected type."""
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) END"
    if kind == "double":
        return (f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string(j, {path}) AS DOUBLE) END")
    return (f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, {path}) AS {kind}) END")


_MESSAGE_FIELDS_SQL = ",\n       ".join(
    f"{_json_field_sql(n, k)} AS {n}" for n, k in (
        ("transaction_id", "INTEGER"), ("timestamp", "BIGINT"), ("user_id", "INTEGER"),
        ("product_id", "INTEGER"), ("category", "string"), ("price", "double"),
        ("quantity", "INTEGER"), ("payment_method", "string"), ("location", "string")))

TRANSACTION_MESSAGE_PARSE_SQL = f"""
WITH m AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(trim(decode(value))) AND starts_with(trim(decode(value)), '{{')
              THEN trim(decode(value)) END AS j
  FROM txn_messages
), p AS (
  SELECT "partition", "offset",
       {_MESSAGE_FIELDS_SQL}
  FROM m
)
SELECT *, to_timestamp("timestamp") AS event_timestamp FROM p
"""

def _windows_sql(where: str = "TRUE") -> str:
    return f"""
WITH p AS ({TRANSACTION_MESSAGE_PARSE_SQL})
SELECT to_timestamp(("timestamp" // 60) * 60) AS window_start,
       to_timestamp(("timestamp" // 60) * 60 + 60) AS window_end,
       category, SUM(price * quantity) AS total_sales, AVG(price) AS avg_price,
       SUM(quantity)::BIGINT AS total_quantity, COUNT(*) AS num_transactions
FROM p WHERE "timestamp" IS NOT NULL AND category IS NOT NULL AND {where}
GROUP BY 1, 2, 3
"""


SALES_WINDOWS_BATCH_SQL = _windows_sql()

SALES_WINDOW_UPSERT_SQL = f"""
WITH t AS ({_windows_sql('"offset" % 2 = 0')}), d AS ({_windows_sql('"offset" % 2 = 1')})
SELECT COALESCE(t.window_start, d.window_start) AS window_start,
       COALESCE(t.window_end, d.window_end) AS window_end,
       COALESCE(t.category, d.category) AS category,
       CASE WHEN t.total_sales IS NULL AND d.total_sales IS NULL THEN NULL
            ELSE COALESCE(t.total_sales, 0) + COALESCE(d.total_sales, 0) END AS total_sales,
       CASE WHEN t.category IS NOT NULL THEN t.avg_price ELSE d.avg_price END AS avg_price,
       CASE WHEN t.category IS NOT NULL THEN t.total_quantity ELSE d.total_quantity END AS total_quantity,
       COALESCE(t.num_transactions, 0) + COALESCE(d.num_transactions, 0) AS num_transactions
FROM t FULL JOIN d
  ON t.window_start = d.window_start AND t.window_end = d.window_end AND t.category = d.category
"""
