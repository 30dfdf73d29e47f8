"""Relational database tables: parallel extraction by id range, appends, keyed upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, id_column: str | None = None,
              lower: int | None = None, upper: int | None = None, slices: int = 8,
              time_column: str | None = None, start: str | None = None, end: str | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table in parallel slices of its id range.

    ``lower``/``upper`` are the id bounds used to cut the slices; when omitted they are
    asked from the database first. Rows outside the bounds still land in the first or
    last slice, so every row is read exactly once whatever the number of slices. Optional
    ``start``/``end`` keep rows with ``start <= time_column < end`` and are sent to the
    database as a filter.
    """
    props = dict(properties or {})
    source = table
    if time_column and (start or end):
        conds = []
        if start:
            conds.append(f"{time_column} >= '{start}'")
        if end:
            conds.append(f"{time_column} < '{end}'")
        source = f"(SELECT * FROM {table} WHERE {' AND '.join(conds)}) AS sliced"
    if id_column is None:
        return spark.read.jdbc(url, source, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) AS b",
            properties=props).first()
        lower, upper = bounds["lo"], bounds["hi"]
    if lower is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=id_column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=slices, properties=props)


def extract_table(spark: SparkSession, url: str, table: str, id_column: str, target: str,
                  slices: int = 8, properties: Mapping[str, str] | None = None, **bounds) -> DataFrame:
    """Copy a database table into a cluster table (``target``), reading it in parallel
    id-range slices; returns the stored copy."""
    read_jdbc(spark, url, table, id_column, slices=slices, properties=properties, **bounds) \
        .write.mode("overwrite").saveAsTable(target)
    return spark.table(target)


def write_jdbc(df: DataFrame, url: str, table: str, batchsize: int = 1000,
               properties: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Append rows to a database table in batches of ``batchsize``."""
    (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
     .option("batchsize", batchsize).options(**dict(properties or {})).save())


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: Mapping[str, str] | None = None, batchsize: int = 1000) -> None:
    """Replace rows of ``table`` that share ``keys`` with ``df``'s rows and insert the rest:
    the rows go to a staging table in parallel, then one ``MERGE`` applies them, so a
    replayed batch leaves the table unchanged."""
    staging = f"{table}_staging"
    write_jdbc(df, url, staging, batchsize, properties, mode="overwrite")
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    merge = (f"MERGE INTO {table} t USING {staging} s ON ({on}) "
             f"WHEN MATCHED THEN UPDATE SET {updates} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.createStatement().execute(merge)
    finally:
        conn.close()
