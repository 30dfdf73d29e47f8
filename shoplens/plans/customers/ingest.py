"""Raw customer CSV exports loaded as typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.missing import MISSING_TOKENS
from shoplens.sources.files import read_csv


def ingest_exports(spark: SparkSession, exports: Mapping[str, str], root: str,
                   na_values: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Load CSV exports, given by table name, as Parquet tables ``root/NAME.parquet``.

    Types are found from the values. Returns a row per column: ``table_name``,
    ``column_name``, ``data_type``, ``rows`` and how many of them are ``missing``.
    """
    report = []
    for table, path in exports.items():
        stored = f"{root}/{table}.parquet"
        read_csv(spark, path, na_values=na_values).write.mode("overwrite").parquet(stored)
        df = spark.read.parquet(stored)
        rows, *present = df.agg(F.count("*"), *[F.count(F.col(f"`{c}`")) for c in df.columns]).first()
        report += [(table, name, kind, rows, rows - n) for (name, kind), n in zip(df.dtypes, present)]
    return spark.createDataFrame(report, "table_name string, column_name string, data_type string, rows long, missing long")
