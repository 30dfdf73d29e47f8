"""File sources and sinks: CSV (with or without a header), JSON records, Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.missing import READ_MISSING_TOKENS, normalize_missing


# Whole and decimal numbers as text, without white space around them.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             na_values: Sequence[str] = READ_MISSING_TOKENS) -> DataFrame:
    """Read CSV files with a header; the usual missing-value tokens become NULL.

    Quoted text may hold commas, line breaks and quotes, which are doubled. A file is
    therefore read by one task, so large exports should come in many files. With a
    ``schema`` the types are declared. Without one, a second pass finds the columns whose
    values, missing ones aside, are all whole numbers or all numbers.
    """
    reader = spark.read.options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE")
    if schema is not None:
        return normalize_missing(reader.schema(schema).csv(path), na_values)
    return with_number_types(normalize_missing(reader.csv(path), na_values))


def with_number_types(df: DataFrame) -> DataFrame:
    """Text columns that hold only whole numbers as longs, and only numbers as doubles.

    Whole numbers beyond 64 bits count as decimal ones. Numbers with white space around them
    are text, and so are columns without any value.
    """
    names = df.columns
    quoted = [F.col(f"`{c}`") for c in names]
    whole = [c.rlike(WHOLE_NUMBER) & c.try_cast("long").isNotNull() for c in quoted]
    counts = [F.struct(F.count(c), F.count_if(c.isNotNull() & ~w), F.count_if(~c.rlike(DECIMAL_NUMBER))) for c, w in zip(quoted, whole)]
    found = df.agg(*[c.alias(str(i)) for i, c in enumerate(counts)]).first() if names else []
    return df.select(*[(c.cast("long") if n and not not_whole else c.cast("double") if n and not not_number
                        else c).alias(name) for c, name, (n, not_whole, not_number) in zip(quoted, names, found)])


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str],
                        escape: str = '"') -> DataFrame:
    """Read a CSV without a header by position: every column as text, then named. Quotes
    inside a quoted field are doubled unless ``escape`` names another character."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    return spark.read.schema(schema).option("escape", escape).csv(path).toDF(*names)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON records (JSON Lines, or files holding one array of objects) with a
    declared schema; an empty array then still has its columns."""
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header, keeping leading and trailing spaces of text values
    (Spark trims them by default). Quotes inside quoted text are doubled."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines output, which splits across readers (unlike one large array)."""
    df.write.mode(mode).json(path)


def write_parquet(outputs: Mapping[str, DataFrame], root: str,
                  partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Overwrite one Parquet dataset per named result below ``root``; returns the paths."""
    paths = {}
    for name, df in outputs.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        paths[name] = path
    return paths


def _folder(spark: SparkSession, path: str):
    """A folder of any file system that Spark reads, as Hadoop's file system and path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    system, folder = _folder(spark, path)
    return [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []


def make_folder(spark: SparkSession, path: str) -> None:
    system, folder = _folder(spark, path)
    system.mkdirs(folder)


def extract_files(spark: SparkSession, path: str, id_column: str, target: str, location: str,
                  slices: int | None = None, time_column: str | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Copy a table of Parquet files into the table ``target``, cut into slices of its id range.

    Each task stores one slice, so that later reads of few ids open few files. The cuts follow
    the ids that exist, found on a sample, so sparse, negative or distant ids do not leave a
    slice with most rows. ``slices`` is Spark's number of shuffle partitions if not given.
    Only rows with ``start <= time_column < end`` are copied, where bounds are given.
    """
    rows = spark.read.parquet(path)
    for bound, keep in ((start, F.Column.__ge__), (end, F.Column.__lt__)):
        if bound is not None:
            rows = rows.filter(keep(F.col(time_column), F.lit(bound).cast("timestamp")))
    sliced = rows.repartitionByRange(slices, id_column) if slices else rows.repartitionByRange(id_column)
    sliced.sortWithinPartitions(id_column).write.mode("overwrite").option("path", location).saveAsTable(target)
    return spark.table(target)
