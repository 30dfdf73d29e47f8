"""File sources and sinks: exact round trips of small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans.customers.ingest import ingest_exports
from shoplens.sources.files import (
    extract_files, read_csv, read_headerless_csv, read_json_records, write_csv, write_parquet,
)


def test_csv_round_trip_keeps_spaces_nulls_and_types(spark):
    rows = [(1, " padded ", None, 2.5, dt.date(2023, 1, 2)), (2, "a,b \"q\"", "x", None, None),
            (3, "n/a", "NULL", -0.5, None)]
    df = spark.createDataFrame(rows, "id long, s string, t string, d double, day date")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, na_values=())
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_reader_treats_placeholders_as_missing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "raw.csv")
    with open(path, "w") as f:
        f.write("name,industry\nann,n/a\nbob,Health\ncy,NULL\n")
    got = {r.name: r.industry for r in read_csv(spark, path, schema="name string, industry string").collect()}
    assert got == {"ann": None, "bob": "Health", "cy": None}


def test_headerless_csv_by_position(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "a.csv")
    with open(path, "w") as f:
        f.write('1,"Name, with comma",\\N\n')
    row = read_headerless_csv(spark, path, ["ID", "Name", "Code"]).first()
    assert (row.ID, row.Name, row.Code) == ("1", "Name, with comma", "\\N")


def test_json_array_and_empty_array(spark):
    base = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(base, "a.json"), "w") as f:
        f.write('[{"icao24": "abc", "firstSeen": 5}, {"icao24": "def", "firstSeen": 6}]')
    with open(os.path.join(base, "b.json"), "w") as f:
        f.write("[]")
    df = read_json_records(spark, base, "icao24 string, firstSeen long")
    assert sorted(r.icao24 for r in df.collect()) == ["abc", "def"]


def test_parquet_outputs_overwrite(spark):
    root = tempfile.mkdtemp(prefix="pq-")
    first = write_parquet({"a": spark.range(3)}, root)
    write_parquet({"a": spark.range(5)}, root)
    assert spark.read.parquet(first["a"]).count() == 5


def test_csv_types_follow_from_the_text(spark):
    # made-up fields: quotes, commas and line breaks in text, and numbers at the edge of each type
    rows = [("1", '5.0', "-9223372036854775808", "9223372036854775808", " 7", 'a "b", c\nd', "n/a", "2023-01-02"),
            ("+2", "1e3", "9223372036854775807", "1", "8", "line\r\nbreak,", "NaN", "x"),
            ("n/a", "", "NA", "N/A", "NULL", "", "NULL", "null")]
    df = spark.createDataFrame(rows, ["whole", "decimal", "long", "longer", "spaced", "text", "nothing", "day"])
    base = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, f"{base}/raw")
    report = {r.column_name: (r.data_type, r.rows, r.missing) for r in ingest_exports(spark, {"t": f"{base}/raw"}, base).collect()}
    assert report == {"whole": ("bigint", 3, 1), "decimal": ("double", 3, 1), "long": ("bigint", 3, 1),
                      "longer": ("double", 3, 1), "spaced": ("string", 3, 1), "text": ("string", 3, 1),
                      "nothing": ("string", 3, 3), "day": ("string", 3, 0)}
    stored = spark.read.parquet(f"{base}/t.parquet")
    assert {r.text for r in stored.collect()} == {'a "b", c\nd', "line\r\nbreak,", None}


@pytest.mark.parametrize("slices", [1, 3, 40])
def test_extracted_slices_hold_every_id_once(spark, slices):
    rows = [(i, f" {i} ", dt.datetime(2024, 1, 1 + abs(i) % 3)) for i in (-2**60, -5, 0, 1, 2, 3, 2**62, 7, 8)]
    base = tempfile.mkdtemp(prefix="extract-")
    source = spark.createDataFrame([*rows, (9, None, None)], "id long, text string, at timestamp").repartition(4)
    source.write.parquet(f"{base}/source")
    copy = extract_files(spark, f"{base}/source", "id", f"copy_{slices}", f"{base}/copy", slices)
    assert sorted(copy.collect(), key=str) == sorted(source.collect(), key=str)
    ranges = sorted((min(ids), max(ids)) for (ids,) in copy.groupBy(F.input_file_name()).agg(F.collect_list("id").alias("ids")).select("ids").collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))  # one id range per file
    some = extract_files(spark, f"{base}/source", "id", f"some_{slices}", f"{base}/some", slices, "at", "2024-01-01", "2024-01-02")
    assert {r.id for r in some.collect()} == {i for i, _, at in rows if at < dt.datetime(2024, 1, 2)}
