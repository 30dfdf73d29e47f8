"""Flights job and customer table reports against their SQL statements, and the
file-to-warehouse pipeline on inputs written by the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import flights as FL
from shoplens.plans.customers import cleaning, profiling, segmentation
from shoplens.session import work_dir
from shoplens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (FL.run_airport_cleaning, FL.AIRPORT_CLEANING_SQL),
    (FL.run_flight_record_cleaning, FL.FLIGHT_RECORD_CLEANING_SQL),
    (FL.run_flight_airport_enrichment, FL.FLIGHT_AIRPORT_ENRICHMENT_SQL),
    (FL.run_aircraft_turnarounds, FL.AIRCRAFT_TURNAROUNDS_SQL),
    (FL.run_flight_counts, FL.FLIGHT_COUNTS_SQL),
    (FL.run_flight_country_counts, FL.FLIGHT_COUNTRY_COUNTS_SQL),
    (cleaning.run_address_cleaning, cleaning.ADDRESS_CLEANING_SQL),
    (profiling.run_customer_table_summary, profiling.CUSTOMER_TABLE_SUMMARY_SQL),
    (profiling.run_duplicate_row_check, profiling.DUPLICATE_ROW_CHECK_SQL),
    (profiling.run_missing_by_column, profiling.MISSING_BY_COLUMN_SQL),
    (profiling.run_column_domains, profiling.COLUMN_DOMAINS_SQL),
    (profiling.run_value_frequencies, profiling.VALUE_FREQUENCIES_SQL),
    (profiling.run_incomplete_row_rate, profiling.INCOMPLETE_ROW_RATE_SQL),
    (profiling.run_customer_table_profile, profiling.CUSTOMER_TABLE_PROFILE_SQL),
    (profiling.run_categorical_summary, profiling.CATEGORICAL_SUMMARY_SQL),
    (cleaning.run_transaction_cleaning, cleaning.TRANSACTION_CLEANING_SQL),
    (segmentation.run_rfm_metrics, segmentation.RFM_METRICS_SQL),
    (segmentation.run_rfm_scores, segmentation.RFM_SCORES_SQL),
    (profiling.run_numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (cleaning.run_demographics_cleaning, cleaning.DEMOGRAPHICS_CLEANING_SQL),
    (cleaning.run_prospect_cleaning, cleaning.PROSPECT_CLEANING_SQL),
    (cleaning.run_prospect_targeting, cleaning.PROSPECT_TARGETING_SQL),
    (cleaning.run_prospect_target_distributions, cleaning.PROSPECT_TARGET_DISTRIBUTIONS_SQL),
    (segmentation.run_rfm_segmentation, segmentation.RFM_SEGMENTATION_SQL),
    (segmentation.run_rfm_tier_summary, segmentation.RFM_TIER_SUMMARY_SQL),
    (cleaning.run_recent_transactions, cleaning.RECENT_TRANSACTIONS_SQL),
    (profiling.run_numeric_histograms, profiling.NUMERIC_HISTOGRAMS_SQL),
    (profiling.run_boxplot_outliers, profiling.BOXPLOT_OUTLIERS_SQL),
    (segmentation.run_tier_demographics, segmentation.TIER_DEMOGRAPHICS_SQL),
    (profiling.run_data_quality_rule_counts, profiling.DATA_QUALITY_RULE_COUNTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, sf):
    root = data_dir(sf)
    assert_same(run(spark, root), root, sql)


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def _inputs(spark, root, base):
    records = read_table(spark, root, "flight_records")
    paths = {}
    for d in (FL.ARRIVAL, FL.DEPARTURE):
        paths[d] = f"{base}/{d}"
        records.filter(F.col("direction") == d).drop("direction").write.json(paths[d])
    paths["airports"] = f"{base}/airports"
    (read_table(spark, root, "airports").write.option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(paths["airports"]))
    return paths


def test_pipeline_writes_six_datasets_equal_to_the_queries_and_reruns(spark, sf001):
    base = work_dir(spark, "flights-test")
    raw = _inputs(spark, sf001, base)
    out = FL.flights_pipeline(spark, raw[FL.ARRIVAL], raw[FL.DEPARTURE], raw["airports"], f"{base}/out")
    assert sorted(out) == sorted(FL.OUTPUT_NAMES)
    expected = FL.run_flight_airport_enrichment(spark, sf001)
    got = FL.enriched_outputs(spark, out)
    assert _rows(got) == _rows(expected)
    counts = {r.direction: r.Num_Flights for r in FL.run_flight_counts(spark, sf001).collect()}
    assert spark.read.parquet(out["num_flights_arriving"]).first().Num_Flights == counts[FL.ARRIVAL]
    first = _rows(spark.read.parquet(out["top_countries_departing"]))
    out2 = FL.flights_pipeline(spark, raw[FL.ARRIVAL], raw[FL.DEPARTURE], raw["airports"], f"{base}/out")
    assert _rows(spark.read.parquet(out2["top_countries_departing"])) == first
    status = FL.load_warehouse(spark, {**out, "missing": f"{base}/nowhere"}, "flights_test",
                               location=f"{base}/wh").collect()
    by_name = {r.table_name: r for r in status}
    assert by_name["missing"].status == "failed" and by_name["missing"].row_count is None
    assert by_name["arrival_airport"].row_count == spark.read.parquet(out["arrival_airport"]).count()


def test_slices_are_half_open_and_cover_the_range(spark):
    slices = FL.time_slices(spark, "2024-01-01", "2024-01-03 12:00:00", ["arrival"]).orderBy("begin").collect()
    assert len(slices) == 3
    assert all(a.end == b.begin for a, b in zip(slices, slices[1:]))
    assert slices[-1].end - slices[-1].begin == 12 * 3600


def test_slice_ingest_reports_failures_when_asked(spark):
    slices = FL.time_slices(spark, "2024-01-01", "2024-01-03", ["arrival", "departure"])

    def fetch(kind, begin, end):
        if kind == "departure":
            raise RuntimeError("service unavailable")
        return [{"icao24": "abc", "firstSeen": begin, "lastSeen": begin + 60}]

    rows = FL.ingest_time_slices(slices, fetch, on_error="skip").collect()
    assert sum(r.error is None for r in rows) == 2
    assert sum(r.error is not None for r in rows) == 2
    with pytest.raises(Exception):
        FL.ingest_time_slices(slices, fetch).collect()


def test_inputs_folder_is_configured():
    assert os.path.isdir(data_dir("sf0.01"))


def test_history_takes_each_record_once_in_any_order(spark):
    def record(icao24, first, last, direction, callsign="AB1     "):
        return (icao24, first, None, last, "HOME", callsign, None, None, 1, 2, 0, 1, direction)

    day = 86_400
    first = record("a", day - 5, day + 5, "arrival")  # lands on the second day
    same_plane = record("a", day - 5, day + 5, "arrival", "AB1")
    departure = record("b", day - 5, day + 5, "departure")  # leaves on the first day
    schema = FL.FLIGHT_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", direction string"
    fetched = spark.createDataFrame([first, first, same_plane, departure], schema)
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    assert FL.flight_history(spark, path).count() == 0
    for date in ("1970-01-02", "1970-01-01", "1970-01-02"):
        FL.merge_flight_day(fetched, path, date)
    FL.merge_flight_day(spark.createDataFrame([first, record("c", 1, day, "arrival")], schema), path, "1970-01-02")
    FL.merge_flight_day(fetched.limit(0), path, "1970-01-01")
    got = sorted((str(r.flight_day), r.icao24, r.callsign) for r in FL.flight_history(spark, path).collect())
    assert got == [("1970-01-01", "b", "AB1     "), ("1970-01-02", "a", "AB1"), ("1970-01-02", "a", "AB1     "),
                   ("1970-01-02", "c", "AB1     ")]
