"""Weekly forecasts and abandoned carts on small made-up visits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.plans.web import carts, forecast


def weeks_of(spark, counts):
    """Made-up visits: ``counts[i]`` of them in week i, on its first and last day; the last week is not over."""
    start = dt.datetime(2020, 1, 5)
    rows = [(start + dt.timedelta(weeks=i, days=6 * (k % 2), hours=23 * (k % 2)),) for i, n in enumerate(counts) for k in range(n)]
    return spark.createDataFrame(rows, "created_at timestamp")


def test_a_season_that_repeats_is_forecast_exactly(spark):
    season = [5 + (i * 7) % 11 + 30 * (i in (46, 47, 50)) for i in range(52)]
    rows = forecast.weekly_forecast(weeks_of(spark, season * 3 + [1])).orderBy("week_start").collect()
    assert [r.kind for r in rows] == ["test"] * 52 + ["forecast"] * 13
    assert [r.sessions for r in rows] == season + [None] * 13
    assert [r.expected_sessions for r in rows[52:]] == season[:13]
    assert rows[0].week_start == dt.date(2020, 1, 5) + dt.timedelta(weeks=104)


@pytest.mark.parametrize("counts,tested,ahead", [([3] * 13 + [1], 0, 13), ([3] * 12 + [1], 0, 0), ([], 0, 0), ([2], 0, 0),
                                                 ([3, 0, 0] + [2] * 17 + [1], 7, 13)])
def test_short_histories(spark, counts, tested, ahead):
    rows = forecast.weekly_forecast(weeks_of(spark, counts)).collect()
    assert [sum(r.kind == k for r in rows) for k in ("test", "forecast")] == [tested, ahead]
    assert all(r.expected_sessions is not None and r.expected_sessions >= 0 for r in rows)


@pytest.mark.parametrize("sf", ["sf0001", "sf001"])
def test_errors_stay_near_those_of_the_last_known_week(spark, sf, request):
    root = request.getfixturevalue(sf)
    visits = spark.read.parquet(f"{root}/website_sessions.parquet")
    rows = {r.week_start: r for r in forecast.weekly_forecast(visits).collect()}
    known = {r.week_start: r.sessions for r in forecast.weekly_history(visits).collect()}
    tested = [r for r in rows.values() if r.kind == "test"]
    simple = sum(abs(r.sessions - known[r.week_start - dt.timedelta(weeks=13)]) for r in tested)
    assert len(tested) == 52 and sum(abs(r.sessions - r.expected_sessions) for r in tested) <= 1.1 * simple


def test_the_next_order_after_a_cart(spark):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)
    left = spark.createDataFrame([(1, 1, at(1, 5)), (2, 1, at(1, 6)), (3, 1, at(2)), (4, 1, at(9)), (5, 2, at(1))],
                                 "website_session_id long, user_id long, carted_at timestamp")
    orders = spark.createDataFrame([(12, 1, at(1, 6)), (11, 1, at(1, 6)), (10, 1, at(4)), (9, 1, at(3, 1)), (8, 3, at(2))],
                                   "order_id long, user_id long, created_at timestamp")
    found = carts.next_orders(left, orders.select(*map(F.col, orders.columns))).collect()
    assert {r.website_session_id: r.next_order_id for r in found} == {1: 11, 2: 9, 3: 9, 4: None, 5: None}
