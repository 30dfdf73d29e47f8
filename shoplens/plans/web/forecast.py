"""Weekly visits expected a quarter ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.plans.web.facts import SESSIONS, load

#: Weeks between the last week known and the one forecast, and weeks in a season.
AHEAD, SEASON = 13, 52


def weekly_history(sessions: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """``week_start, sessions`` of all whole weeks, and ``ahead`` further ones with NULL.

    Weeks start on Sunday; the week of the latest session may not be over, so it is left out.
    """
    week = F.next_day(F.date_sub(F.col("created_at").cast("date"), 7), "Sunday")
    counts = sessions.groupBy(week.alias("week_start")).agg(F.count("*").alias("sessions"))
    span = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("end")).where("first < end")
    weeks = span.select("end", F.explode(F.sequence(
        "first", F.date_add("end", 7 * (ahead - 1)), F.expr("interval 7 days"))).alias("week_start"))
    return weeks.join(counts, "week_start", "left").select(
        "week_start", F.when(F.col("week_start") < F.col("end"), F.coalesce("sessions", F.lit(0))).alias("sessions"))


def weekly_forecast(sessions: DataFrame, ahead: int = AHEAD, season: int = SEASON) -> DataFrame:
    """Expected visits of the next ``ahead`` weeks, and of the last ``season`` weeks as a test.

    Every value uses only weeks at least ``ahead`` weeks before its own. Four simple forecasts
    compete: the same week, or the weeks around it, a season ago, scaled by the growth since;
    the latest week known; and the mean of the latest four. For each week the one with the
    smallest error over the latest known season is taken. Without ``ahead`` whole weeks of
    history there are no rows.
    """
    # One row per week, so a single task orders them all.
    order = Window.orderBy("week_start")

    def over(function, column: str | Column, first: int, last: int) -> Column:
        return function(column).over(order.rowsBetween(-first, -last))

    now, before = (over(F.sum, "sessions", 2 * ahead - 1 + lag, ahead + lag) for lag in (0, season))
    whole = over(F.count, "sessions", 2 * ahead - 1 + season, ahead + season) == ahead
    growth = F.when(whole & (before > 0), now / before).when(whole & (now == 0), 1.0)
    known = F.lag("sessions", ahead).over(order).cast("double")
    rows = weekly_history(sessions, ahead).select(
        "*", F.row_number().over(order).alias("place"), F.count("sessions").over(Window.partitionBy()).alias("weeks"),
        F.coalesce(F.lag("sessions", season).over(order) * growth, known).alias("same_week"),
        F.coalesce(over(F.avg, "sessions", season + 2, season - 2) * growth, known).alias("near_weeks"),
        over(F.avg, "sessions", ahead + 3, ahead).alias("latest_weeks"), known.alias("latest_week"))
    ranked = [F.struct(F.coalesce(over(F.sum, F.abs(F.col("sessions") - F.col(c)), ahead + season - 1, ahead), F.lit(0.0)),
                       F.lit(i), F.col(c).alias("expected"))
              for i, c in enumerate(("same_week", "near_weeks", "latest_weeks", "latest_week"))]
    return (rows.withColumn("best", F.array_min(F.array(*ranked)))
            .where((F.col("place") > ahead) & (F.col("weeks") >= ahead) & (F.col("place") > F.col("weeks") - season))
            .select("week_start", F.when(F.col("place") > F.col("weeks"), "forecast").otherwise("test").alias("kind"),
                    "sessions", F.col("best.expected").alias("expected_sessions")))


def run_weekly_forecast(spark: SparkSession, root: str) -> DataFrame:
    return weekly_forecast(*load(spark, root, SESSIONS))
