"""Flights batch job: arrivals and departures of a home airport enriched with the place of
the other airport, counted per direction and per country, written as Parquet datasets and
loaded into warehouse tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.dimension import join_dimension
from shoplens.sources.files import (
    folder_names, read_headerless_csv, read_json_records, write_json, write_parquet,
)
from shoplens.sources.tables import read_table

# Positional columns of the airport list, in file order.
AIRPORT_COLUMNS: tuple[str, ...] = (
    "ID", "Airport_Name", "City", "Country", "IATA_Code", "Airport_Code", "Latitude",
    "Longitude", "Altitude", "Timezone_Offset", "DST", "Timezone", "Type", "Source")
AIRPORT_KEPT = AIRPORT_COLUMNS[:9]

# Flight record fields as the tracking service returns them.
FLIGHT_SCHEMA = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("firstSeen", T.LongType()),
    T.StructField("estDepartureAirport", T.StringType()),
    T.StructField("lastSeen", T.LongType()),
    T.StructField("estArrivalAirport", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("estDepartureAirportHorizDistance", T.LongType()),
    T.StructField("estDepartureAirportVertDistance", T.LongType()),
    T.StructField("estArrivalAirportHorizDistance", T.LongType()),
    T.StructField("estArrivalAirportVertDistance", T.LongType()),
    T.StructField("departureAirportCandidatesCount", T.LongType()),
    T.StructField("arrivalAirportCandidatesCount", T.LongType()),
])

FLIGHT_RENAMES = {
    "icao24": "ICAO24_Code", "callsign": "Callsign",
    "estDepartureAirport": "Departure_Airport", "estArrivalAirport": "Arrival_Airport",
}
FLIGHT_DROPPED = (
    "estDepartureAirportHorizDistance", "estDepartureAirportVertDistance",
    "estArrivalAirportHorizDistance", "estArrivalAirportVertDistance",
    "departureAirportCandidatesCount", "arrivalAirportCandidatesCount")

ENRICHED_COLUMNS = ("direction", "Arrival_Airport", "Departure_Airport", "City", "Country",
                    "Latitude", "Longitude", "First_Seen_Timestamp", "Last_Seen_Timestamp")

ARRIVAL, DEPARTURE = "arrival", "departure"


def clean_airports(raw: DataFrame) -> DataFrame:
    """Name the 14 positional columns and keep the nine used downstream, as text."""
    return raw.toDF(*AIRPORT_COLUMNS).select(*AIRPORT_KEPT)


def clean_flights(raw: DataFrame) -> DataFrame:
    """Rename the tracking fields, drop distances and candidate counts, and read first and
    last seen times as UTC epoch seconds. A ``direction`` column, if present, is kept."""
    df = raw.withColumnsRenamed(FLIGHT_RENAMES).drop(*FLIGHT_DROPPED)
    df = (df.withColumn("First_Seen_Timestamp", F.timestamp_seconds("firstSeen"))
          .withColumn("Last_Seen_Timestamp", F.timestamp_seconds("lastSeen")))
    cols = ["ICAO24_Code", "Callsign", "Departure_Airport", "Arrival_Airport",
            "First_Seen_Timestamp", "Last_Seen_Timestamp"]
    return df.select(*(["direction"] if "direction" in df.columns else []), *cols)


def enrich_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add city, country and coordinates of the other airport: the origin of an arrival,
    the destination of a departure. A code listed twice yields two rows; an unknown or
    missing code keeps the flight with NULL place columns."""
    other = (F.when(F.col("direction") == ARRIVAL, F.col("Departure_Airport"))
             .otherwise(F.col("Arrival_Airport")))
    places = airports.select("Airport_Code", "City", "Country", "Latitude", "Longitude")
    facts = flights.withColumn("__other", other)
    joined = join_dimension(facts, places, "__other", "Airport_Code")
    return joined.select(*ENRICHED_COLUMNS)


def flight_count(enriched: DataFrame) -> DataFrame:
    """Enriched rows per direction (duplicate airport codes count, as listed)."""
    return enriched.groupBy("direction").agg(F.count(F.lit(1)).alias("Num_Flights"))


def top_countries(enriched: DataFrame) -> DataFrame:
    """Enriched rows per (direction, country of the other airport), largest first;
    unknown airports form the NULL country."""
    return (enriched.groupBy("direction", "Country").agg(F.count(F.lit(1)).alias("num_flights"))
            .orderBy("direction", F.desc("num_flights"), "Country"))


def flights_from_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_flights(read_table(spark, root, "flight_records"))


def airports_from_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_airports(read_table(spark, root, "airports"))


def run_airport_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return airports_from_table(spark, root)


def run_flight_record_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return flights_from_table(spark, root)


def run_flight_airport_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return enrich_flights(flights_from_table(spark, root), airports_from_table(spark, root))


def run_flight_counts(spark: SparkSession, root: str) -> DataFrame:
    return flight_count(run_flight_airport_enrichment(spark, root))


def run_flight_country_counts(spark: SparkSession, root: str) -> DataFrame:
    return top_countries(run_flight_airport_enrichment(spark, root))


# Names of the six result datasets of the job.
OUTPUT_NAMES = ("arrival_airport", "departure_airport", "num_flights_arriving",
                "num_flights_departing", "top_countries_arriving", "top_countries_departing")


def flights_pipeline(spark: SparkSession, arrivals_path: str, departures_path: str,
                     airports_path: str, output_root: str) -> dict[str, str]:
    """Read arrivals and departures (JSON records) and the airport list (headerless CSV)
    with declared schemas, enrich, count, and overwrite the six Parquet datasets below
    ``output_root``. Returns dataset name -> path; rerunning replaces the datasets.

    The enrichment of each direction is written once and the counts are computed from the
    written files, so the join is not recomputed for every output.
    """
    airports = clean_airports(read_headerless_csv(spark, airports_path, AIRPORT_COLUMNS)).cache()
    paths: dict[str, str] = {}
    for direction, path, suffix, name in ((ARRIVAL, arrivals_path, "arriving", "arrival_airport"),
                                          (DEPARTURE, departures_path, "departing", "departure_airport")):
        flights = clean_flights(read_json_records(spark, path, FLIGHT_SCHEMA)
                                .withColumn("direction", F.lit(direction)))
        paths.update(write_parquet({name: enrich_flights(flights, airports)}, output_root))
        enriched = spark.read.parquet(paths[name])
        paths.update(write_parquet({
            f"num_flights_{suffix}": flight_count(enriched),
            f"top_countries_{suffix}": top_countries(enriched),
        }, output_root))
    airports.unpersist()
    return paths


def enriched_outputs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The arrival and departure enrichments of a pipeline run, as one DataFrame."""
    return (spark.read.parquet(paths["arrival_airport"])
            .unionByName(spark.read.parquet(paths["departure_airport"])))


def load_warehouse(spark: SparkSession, datasets: dict[str, str], database: str,
                   location: str | None = None) -> DataFrame:
    """Create ``database`` if missing, then replace one table per dataset from its Parquet
    files. A failing table does not stop the others. Returns a status row per table with
    its row count after loading (NULL when it failed)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    statuses = []
    for name, path in datasets.items():
        table = f"`{database}`.`{name}`"
        try:
            spark.read.parquet(path).write.mode("overwrite").saveAsTable(table)
            statuses.append((name, "loaded", spark.table(table).count()))
        except Exception:  # a failed table is reported, the rest still load
            statuses.append((name, "failed", None))
    return spark.createDataFrame(statuses, "table_name string, status string, row_count bigint")


SLICE_SCHEMA = "kind string, begin long, end long"


def time_slices(spark: SparkSession, start: str, end: str, kinds: Sequence[str],
                hours: int = 24) -> DataFrame:
    """Half-open [begin, end) epoch-second slices of ``hours`` covering [start, end), the
    last one clamped, for every kind: built by Spark, one row per request."""
    step = hours * 3600
    bounds = spark.range(1).select(
        F.unix_timestamp(F.lit(start).cast("timestamp")).alias("s"),
        F.unix_timestamp(F.lit(end).cast("timestamp")).alias("e"))
    starts = bounds.select(F.explode(F.sequence("s", F.col("e") - 1, F.lit(step))).alias("begin"), "e")
    slices = starts.select(F.col("begin"), F.least(F.col("begin") + step, F.col("e")).alias("end"))
    return slices.select(F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind"), "begin", "end")


def ingest_time_slices(slices: DataFrame,
                       fetch: Callable[[str, int, int], list[dict]],
                       schema: T.StructType = FLIGHT_SCHEMA, on_error: str = "raise",
                       tasks: int | None = None) -> DataFrame:
    """Call ``fetch(kind, begin, end)`` for every slice on the executors (one slice per
    row, spread over ``tasks`` tasks, by default twice the cluster's cores) and return the
    fetched records with their ``kind``.

    With ``on_error="skip"`` a failing slice yields no records and is reported in an
    ``error`` column of one placeholder row instead of stopping the job.
    """
    out_schema = T.StructType([*schema.fields, T.StructField("kind", T.StringType()),
                               T.StructField("error", T.StringType())])
    names = [f.name for f in schema.fields]
    integral = {f.name for f in schema.fields
                if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType))}

    def typed(frame: pd.DataFrame) -> pd.DataFrame:
        for f in out_schema.fields:
            if f.name in integral:
                frame[f.name] = pd.to_numeric(frame[f.name], errors="coerce").astype("Int64")
            elif isinstance(f.dataType, T.StringType):
                frame[f.name] = frame[f.name].astype(object).where(frame[f.name].notna(), None)
        return frame[[f.name for f in out_schema.fields]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, begin, end in batch[["kind", "begin", "end"]].itertuples(index=False):
                try:
                    records = fetch(kind, int(begin), int(end))
                    frame = pd.DataFrame.from_records(records, columns=names)
                    frame["kind"], frame["error"] = kind, None
                except Exception as exc:
                    if on_error != "skip":
                        raise
                    frame = pd.DataFrame([{**{n: None for n in names}, "kind": kind,
                                           "error": f"{begin}-{end}: {exc}"}])
                if len(frame):
                    yield typed(frame)

    tasks = tasks or 2 * slices.sparkSession.sparkContext.defaultParallelism
    return slices.repartition(tasks).mapInPandas(run, out_schema)


def land_raw(records: DataFrame, path: str) -> None:
    """Land fetched records as raw JSON Lines, one folder per kind."""
    write_json(records.filter(F.col("error").isNull()).drop("error"), path)


def flight_day() -> Column:
    """UTC date of the landing for arrivals and of the take-off for departures."""
    seconds = F.when(F.col("direction") == ARRIVAL, F.col("lastSeen")).otherwise(F.col("firstSeen"))
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))


def merge_flight_day(fetched: DataFrame, path: str, day: str) -> None:
    """Add the fetched flights of one day to the history at ``path``, each different record once.

    Records are the same only if all fields are equal. The day's folder is replaced as a
    whole once its rows are written; other days are not touched. So a day can run again, days
    can run in any order or side by side, and a run that fails leaves the history as it was.
    """
    spark, name = fetched.sparkSession, f"flight_day={day}"
    records = fetched.where(flight_day() == F.lit(day).cast("date"))
    if name in folder_names(spark, path):
        records = records.unionByName(spark.read.schema(records.schema).parquet(f"{path}/{name}"))
    (records.distinct().withColumn("flight_day", F.lit(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("flight_day").parquet(path))


def flight_history(spark: SparkSession, path: str) -> DataFrame:
    """All flights of the history, with their ``flight_day`` first."""
    schema = T.StructType([*FLIGHT_SCHEMA.fields, T.StructField("direction", T.StringType()),
                           T.StructField("flight_day", T.DateType())])
    rows = spark.read.schema(schema).parquet(path) if folder_names(spark, path) else spark.createDataFrame([], schema)
    return rows.select("flight_day", "icao24", "firstSeen", "lastSeen", "estDepartureAirport", "estArrivalAirport",
                       "callsign", "estDepartureAirportHorizDistance", "estDepartureAirportVertDistance",
                       "estArrivalAirportHorizDistance", "estArrivalAirportVertDistance",
                       "departureAirportCandidatesCount", "arrivalAirportCandidatesCount", "direction")


def aircraft_turnarounds(records: DataFrame) -> DataFrame:
    """Per landing, when the aircraft next took off from that airport, and its seconds on the ground.

    A take-off belongs to the latest landing before it or in the same second; a landing that the
    next one follows without a take-off has NULL. Repeated records count once. An aircraft has
    few landings at an airport, so a task orders them all.
    """
    landed = F.col("direction") == ARRIVAL
    events = (records.where(landed | (F.col("direction") == DEPARTURE))
              .select("icao24", F.when(landed, F.col("estArrivalAirport")).otherwise(F.col("estDepartureAirport")).alias("airport"),
                      F.when(landed, F.col("lastSeen")).otherwise(F.col("firstSeen")).alias("at"), landed.alias("landed"))
              .where("airport IS NOT NULL").groupBy("icao24", "airport", "at")
              .agg(F.bool_or("landed").alias("landed"), F.bool_or(~F.col("landed")).alias("left")))
    following = F.lead(F.struct("at", "landed")).over(Window.partitionBy("icao24", "airport").orderBy("at"))
    left_at = F.when(F.col("left"), F.col("at")).when(~F.col("next.landed"), F.col("next.at"))
    return events.withColumn("next", following).where("landed").select(
        "icao24", "airport", F.timestamp_seconds("at").alias("landed_at"), F.timestamp_seconds(left_at).alias("left_at"),
        (left_at - F.col("at")).alias("ground_seconds"))


def run_aircraft_turnarounds(spark: SparkSession, root: str) -> DataFrame:
    return aircraft_turnarounds(read_table(spark, root, "flight_records"))


AIRCRAFT_TURNAROUNDS_SQL = """
WITH landings AS (
  SELECT DISTINCT icao24, estArrivalAirport AS airport, lastSeen AS landed FROM flight_records
  WHERE direction = 'arrival' AND estArrivalAirport IS NOT NULL
), departures AS (
  SELECT t.icao24, l.airport, l.landed, MIN(t.firstSeen) AS departed
  FROM flight_records t ASOF JOIN landings l
    ON t.icao24 = l.icao24 AND t.estDepartureAirport = l.airport AND t.firstSeen >= l.landed
  WHERE t.direction = 'departure' GROUP BY ALL
)
SELECT icao24, airport, to_timestamp(landed) AS landed_at, to_timestamp(departed) AS left_at,
       departed - landed AS ground_seconds
FROM landings LEFT JOIN departures USING (icao24, airport, landed)
"""

AIRPORT_CLEANING_SQL = """
SELECT _c0 AS ID, _c1 AS Airport_Name, _c2 AS City, _c3 AS Country, _c4 AS IATA_Code,
       _c5 AS Airport_Code, _c6 AS Latitude, _c7 AS Longitude, _c8 AS Altitude
FROM airports
"""

FLIGHT_RECORD_CLEANING_SQL = """
SELECT direction, icao24 AS ICAO24_Code, callsign AS Callsign,
       estDepartureAirport AS Departure_Airport, estArrivalAirport AS Arrival_Airport,
       to_timestamp(firstSeen) AS First_Seen_Timestamp, to_timestamp(lastSeen) AS Last_Seen_Timestamp
FROM flight_records
"""

FLIGHT_AIRPORT_ENRICHMENT_SQL = """
SELECT f.direction, f.estArrivalAirport AS Arrival_Airport, f.estDepartureAirport AS Departure_Airport,
       a._c2 AS City, a._c3 AS Country, a._c6 AS Latitude, a._c7 AS Longitude,
       to_timestamp(f.firstSeen) AS First_Seen_Timestamp, to_timestamp(f.lastSeen) AS Last_Seen_Timestamp
FROM flight_records f
LEFT JOIN airports a
  ON a._c5 = CASE WHEN f.direction = 'arrival' THEN f.estDepartureAirport ELSE f.estArrivalAirport END
"""

FLIGHT_COUNTS_SQL = f"""
SELECT direction, COUNT(*) AS Num_Flights FROM ({FLIGHT_AIRPORT_ENRICHMENT_SQL}) GROUP BY 1
"""

FLIGHT_COUNTRY_COUNTS_SQL = f"""
SELECT direction, Country, COUNT(*) AS num_flights FROM ({FLIGHT_AIRPORT_ENRICHMENT_SQL}) GROUP BY 1, 2
"""
