"""A Parquet table with one row per key, written batch by batch and merged now and then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.files import folder_names, make_folder

#: The folder, beside those of batches, that holds the merged rows of earlier generations.
MERGED = -1


class KeyedTable:
    """Rows by key, where a later batch replaces rows of earlier ones.

    Each batch is a folder of its own, so a batch that is sent again replaces itself. As
    batches add up, :meth:`merge` starts a new generation: a folder with the latest row of
    every key, to which further batches are added. Readers take the newest generation whose
    merge is complete and what came after it. Nothing is changed or deleted, so readers that
    began before a merge finish with the files they know, a merge that stops halfway is
    ignored, and folders of old generations can be left to the storage's retention rules.

    Merged rows keep the number of their batch, so an old batch that is sent again after a
    merge does not replace newer rows. It must hold the same keys as before. Merging may run
    beside a writer: one that finds a new generation when it is done writes there too.

    ``schema`` gives an empty table its columns; without it, reading one fails.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str | None = None):
        self.path, self.keys, self.schema = path.rstrip("/"), list(keys), schema

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch, or replace it if its number was written before. Numbers start at 0."""
        newest = max(self._generations(batch.sparkSession), default=0)
        self._store(batch.withColumn("__batch", F.lit(batch_id).cast("long")), newest, batch_id)
        if max(self._generations(batch.sparkSession)) > newest:
            self.write(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        return self._latest(spark).drop("__batch")

    def merge(self, spark: SparkSession, rows_per_file: int = 5_000_000) -> None:
        """Bring the latest rows together in few files, however many batches they came in."""
        generations = self._generations(spark)
        if not generations:
            return
        following = max(generations) + 1
        make_folder(spark, f"{self.path}/generation={following}")  # writers go there from now on
        rows = self._latest(spark).persist()
        self._store(rows.repartition(max(1, -(-rows.count() // rows_per_file))), following, MERGED)
        rows.unpersist()

    def files(self, spark: SparkSession) -> int:
        """The number of data files that a reader opens now."""
        return len(self._rows(spark, self._folders(spark)).inputFiles())

    def _store(self, rows: DataFrame, generation: int, part: int) -> None:
        (rows.withColumn("part", F.lit(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(f"{self.path}/generation={generation}"))

    def _latest(self, spark: SparkSession) -> DataFrame:
        folders = self._folders(spark)
        rows = self._rows(spark, folders)
        if folders and folders[0].endswith(f"/part={MERGED}"):
            return rows
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "__batch").alias("__row"))
        return latest.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in values])

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders and self.schema:
            return spark.createDataFrame([], f"{self.schema}, __batch long")
        return spark.read.option("basePath", self.path).parquet(*folders).drop("generation", "part")

    def _folders(self, spark: SparkSession) -> list[str]:
        """The folders of the current generations, or only that of merged rows if no batch came
        after them; it has each key once."""
        parts = {g: [name for name in folder_names(spark, f"{self.path}/generation={g}") if name.startswith("part=")]
                 for g in self._generations(spark)}
        merged = max((g for g, names in parts.items() if f"part={MERGED}" in names), default=0)
        current = {f"{self.path}/generation={g}": names for g, names in parts.items() if g >= merged and names}
        if list(current.values()) == [[f"part={MERGED}"]]:
            return [f"{folder}/part={MERGED}" for folder in current]
        return list(current)

    def _generations(self, spark: SparkSession) -> list[int]:
        return sorted(int(n.partition("=")[2]) for n in folder_names(spark, self.path) if n.startswith("generation="))
