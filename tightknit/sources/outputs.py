"""Write a job's result tables and quarantined records to its output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tightknit.plans.folders import make_unique_path, list_names, touch
from tightknit.plans.staging import write_measured


class InvalidRecordsError(ValueError):
    """Raised when a job in strict mode encounters invalid records."""


def get_rejected_records(records: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the records with a non-null rejection reason, adding it as the ``reason`` column."""
    return records.withColumn("reason", rejection_reason).where("reason IS NOT NULL")


class OutputWriter:
    """Writes each table of a job to its own subfolder; a rerun overwrites those tables.

    If no folder is given, a unique one named after the job is used under the shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = str(folder) if folder else make_unique_path(spark, job)
        self._is_given = bool(folder)

    def path(self, name: str) -> str:
        """Return a table's output path.

        In a caller-supplied folder, write an ownership marker, or raise if the path already exists without one.
        """
        if self._is_given and name not in list_names(
            self.spark, f"{self.folder}/_tables"
        ):
            if name in list_names(self.spark, self.folder):
                raise FileExistsError(
                    f"{self.folder}/{name} exists and is not an earlier output of this library"
                )
            touch(self.spark, f"{self.folder}/_tables/{name}")
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def quarantine(
        self, records: DataFrame, rejection_reason: Column, strict: bool = False
    ) -> DataFrame:
        """Write invalid records to ``quarantine`` and return the valid ones.

        In strict mode, any invalid record fails the job before it writes a result.
        """
        rejected = write_measured(
            get_rejected_records(records, rejection_reason), self.path("quarantine")
        )
        if strict and rejected.n_rows:
            raise InvalidRecordsError(
                f"{rejected.n_rows} invalid records; see {self.path('quarantine')}"
            )
        return records.where(rejection_reason.isNull())
