"""Versioned publishing of a single table under a stable name, with rollback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerferry.sources.scratch import resolve_target_path
from ledgerferry.sources.store import open_store


class PublishedTable:
    """A versioned table that records each staged copy and cutover, so rollback copies no data."""

    def __init__(self, spark: SparkSession, name: str, target: str | None = None):
        self.name = name
        target = resolve_target_path(spark, target)
        self.store = open_store(spark, target, name)
        self.copies = open_store(spark, target, f"{name}_copies", kept_versions=1)

    def stage(self, df: DataFrame) -> None:
        """Write `df` as a staged copy that is not visible to readers."""
        staged_table = self.copies.write(self.name, df)
        self.copies.commit(
            {self.name: staged_table},
            n_rows=staged_table.read(self.store.spark).count(),
        )

    def publish(self, df: DataFrame) -> int:
        """Stage `df`, make it the live version, and return the new version number."""
        self.stage(df)
        return self.store.commit(self.copies.current().tables).number

    def roll_back(self, version: int | None = None) -> int:
        """Roll back to a recorded version, by default the one that the live version replaced."""
        return self.store.rollback(version).number

    def read(self) -> DataFrame:
        """Read the live table, adding its version number as `live_version`."""
        live_version = self.store.current()
        df = live_version.table(self.name).read(self.store.spark)
        return df.withColumn("live_version", lit(live_version.number))
