"""Live releases of hosted databases, with an independent cutover for each database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from ledgerferry.audit.counts import GATE_TABLE, PASS
from ledgerferry.errors import MissingTableError
from ledgerferry.operators.frames import last_per_key, union_all
from ledgerferry.operators.joins import join_lookup
from ledgerferry.sources.store import (
    StoredTable,
    Version,
    prefix_table_names,
    open_store,
)


class Production:
    """Releases of stored tables, and a routing table that maps each database to one release.

    A cutover only writes new routes and moves no records. Each database has a single route, so
    readers never see its tables from two releases. They keep seeing the previous release until
    the new routes are committed.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self.store = open_store(spark, target, "production")
        self.gate = open_store(spark, target, GATE_TABLE)

    def is_empty(self) -> bool:
        return not self.store.current().tables

    def switch(
        self, databases_df: DataFrame, tables: Mapping[str, StoredTable], label: str
    ) -> None:
        """Publish `tables` as live version `label` for each `db_name` in `databases_df`."""
        base_version = self.store.current()
        release = base_version.switch + 1
        routes_df = databases_df.select(
            "db_name", lit(release).alias("release"), lit(label).alias("live_version")
        )
        if base_version.tables:
            routes_df = routes_df.unionByName(
                base_version.table("routes").read(self._spark)
            )
        routes_table = self.store.write(
            "routes", last_per_key(routes_df, ["db_name"], "release")
        )

        # Drop releases that no database references. Each cutover adds at most one to this set.
        active_releases = (
            routes_table.read(self._spark).select(collect_set("release")).first()[0]
        )
        retained_releases = sorted(set(active_releases) - {release})
        live_tables = {
            "routes": routes_table,
            **prefix_table_names(str(release), tables),
        }
        for release_no in map(str, retained_releases):
            live_tables |= prefix_table_names(
                release_no, base_version.group(release_no)
            )
        self.store.update(
            Version(base_version.switch),
            live_tables,
            releases=[*retained_releases, release],
        )

    def switch_verified(self, tables: Mapping[str, StoredTable], label: str) -> None:
        """Cut over the databases that have a passing validation result stored in this target."""
        self.switch(
            self.gate.read("verdicts").filter(col("verdict") == PASS), tables, label
        )

    def read(self, table: str = "records") -> DataFrame:
        """Read a table's live rows for all databases, each labeled with its `live_version`."""
        current_version = self.store.current()
        release_dfs = [
            stored_table.read(self._spark).withColumn("release", lit(release_no))
            for release_no in current_version.notes.get("releases", [])
            if (stored_table := current_version.group(str(release_no)).get(table))
        ]
        if not release_dfs:
            raise MissingTableError(f"no release has a table {table}")
        df = union_all(release_dfs)
        routes_df = current_version.table("routes").read(self._spark)
        salt_col = "record_id" if "record_id" in df.columns else "table_name"
        live_df = join_lookup(df, routes_df, ["db_name", "release"], spread_by=salt_col)
        return live_df.drop("release")
