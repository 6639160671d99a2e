"""Sequential migration steps with checkpointed progress, so that any step can be rerun."""

import logging
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import SparkSession

from ledgerferry.errors import MigrationError
from ledgerferry.sources.paths import timestamped_name
from ledgerferry.sources.scratch import resolve_target_path
from ledgerferry.sources.store import StoredTable, Version, open_store

log = logging.getLogger(__name__)

WrittenTables = Mapping[str, StoredTable]


class Migration:
    """A migration that keeps all its state in the current version of the target's staging store.

    Each name in `STEPS` is a method that takes the staging version so far and returns the tables
    it wrote. Tables and progress are committed atomically, so a failed step commits nothing.
    """

    STEPS: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, target: str | None, **settings: str):
        self.spark = spark
        self.target = resolve_target_path(spark, target)
        self.staging = open_store(spark, self.target, "migration", kept_versions=1)
        self._settings = settings

    def run(self, resume: bool = False) -> None:
        """Run all steps on a fresh staging copy, or only the remaining steps if `resume` is set."""
        n_completed = self._steps_done(self.staging.current()) if resume else 0
        for step in self.STEPS[n_completed:]:
            self.run_step(step)

    def run_step(self, step: str) -> None:
        """Run one step, discarding any previous output from it and from downstream steps."""
        step_index = self.STEPS.index(step)
        current = self.staging.current()
        n_completed = self._steps_done(current)
        if n_completed < step_index:
            raise MigrationError(
                f"step {self.STEPS[n_completed]} must succeed before {step}"
            )

        outputs = current.notes["outputs"][:step_index] if step_index else []
        name = current.notes["name"] if step_index else timestamped_name("mig")
        upstream_tables = {
            table: current.tables[table] for tables in outputs for table in tables
        }
        staging_version = Version(
            current.switch, tables=upstream_tables, notes={"name": name}
        )
        log.info("staging %s: %s", name, step)
        written_tables = getattr(self, step)(staging_version)
        self.staging.update(
            staging_version,
            written_tables,
            outputs=[*outputs, list(written_tables)],
            settings=self._settings,
        )

    def _steps_done(self, version: Version) -> int:
        """Return the number of completed steps, or 0 if they ran with different settings."""
        return (
            len(version.notes["outputs"])
            if version.notes.get("settings") == self._settings
            else 0
        )
