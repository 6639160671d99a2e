"""Write marts to storage and register them as `v_bi_<mart>` temporary views."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerferry.audit.statistics import count_rows
from ledgerferry.dialects import Dialect
from ledgerferry.errors import LedgerferryError, MigrationError, MissingTableError
from ledgerferry.functions.text import PREVIEW_LENGTH
from ledgerferry.marts import dimensions, facts
from ledgerferry.runtime import literal_frame, run_concurrently
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.scratch import resolve_target_path
from ledgerferry.sources.store import (
    Store,
    StoredTable,
    prefix_table_names,
    open_store,
    save,
)

log = logging.getLogger(__name__)

VIEW_PREFIX = "v_bi_"
SMOKE_TEST_TABLE = "users"
# Name of the store that serves a migration's readers, and of the table group holding its marts.
LIVE = "live"
LIVE_MARTS = "marts"
# Fact tables are sorted by this column so date-range filters can skip most of each file.
FACT_DATE_COLUMN = "date_facture"

MARTS: dict[str, Callable[[Erp, Dialect], DataFrame]] = {
    "dim_client": dimensions.dim_client,
    "dim_date": dimensions.dim_date,
    "dim_fournisseur": dimensions.dim_fournisseur,
    "dim_produit": dimensions.dim_produit,
    "fact_achats": facts.fact_achats,
    "fact_ventes": facts.fact_ventes,
    "quotes": facts.quotes,
    "stock": facts.stock,
    "tickets": facts.tickets,
}


def publish_mart(
    erp: Erp, mart: str, dialect: Dialect, target: str | None = None
) -> DataFrame:
    """Rebuild and replace the published mart, and return its view as a DataFrame."""
    view = VIEW_PREFIX + mart
    return _register_view(
        view, save(_build_sorted_mart(erp, mart, dialect), target, view)
    )


def publish_marts(erp: Erp, dialect: Dialect, target: str | None = None) -> DataFrame:
    """Publish all marts concurrently, count users as a smoke test, and return a status report.

    A failed mart keeps its previously published version, if any, and does not block the others.
    """
    dialect, target = Dialect(dialect), resolve_target_path(erp.spark, target)

    def try_publish(name: str) -> DataFrame | Exception:
        try:
            return (
                erp.users
                if name == SMOKE_TEST_TABLE
                else publish_mart(erp, name, dialect, target)
            )
        except (LedgerferryError, PySparkException, Py4JJavaError) as error:
            log.warning("%s failed: %.*s", name, PREVIEW_LENGTH, error)
            return error

    results = run_concurrently(erp.spark, try_publish, [*MARTS, SMOKE_TEST_TABLE])
    published = {
        name: result
        for name, result in results.items()
        if isinstance(result, DataFrame)
    }
    counts = dict(count_rows(published).collect()) if published else {}
    errors = {
        name: str(results[name])[:PREVIEW_LENGTH] for name in results.keys() - published
    }
    report = [
        (name, name in published, errors.get(name), counts.get(name))
        for name in results
    ]
    return literal_frame(
        erp.spark, report, "mart string, ok boolean, error string, n_rows bigint"
    )


def write_marts(erp: Erp, dialect: Dialect, store: Store) -> dict[str, StoredTable]:
    """Stage the marts so they can be committed together with their source tables.

    Marts with missing source tables are skipped. Any other failure is raised.
    """

    def write_mart(mart: str) -> StoredTable | None:
        try:
            return store.write(mart, _build_sorted_mart(erp, mart, dialect))
        except MissingTableError as error:
            log.warning("mart %s is left out: %s", mart, error)
            return None
        except (PySparkException, Py4JJavaError) as error:
            raise MigrationError(
                f"mart {mart} failed: {str(error)[:PREVIEW_LENGTH]}"
            ) from error

    written = run_concurrently(erp.spark, write_mart, MARTS)
    return prefix_table_names(
        LIVE_MARTS, {VIEW_PREFIX + mart: t for mart, t in written.items() if t}
    )


def stored_marts(spark: SparkSession, target: str) -> dict[str, StoredTable]:
    """Return the marts in `target`, keyed by view name.

    Uses the live version if it has any tables, otherwise the individually published marts.
    """
    if (live_version := open_store(spark, target, LIVE).current()).tables:
        return live_version.group(LIVE_MARTS)
    versions = (
        open_store(spark, target, VIEW_PREFIX + mart).current() for mart in MARTS
    )
    return {
        view: table for version in versions for view, table in version.tables.items()
    }


def register_mart_views(spark: SparkSession, target: str) -> list[str]:
    """Register the marts published in `target` as temporary views and return the view names."""
    marts = stored_marts(spark, target)
    for view, table in marts.items():
        _register_view(view, table.read(spark))
    return list(marts)


def view_columns(view: str) -> list[str]:
    """Return the SQL select expressions that define a view over its stored table."""
    if view != f"{VIEW_PREFIX}dim_date":
        return ["*"]
    # The stored current-date flags reflect write time, so the view recomputes them at query time.
    return [
        f"* EXCEPT ({', '.join(dimensions.TODAY_FLAGS)})",
        *dimensions.today_flags(),
    ]


def _build_sorted_mart(erp: Erp, mart: str, dialect: Dialect) -> DataFrame:
    df = MARTS[mart](erp, Dialect(dialect))
    return (
        df.sortWithinPartitions(FACT_DATE_COLUMN)
        if FACT_DATE_COLUMN in df.columns
        else df
    )


def _register_view(view: str, df: DataFrame) -> DataFrame:
    df.selectExpr(*view_columns(view)).createOrReplaceTempView(view)
    return df.sparkSession.table(view)
