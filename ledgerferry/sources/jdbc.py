"""JDBC source and sink with range-partitioned reads and batched writes."""

import hashlib
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType, StructType

from ledgerferry.errors import MigrationError
from ledgerferry.functions.text import quote_spark_identifier
from ledgerferry.operators.sketches import integer_quantiles
from ledgerferry.runtime import is_local
from ledgerferry.sources.declarations import Declaration, Declarations, declared_key
from ledgerferry.sources.engines import ENGINES
from ledgerferry.sources.erp import KEY
from ledgerferry.sources.folder import Source

log = logging.getLogger(__name__)

SETTINGS = "spark.ledgerferry.jdbc"
DEFAULT_SLICES = 8
BATCH_ROWS = 5_000
WRITE_ATTEMPTS = 3
_COLUMN_METADATA_FIELDS = (
    "TABLE_NAME",
    "COLUMN_NAME",
    "COLUMN_DEF",
    "IS_NULLABLE",
    "IS_AUTOINCREMENT",
)


class Database(Mapping[str, DataFrame]):
    """A mapping of base table names to DataFrames, usable in place of a data folder.

    `n_slices` limits the number of concurrent connections per table. Each partition is read in a
    separate transaction, so the database must not receive writes during a copy. The password is
    passed separately from the URL so that it never appears in query plans, logs or errors.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        user: str | None = None,
        password: str | None = None,
        n_slices: int = DEFAULT_SLICES,
    ):
        scheme = url.removeprefix("jdbc:").partition(":")[0]
        if scheme not in ENGINES:
            raise ValueError(
                f"the URL must start with jdbc: and one of {', '.join(ENGINES)}"
            )
        self.spark = spark
        self._url = url
        self._engine = ENGINES[scheme]
        self._n_slices = n_slices
        credentials = {"user": user, "password": password}
        self._login = {
            name: value for name, value in credentials.items() if value is not None
        }
        if not spark._jvm.java.time.ZoneId.systemDefault().getRules().isFixedOffset():
            log.warning(
                "JDBC shifts times around clock changes; run with -Duser.timezone=UTC"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str) -> "Database":
        """Connect with the session's `spark.ledgerferry.jdbc.user`, `.password` and `.slices`."""
        user, password, n_slices = (
            spark.conf.get(f"{SETTINGS}.{name}", None)
            for name in ("user", "password", "slices")
        )
        return cls(spark, url, user, password, int(n_slices or DEFAULT_SLICES))

    def __iter__(self) -> Iterator[str]:
        return iter(self._table_names())

    def __len__(self) -> int:
        return len(self._table_names())

    def __contains__(self, table: object) -> bool:
        return table in self._table_names()

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(table)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        """Read a table in roughly equal partitions that cover every row exactly once.

        Partitions are ranges of the generated key, or else of the first integer column that is not
        too skewed. If neither is suitable, fall back to hash partitioning if the engine supports it.
        """
        quoted_table = self._engine.name(table)
        df = self._reader().jdbc(self._url, quoted_table)
        predicates = self._slices(quoted_table, df.schema) if self._n_slices > 1 else []
        return (
            self._reader().jdbc(self._url, quoted_table, predicates=predicates)
            if predicates
            else df
        )

    def write(
        self, df: DataFrame, table: str, declarations: Declarations | None = None
    ) -> int:
        """Drop and recreate the table, load it in batches, and return the row count.

        A declared key auto-increments from the highest loaded value. Without one, the preferred
        partition column is indexed. Spark retries a task that is lost just after it commits,
        causing duplicate rows or a key violation. In that case the table is reloaded from scratch.
        """
        quoted_table = self._engine.name(table)
        key = declared_key(declarations or {}, df.columns)
        key_col = quote_spark_identifier(key) if key else lit(0)
        expected_count, max_key = df.agg(F.count("*"), F.max(key_col)).first()
        next_key = max(int(max_key or 0), 0) + 1
        ddl = self._engine.create_table(table, df.schema, declarations, next_key)
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            self.drop(table)
            self.execute(ddl)
            try:
                self._append(df, table, expected_count)
                break
            except MigrationError:
                if attempt == WRITE_ATTEMPTS:
                    raise
        if not key and (int_columns := _integer_columns(df.schema)):
            index = f"by_key_{uuid.uuid4().hex}"
            self.execute(
                f"CREATE INDEX {index} ON {quoted_table} ({self._engine.name(int_columns[0])})"
            )
        return expected_count

    def drop(self, table: str) -> None:
        if table in self:
            self.execute(f"DROP TABLE {self._engine.name(table)}")

    def rename(self, renames: list[tuple[str, str]]) -> None:
        """Rename tables in order, atomically. If one rename fails, readers see none of them."""
        self.execute(*self._engine.renames(renames))

    def execute(self, *statements: str) -> None:
        """Run statements that return no rows in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def count(self, table: str) -> int:
        return int(self._ask(f"SELECT COUNT(*) FROM {self._engine.name(table)}")[0][0])

    def count_nulls(self, table: str) -> int:
        """Count nulls across all columns, pushing the aggregation down to the database."""
        count_exprs = [
            f"COUNT(CASE WHEN {self._engine.name(column)} IS NULL THEN 1 END)"
            for column in self.declarations(table)
        ]
        [row] = self._ask(
            f"SELECT {', '.join(count_exprs)} FROM {self._engine.name(table)}"
        )
        return sum(map(int, row))

    def next_key(self, table: str, key: str) -> int:
        return int(self._ask(self._engine.next_key(table, key))[0][0] or 1)

    def declarations(self, table: str) -> dict[str, Declaration]:
        """Return a table's column declarations from the database catalog, in column order."""
        columns, primary_keys = {}, set()
        with closing(self._connect()) as connection:
            table_ref = connection.getCatalog(), connection.getSchema(), table
            result_set = connection.getMetaData().getPrimaryKeys(*table_ref)
            while result_set.next():
                primary_keys.add(result_set.getString("COLUMN_NAME"))
            # getColumns treats the table name as a LIKE pattern, so other tables may match too.
            result_set = connection.getMetaData().getColumns(*table_ref, None)
            while result_set.next():
                table_name, column, default, nullable, auto_increment = map(
                    result_set.getString, _COLUMN_METADATA_FIELDS
                )
                if table_name == table:
                    is_key = auto_increment == "YES" and column in primary_keys
                    default = None if auto_increment == "YES" else default
                    columns[column] = Declaration(nullable == "NO", default, is_key)
        return columns

    def _append(self, df: DataFrame, table: str, expected_count: int) -> None:
        options = {
            **self._login,
            "batchsize": BATCH_ROWS,
            "numPartitions": self._n_slices,
        }
        try:
            df.write.options(**options).jdbc(
                self._url, self._engine.name(table), mode="append"
            )
        except (PySparkException, Py4JJavaError) as error:
            raise MigrationError(f"table {table} did not take its rows") from error
        if self.count(table) != expected_count:
            raise MigrationError(
                f"table {table} does not hold the {expected_count} rows loaded into it"
            )

    def _table_names(self) -> list[str]:
        return sorted(name for (name,) in self._ask(self._engine.tables_query))

    def _slices(self, table: str, schema: StructType) -> list[str]:
        best_predicates = []
        for column in map(self._engine.name, _integer_columns(schema)):
            if bounds := self._cuts(table, column):
                best_predicates = max(
                    best_predicates, slice_predicates(column, bounds), key=len
                )
            if len(best_predicates) == self._n_slices:
                return best_predicates
        if not self._engine.row_hash:
            return best_predicates
        columns = ", ".join(map(self._engine.name, schema.names))
        hash_expr = self._engine.row_hash.format(columns=columns)
        return [
            f"MOD({hash_expr}, {self._n_slices}) = {bucket}"
            for bucket in range(self._n_slices)
        ]

    def _cuts(self, table: str, key: str) -> list[int]:
        """Return key quantiles below the maximum as partition bounds, scanning only that column."""
        [min_max] = self._ask(f"SELECT MIN({key}), MAX({key}) FROM {table}")
        if len(set(min_max)) == 1:
            return []
        low, high = map(int, min_max)
        fractions = [n / self._n_slices for n in range(1, self._n_slices)]
        predicates = slice_predicates(
            "k", sorted({low + int((high - low) * p) for p in fractions})
        )
        key_subquery = f"(SELECT {key} AS k FROM {table}) t"
        keys_df = self._reader().jdbc(self._url, key_subquery, predicates=predicates)
        return sorted(
            set(keys_df.select(integer_quantiles("k", fractions)).first()[0]) - {high}
        )

    def _ask(self, query: str) -> list[tuple[str | None, ...]]:
        """Run a catalog or aggregate query with a small result and return its values as strings."""
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getString, column_indexes)))
            return rows

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._login)
        return java.sql.DriverManager.getConnection(self._url, properties)

    def _reader(self) -> DataFrameReader:
        options = {**self._login, "fetchsize": BATCH_ROWS, "preferTimestampNTZ": True}
        return self.spark.read.options(**options)


def open_source(spark: SparkSession, source: str) -> Source:
    """Return a `Database` for a JDBC URL. Any other string is treated as a data folder path."""
    return (
        Database.from_settings(spark, source) if source.startswith("jdbc:") else source
    )


def embedded_url(spark: SparkSession, name: str) -> str:
    """Return the URL of an in-memory database for trial runs, visible only to this process."""
    if not is_local(spark):
        raise MigrationError(
            f"executors cannot reach an embedded database; set {SETTINGS}.url"
        )
    # Prevent Derby from writing a log file to the working directory.
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{hashlib.sha256(name.encode()).hexdigest()[:16]};create=true"


def slice_predicates(column: str, bounds: list[int]) -> list[str]:
    """Build predicates that assign each row to exactly one partition, given ascending bounds."""
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *[f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)],
        f"{column} > {bounds[-1]}",
    ]


def _integer_columns(schema: StructType) -> list[str]:
    """Return the integer column names: the generated key first, then the rest in schema order."""
    int_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    return sorted(int_columns, key=lambda name: name != KEY)
