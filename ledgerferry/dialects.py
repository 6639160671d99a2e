"""Supported database engines and migration directions."""

from enum import StrEnum

DEFAULT_PREFIX = "llx_"


class Dialect(StrEnum):
    """A database engine. Values match the catalog's `engine` column."""

    MYSQL = "mysql"
    PGSQL = "pgsql"


class Direction(StrEnum):
    """The source and target engines of a migration."""

    MYSQL_TO_PGSQL = "mysql2pg"
    PGSQL_TO_MYSQL = "pg2mysql"

    @property
    def source(self) -> Dialect:
        return Dialect.MYSQL if self is Direction.MYSQL_TO_PGSQL else Dialect.PGSQL

    @property
    def target(self) -> Dialect:
        return Dialect.PGSQL if self is Direction.MYSQL_TO_PGSQL else Dialect.MYSQL
