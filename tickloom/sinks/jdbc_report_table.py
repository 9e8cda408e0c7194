"""JDBC sink for the daily report.

Spark's JDBC writer only supports inserts, so the executors write to a staging table in parallel and a
single statement then merges it into the report table inside the database, making the upsert atomic.
The database user therefore needs privileges to create and drop tables.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import extend, is_finite, project
from tickloom.operators.report import REPORT_COLUMNS, REPORT_KEY, REPORT_VALUES
from tickloom.sinks.report_table import REQUIRED_COLUMNS, checked_days
from tickloom.sources import schemas
from tickloom.storage import StoragePath, cached, is_local_mode

JDBC_URL_CONF_KEY = "spark.tickloom.report.jdbcUrl"
MAX_KEY_CHARS = 255

_TEXT_KEYS = ("exchange_code", "session_f")
_PORTABLE_TYPES = {
    "trading_day": "DATE",
    "total_volume_t": "DOUBLE",
    "minutes_cnt": "BIGINT",
    "flash_minutes_cnt": "BIGINT",
    "flash_share": "DOUBLE",
    "median_range": "DOUBLE",
}


class MySqlDialect:
    """MySQL 8 dialect. The binary collation distinguishes keys that differ only in case or trailing spaces."""

    types = {
        **dict.fromkeys(_TEXT_KEYS, "VARCHAR(255) COLLATE utf8mb4_0900_bin"),
        **_PORTABLE_TYPES,
        "digest_state": "MEDIUMTEXT",
        "updated_at": "TIMESTAMP(6) NULL",
    }
    longest_digest_bytes = 2**24 - 1

    def table_extras(self, col_map: Mapping[str, str]) -> str:
        updated_at_ddl = "updated_at TIMESTAMP(6) NULL DEFAULT CURRENT_TIMESTAMP(6) ON UPDATE CURRENT_TIMESTAMP(6)"
        return f"{updated_at_ddl}, PRIMARY KEY ({', '.join(col_map[name] for name in REPORT_KEY)})"

    def merge(self, table: str, staging: str, col_map: Mapping[str, str]) -> str:
        columns = ", ".join(col_map[name] for name in REPORT_COLUMNS)
        updates = ", ".join(
            f"{table}.{col_map[name]} = s.{col_map[name]}" for name in REPORT_VALUES
        )
        return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} s ON DUPLICATE KEY UPDATE {updates}"

    def load(self, table: str, staging: str, col_map: Mapping[str, str]) -> str:
        return f"INSERT INTO {table} ({', '.join(col_map.values())}, updated_at) SELECT * FROM {staging}"

    def same_key(self, table: str, col_map: Mapping[str, str]) -> str:
        return " AND ".join(
            f"{table}.{col_map[name]} = s.{col_map[name]}" for name in REPORT_KEY
        )


class DerbyDialect:
    """Apache Derby dialect. Derby ignores trailing spaces in comparisons, so the primary key includes string lengths.

    Derby also measures length in UTF-16 code units, and a character may take two.
    """

    types = {
        **dict.fromkeys(_TEXT_KEYS, f"VARCHAR({2 * MAX_KEY_CHARS})"),
        **_PORTABLE_TYPES,
        "digest_state": "VARCHAR(32672)",
        "updated_at": "TIMESTAMP",
    }
    longest_digest_bytes = 32_672

    def table_extras(self, col_map: Mapping[str, str]) -> str:
        key_cols = ", ".join(col_map[name] for name in REPORT_KEY)
        return f"updated_at TIMESTAMP, key_lengths INT NOT NULL, PRIMARY KEY ({key_cols}, key_lengths)"

    def merge(self, table: str, staging: str, col_map: Mapping[str, str]) -> str:
        value_cols = [col_map[name] for name in REPORT_VALUES]
        digest_col = col_map["digest_state"]
        has_changed = " OR ".join(
            f"t.{name} <> s.{name} OR (t.{name} IS NULL) <> (s.{name} IS NULL)"
            for name in value_cols
        )
        updates = ", ".join(f"{name} = s.{name}" for name in value_cols)
        insert_values = ", ".join(f"s.{name}" for name in col_map.values())
        return f"""MERGE INTO {table} t USING {staging} s ON {self.same_key('t', col_map)}
            WHEN MATCHED AND ({has_changed} OR LENGTH(t.{digest_col}) <> LENGTH(s.{digest_col}))
                THEN UPDATE SET {updates}, updated_at = CURRENT_TIMESTAMP
            WHEN NOT MATCHED THEN INSERT ({', '.join(col_map.values())}, updated_at, key_lengths)
                VALUES ({insert_values}, CURRENT_TIMESTAMP, {self._key_lengths(col_map)})"""

    def load(self, table: str, staging: str, col_map: Mapping[str, str]) -> str:
        columns = f"{', '.join(col_map.values())}, updated_at, key_lengths"
        return f"INSERT INTO {table} ({columns}) SELECT s.*, {self._key_lengths(col_map)} FROM {staging} s"

    def same_key(self, table: str, col_map: Mapping[str, str]) -> str:
        keys_match = " AND ".join(
            f"{table}.{col_map[name]} = s.{col_map[name]}" for name in REPORT_KEY
        )
        return f"{keys_match} AND {table}.key_lengths = {self._key_lengths(col_map)}"

    def _key_lengths(self, col_map: Mapping[str, str]) -> str:
        return f"LENGTH(s.{col_map['exchange_code']}) * 512 + LENGTH(s.{col_map['session_f']})"


_DIALECTS = {"jdbc:mysql": MySqlDialect(), "jdbc:derby": DerbyDialect()}


class JdbcReportTable:
    """A report table in the database at a JDBC ``url``, created if it does not exist.

    ``options`` are passed to Spark's JDBC source and include the credentials. For an existing table,
    ``column_names`` maps report columns to database columns, and ``max_key_chars`` is the width of its
    string key columns. Rows that the table cannot store are written unmodified to ``quarantine_path``
    and do not fail the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        quarantine_path: str,
        options: Mapping[str, str] | None = None,
        column_names: Mapping[str, str] | None = None,
        max_connections: int = 8,
        max_key_chars: int = MAX_KEY_CHARS,
    ) -> None:
        scheme = ":".join(url.split(":")[:2])
        if scheme not in _DIALECTS:
            raise ValueError(
                f"no upsert is known for {scheme}; use one of {sorted(_DIALECTS)}"
            )
        self._spark = spark
        self._dialect = _DIALECTS[scheme]
        self._table = _validate_identifier(table)
        self._names = {
            name: _validate_identifier((column_names or {}).get(name, name))
            for name in REPORT_COLUMNS
        }
        self._options = {**(options or {}), "url": url, "dbtable": table}
        self._max_connections = max_connections
        self._max_key_chars = min(max_key_chars, MAX_KEY_CHARS)
        self._quarantine_path = quarantine_path

    def load(self, df: DataFrame) -> None:
        """Bulk-insert the rows of an existing table, preserving ``updated_at``. Fails on a duplicate key."""
        self._apply(
            df,
            "updated_at",
            lambda staging: [self._dialect.load(self._table, staging, self._names)],
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows by key; ``updated_at`` is set only for new or changed rows."""
        self.replace_days(df, [])

    def replace_days(self, df: DataFrame, days: Sequence[str]) -> None:
        """Upsert ``df`` and delete all other rows for ``days`` in a single transaction."""
        date_literals = ", ".join(
            f"'{day}'" for day in days if re.fullmatch(r"[1-9]\d{3}-\d\d-\d\d", day)
        )

        def build_statements(staging: str) -> list[str]:
            table, col_map = self._table, self._names
            is_stale = f"NOT EXISTS (SELECT 1 FROM {staging} s WHERE {self._dialect.same_key(table, col_map)})"
            delete_sql = f"DELETE FROM {table} WHERE {col_map['trading_day']} IN ({date_literals}) AND {is_stale}"
            return [
                self._dialect.merge(table, staging, col_map),
                *([delete_sql] if date_literals else []),
            ]

        self._apply(df, "timestamp(NULL)", build_statements)

    def read(self) -> DataFrame:
        with self._connection():
            df = self._spark.read.format("jdbc").options(**self._options).load()
        return project(df, **self._names, updated_at="updated_at")

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined rows with their rejection ``reason``."""
        StoragePath(self._spark, self._quarantine_path).make_folder()
        return (
            self._spark.read.schema(f"{schemas.REPORT}, reason STRING")
            .parquet(self._quarantine_path)
            .distinct()
        )

    def _apply(
        self,
        df: DataFrame,
        updated_at_expr: str,
        build_statements: Callable[[str], list[str]],
    ) -> None:
        """Quarantine invalid rows, stage the valid ones, and run the statements in a single transaction."""
        with cached(df), self._connection() as connection:
            checked_days(df)
            validated_df = extend(df, reason=self._reason_not_to_fit())
            rejected_df = validated_df.filter("reason IS NOT NULL").select(
                *REPORT_COLUMNS, "reason"
            )
            if not rejected_df.isEmpty():
                rejected_df.write.mode("append").parquet(self._quarantine_path)
            renames = {db_name: name for name, db_name in self._names.items()}
            valid_df = project(
                validated_df.filter("reason IS NULL"),
                **renames,
                updated_at=updated_at_expr,
            )
            staging = f"staged_{uuid.uuid4().hex}"
            updated_at_type = self._dialect.types["updated_at"]
            _execute_transaction(
                connection,
                f"CREATE TABLE {staging} ({self._column_definitions()}, updated_at {updated_at_type})",
            )
            try:
                options = {
                    **self._options,
                    "dbtable": staging,
                    "numPartitions": self._max_connections,
                }
                valid_df.write.format("jdbc").options(**options).mode("append").save()
                _execute_transaction(connection, *build_statements(staging))
            finally:
                _execute_transaction(connection, f"DROP TABLE {staging}")

    def _reason_not_to_fit(self) -> str:
        all_finite = " AND ".join(
            is_finite(name)
            for name, sql_type in _PORTABLE_TYPES.items()
            if sql_type == "DOUBLE"
        )
        return f"""CASE
            WHEN greatest(length(exchange_code), length(session_f)) > {self._max_key_chars} THEN 'key_too_long'
            WHEN NOT ({all_finite}) THEN 'not_finite'
            WHEN octet_length(digest_state) > {self._dialect.longest_digest_bytes} THEN 'sketch_too_long'
            WHEN year(trading_day) NOT BETWEEN 1000 AND 9999 THEN 'day_out_of_range' END"""

    def _column_definitions(self) -> str:
        return ", ".join(
            f"{db_name} {self._dialect.types[name]}{' NOT NULL' if name in REQUIRED_COLUMNS else ''}"
            for name, db_name in self._names.items()
        )

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        """Yield a JDBC connection, creating the table if it does not exist.

        The connection is opened through Spark so that driver JARs passed to Spark are found.
        """
        jvm = self._spark._jvm
        spark_sql = jvm.org.apache.spark.sql
        options = spark_sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options)
        )
        factory = spark_sql.jdbc.JdbcDialects.get(
            self._options["url"]
        ).createConnectionFactory(options)
        with closing(factory.apply(-1)) as connection:
            if not _table_exists(connection, self._table):
                extra_ddl = self._dialect.table_extras(self._names)
                _execute_transaction(
                    connection,
                    f"CREATE TABLE {self._table} ({self._column_definitions()}, {extra_ddl})",
                )
            yield connection


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to in-memory Derby in local mode only."""
    if configured_url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        return configured_url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an in-process database; name one in {JDBC_URL_CONF_KEY}"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return "jdbc:derby:memory:tickloom;create=true"


def _execute_transaction(connection: Any, *statements: str) -> None:
    """Execute the statements in a single transaction."""
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.setAutoCommit(True)


def _table_exists(connection: Any, table: str) -> bool:
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    with closing(
        metadata.getTables(connection.getCatalog(), connection.getSchema(), name, None)
    ) as result_set:
        return result_set.next()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name
