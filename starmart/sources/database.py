"""Tables in a relational database, read and written in parallel over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.schema import MAX_TEXT_LENGTH
from starmart.sources.scratch import checkpoint

SETTING_PREFIX = "spark.starmart.jdbc."

_WRITE_ATTEMPTS = 3
_log = logging.getLogger(__name__)

# Derby reports the index backing a unique constraint as non-unique if its columns are nullable.
_DERBY_UNIQUE_INDEXES = """
SELECT conglomeratename FROM sys.sysconstraints JOIN sys.syskeys USING (constraintid)
    JOIN sys.sysconglomerates USING (conglomerateid) WHERE type = 'U'
"""


class _Column(NamedTuple):
    """Column metadata reported by the database."""

    name: str
    identifier: str
    type_name: str
    size: int


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``, with Spark JDBC ``options`` such as ``user`` and ``password``.

    ``names`` maps logical table and column names to their database names where they differ.
    Database column names are matched case-insensitively.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    names: Mapping[str, str] = field(default_factory=dict, repr=False)

    def exists(self, table: str) -> bool:
        with self._connect() as connection:
            try:
                connection.createStatement().executeQuery(self._no_rows(table))
            except Py4JJavaError:
                return False
        return True

    def read(self, table: str, id_column: str) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on its integer ``id_column``."""
        columns = self._columns(table)
        key = columns[id_column.lower()]
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT min({key.identifier}), max({key.identifier}) FROM {self._name(table)}"
            )
            result_set.next()
            bounds = result_set.getLong(1), result_set.getLong(2)
        reader = self.spark.read.options(**self._properties())
        df = reader.jdbc(
            self.url, self._name(table), key.name, *bounds, self.connections
        )
        return df.toDF(*columns)

    def create(
        self,
        table: str,
        template_df: DataFrame,
        id_column: str,
        generate_from: int | None = None,
    ) -> None:
        """Create ``table`` with the columns of ``template_df`` and a primary key, unless it exists.

        If ``generate_from`` is set, ``id_column`` is an identity column starting at that value.
        """
        if self.exists(table):
            return
        types = self._column_types(template_df)
        if generate_from is not None:
            types[
                id_column
            ] += f" GENERATED BY DEFAULT AS IDENTITY (START WITH {generate_from:d})"
        types[id_column] += " NOT NULL PRIMARY KEY"
        columns = ", ".join(
            f"{self._quote(self._name(col))} {ddl}" for col, ddl in types.items()
        )
        self._execute(f"CREATE TABLE {self._name(table)} ({columns})")

    def append(self, table: str, df: DataFrame) -> None:
        """Insert ``df`` atomically, matching columns by name."""
        indexed_df = checkpoint(
            df.withColumn("starmart_row", F.monotonically_increasing_id())
        )
        if not indexed_df.isEmpty():
            with self._staged(indexed_df, "starmart_row") as staging:
                self._execute(self._insert_statement(table, staging, df.columns))

    def append_missing(self, table: str, df: DataFrame, id_column: str) -> None:
        """Insert only rows whose ID is not in the table yet, so the write is idempotent."""
        if any(isinstance(col.dataType, StringType) for col in df.schema):
            # Spark binds null strings as CLOBs, which some databases reject for VARCHAR columns.
            self.append(table, self._missing(table, df, id_column))
        else:
            self._fill(table, df, id_column)

    def sync(self, table: str, df: DataFrame, id_column: str) -> DataFrame:
        """Upsert ``df`` into ``table`` atomically.

        Changes are detected in Spark, and only new or changed rows are sent. Returns their IDs
        with a ``sync_action`` of "inserted" or "updated".
        """
        columns = [name for name in df.columns if name != id_column]
        target = self.read(table, id_column).select(
            id_column, F.struct(*columns).alias("_stored")
        )
        changes_df = checkpoint(
            df.join(target, id_column, "left")
            .filter(~F.struct(*columns).eqNullSafe(F.col("_stored")))
            .select(*df.columns, F.expr("int(_stored IS NULL) AS is_new"))
        )
        if not changes_df.isEmpty():
            with self._staged(changes_df, id_column) as staging:
                is_new = self._quote("is_new")
                staged_id = self._quote(self._name(id_column))
                name = self._name(table)
                key = self._columns(table)[id_column.lower()].identifier
                match_clause = f"FROM {staging} s WHERE s.{staged_id} = {name}.{key}"
                assignments = ", ".join(
                    f"{column} = (SELECT {expr} {match_clause})"
                    for column, expr in self._staged_values(
                        table, staging, columns
                    ).items()
                )
                self._execute(
                    f"UPDATE {name} SET {assignments} "
                    f"WHERE {key} IN (SELECT {staged_id} FROM {staging} WHERE {is_new} = 0)",
                    f"{self._insert_statement(table, staging, df.columns)} WHERE {is_new} = 1",
                )
        action = F.expr("IF(is_new = 1, 'inserted', 'updated') AS sync_action")
        return changes_df.select(id_column, action)

    def declare_key(
        self, table: str, key: Sequence[str], parent_table: str | None = None
    ) -> None:
        """Add a unique constraint, or a foreign key to the primary key of ``parent_table``.

        If the database rejects the constraint, the error is logged instead of raised.
        """
        columns = self._columns(table)
        column_list = ", ".join(columns[name].identifier for name in key)
        clause = f"UNIQUE ({column_list})"
        if parent_table:
            clause = (
                f"FOREIGN KEY ({column_list}) REFERENCES {self._name(parent_table)}"
            )
        try:
            self._execute(f"ALTER TABLE {self._name(table)} ADD {clause}")
        except Py4JJavaError as exc:
            _log.warning(
                "%s refused %s: %s", table, clause, exc.java_exception.getMessage()
            )

    def enforced_keys(self, table: str, foreign: bool = False) -> set[frozenset[str]]:
        """Return the column set of each unique (or ``foreign``) key in the database catalog."""
        logical_names = {
            column.name: name for name, column in self._columns(table).items()
        }
        keys: dict[str, set[str]] = {}
        with self._connect() as connection:
            catalog = connection.getMetaData()
            name = self._name(table)
            normalized_name = (
                name.upper() if catalog.storesUpperCaseIdentifiers() else name.lower()
            )
            schema, _, table_name = normalized_name.rpartition(".")
            table_ref = None, schema or connection.getSchema(), table_name
            if foreign:
                rows = _fetch_string_rows(
                    catalog.getImportedKeys(*table_ref), "FK_NAME", "FKCOLUMN_NAME"
                )
            else:
                rows = _get_unique_index_columns(connection, table_ref)
            for key, column in rows:
                keys.setdefault(key, set()).add(logical_names.get(column, column))
        return set(map(frozenset, keys.values()))

    @contextmanager
    def _staged(self, df: DataFrame, id_column: str) -> Iterator[str]:
        """Load ``df`` into a staging table in parallel, yield its name and drop it on exit."""
        staging = f"starmart_{uuid4().hex[:20]}"
        # Spark picks the dialect's column types and declares non-nullable columns NOT NULL.
        empty_df = df.limit(0).withColumn(id_column, F.lit(0).cast("long"))
        empty_df.toDF(*map(self._name, df.columns)).write.jdbc(
            self.url, staging, "error", self._properties()
        )
        try:
            key = self._quote(self._name(id_column))
            self._execute(f"ALTER TABLE {staging} ADD PRIMARY KEY ({key})")
            self._fill(staging, df, id_column)
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _fill(self, table: str, df: DataFrame, id_column: str) -> None:
        """Insert the missing rows over parallel connections that commit independently.

        If an executor is lost just after committing, the retried task violates the primary key
        and fails the write. The missing rows are then recomputed and the write is retried.
        """
        for attempt in range(1, _WRITE_ATTEMPTS + 1):
            # Each connection inserts into its own range of the primary key index, in sorted order.
            missing_df = checkpoint(
                self._missing(table, df, id_column)
                .repartitionByRange(self.connections, id_column)
                .sortWithinPartitions(id_column)
            )
            try:
                return self._write(table, missing_df)
            except (Py4JJavaError, PySparkException):
                if attempt == _WRITE_ATTEMPTS:
                    raise
                _log.warning("writing %s failed; trying the missing rows again", table)

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.toDF(*map(self._name, df.columns)).write
        writer.jdbc(self.url, self._name(table), "append", self._properties())

    def _missing(self, table: str, df: DataFrame, id_column: str) -> DataFrame:
        return df.join(
            self.read(table, id_column).select(id_column), id_column, "left_anti"
        )

    def _insert_statement(
        self, table: str, staging: str, columns: Sequence[str]
    ) -> str:
        exprs = self._staged_values(table, staging, columns)
        targets = ", ".join(exprs)
        sources = ", ".join(exprs.values())
        return f"INSERT INTO {self._name(table)} ({targets}) SELECT {sources} FROM {staging} s"

    def _staged_values(
        self, table: str, staging: str, columns: Sequence[str]
    ) -> dict[str, str]:
        """Map each target column to its SQL expression over the staging table, aliased as ``s``."""
        targets = self._columns(table)
        sources = self._columns(staging)
        exprs = {}
        for name in map(str.lower, columns):
            target = targets[name]
            expr = f"s.{sources[name].identifier}"
            if sources[name].type_name == "CLOB" != target.type_name:
                # Cast one character wider so that oversized strings are rejected, not truncated.
                expr = f"CAST({expr} AS VARCHAR({target.size + 1}))"
            exprs[target.identifier] = expr
        return exprs

    def _columns(self, table: str) -> dict[str, _Column]:
        """Return the table's column metadata, keyed by lowercase logical name."""
        aliases = {
            physical.lower(): logical for logical, physical in self.names.items()
        }
        with self._connect() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(self._no_rows(table))
                .getMetaData()
            )
            column_info = [
                (
                    metadata.getColumnName(i),
                    metadata.getColumnTypeName(i),
                    metadata.getPrecision(i),
                )
                for i in range(1, metadata.getColumnCount() + 1)
            ]
        return {
            aliases.get(name.lower(), name.lower()): _Column(
                name, self._quote(name), db_type, size
            )
            for name, db_type, size in column_info
        }

    def _column_types(self, df: DataFrame) -> dict[str, str]:
        """Map columns to dialect types, using VARCHAR for strings since a CLOB cannot be a key."""
        jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        types = {
            col.name(): jdbc.getJdbcType(
                col.dataType(), self._dialect
            ).databaseTypeDefinition()
            for col in df._jdf.schema().fields()
        }
        if string_cols := [
            col.name for col in df.schema if isinstance(col.dataType, StringType)
        ]:
            max_lengths = df.select(
                *(F.max(F.length(name)) for name in string_cols)
            ).first()
            # Some databases measure length in UTF-16 code units, and a character may need two.
            for name, length in zip(string_cols, max_lengths, strict=True):
                types[name] = f"VARCHAR({2 * max(length or 0, MAX_TEXT_LENGTH)})"
        return types

    def _execute(self, *statements: str) -> None:
        """Run ``statements`` in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _name(self, name: str) -> str:
        return self.names.get(name, name)

    def _no_rows(self, table: str) -> str:
        return f"SELECT * FROM {self._name(table)} WHERE 1 = 0"

    def _quote(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    @cached_property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _properties(self) -> dict[str, str]:
        return {"batchsize": "10000", "fetchsize": "10000", **self.options}

    def _connect(self) -> closing:
        jvm = self.spark._jvm
        if class_name := self.options.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                class_name
            )
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.starmart.jdbc.*``, or None if no URL is set."""
    options = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if "url" not in options:
        return None
    connections = int(options.pop("connections", Database.connections))
    return Database(spark, options.pop("url"), options, connections)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database and drop it on exit.

    The database is embedded in the driver JVM, so it only works in local mode.
    """
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:starmart_{uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def configured_or_temporary_database(
    spark: SparkSession,
) -> AbstractContextManager[Database]:
    """Return a context manager for the configured database, falling back to ``trial_database``."""
    database = get_configured_database(spark)
    return nullcontext(database) if database else trial_database(spark)


def _get_unique_index_columns(connection, table_ref: tuple) -> list[tuple]:
    catalog, derby_indexes = connection.getMetaData(), []
    if catalog.getDatabaseProductName() == "Apache Derby":
        result_set = connection.createStatement().executeQuery(_DERBY_UNIQUE_INDEXES)
        derby_indexes = [
            index for (index,) in _fetch_string_rows(result_set, "conglomeratename")
        ]

    def get_columns(only_unique: bool) -> list[tuple]:
        return _fetch_string_rows(
            catalog.getIndexInfo(*table_ref, only_unique, True),
            "INDEX_NAME",
            "COLUMN_NAME",
        )

    return get_columns(True) + [
        row for row in get_columns(False) if row[0] in derby_indexes
    ]


def _fetch_string_rows(result_set, *columns: str) -> list[tuple]:
    rows = []
    while result_set.next():
        rows.append(tuple(map(result_set.getString, columns)))
    return rows
