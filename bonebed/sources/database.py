"""Load tables into a relational database over JDBC.

The DDL is standard SQL. The database's JDBC driver jar must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from bonebed.schema import Field, Table
from bonebed.session import is_single_process
from bonebed.sources import files
from bonebed.sources.scratch import materialize, new_output_folder

URL_SETTING = "spark.bonebed.jdbc.url"
BATCH_ROWS = 1_000


class Database:
    """A JDBC database. ``url`` defaults to the session config, and ``connections`` caps concurrent tasks per table."""

    def __init__(
        self,
        spark: SparkSession,
        url: str | None = None,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url or spark.conf.get(URL_SETTING, None)
        self.properties = dict(properties or {})
        self.connections = connections
        if not self.url:
            raise ValueError(
                f"no connection URL was given: pass one, or set {URL_SETTING}"
            )

    def recreate_tables(self, tables: Sequence[Table]) -> None:
        """Drop the tables if they exist, and recreate them with their constraints and defaults."""
        with self._statement() as statement:
            for table in reversed(tables):
                if _has_table(statement, table.name):
                    statement.executeUpdate(f"DROP TABLE {table.name}")
            for table in tables:
                statement.executeUpdate(
                    create_table_sql(
                        table, utf16_lengths=self.url.startswith("jdbc:derby:")
                    )
                )

    def require_empty(self, tables: Sequence[Table]) -> None:
        """Raise an error unless all the tables exist and are empty."""
        with self._statement() as statement:
            statement.setMaxRows(1)
            for table in tables:
                if not _has_table(statement, table.name):
                    raise RuntimeError(
                        f"table {table.name} does not exist: run the setup step first"
                    )
                if statement.executeQuery(f"SELECT 1 FROM {table.name}").next():
                    raise RuntimeError(
                        f"table {table.name} already holds rows: run the setup step first"
                    )

    def append(self, table: Table, df: DataFrame) -> None:
        """Insert rows in batches. Each task commits independently, so a failure can leave a partial write.

        If a task is lost just after committing, Spark retries it and hits a primary key violation. A failed insert
        is therefore retried with only the missing rows, as long as their count keeps decreasing. A key that already
        exists with different values still raises an error.
        """
        pending_df, pending_count = df, None
        while True:
            writer = pending_df.write.options(
                batchsize=BATCH_ROWS, numPartitions=self.connections
            )
            try:
                return writer.jdbc(
                    self.url, table.name, mode="append", properties=self.properties
                )
            except (Py4JJavaError, PySparkException):
                pending_df = materialize(
                    df.subtract(self.read(table).select(df.columns))
                )
                previous_count, pending_count = pending_count, pending_df.count()
                if pending_count == previous_count:
                    raise

    def even_cuts(self, df: DataFrame, key: str) -> list[int]:
        """Return approximate quantiles of ``key`` that partition the rows evenly across the connections."""
        fractions = [
            index / self.connections for index in range(1, self.connections + 1)
        ]
        return df.agg(percentile_approx(key, fractions, 100)).first()[0] or []

    def read(
        self, table: Table, upper_bounds: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table in parallel by key range, split at ``upper_bounds`` or, by default, into equal-width ranges."""
        if upper_bounds is None:
            with self._statement() as statement:
                result_set = statement.executeQuery(
                    f"SELECT MIN({table.key}), MAX({table.key}) FROM {table.name}"
                )
                result_set.next()
                min_key = result_set.getLong(1)
                max_key = result_set.getLong(2)
            upper_bounds = [
                min_key + (max_key - min_key) * index // self.connections
                for index in range(1, self.connections)
            ]
        upper_bounds = sorted(set(upper_bounds))
        lower_predicates = [
            "1 = 1",
            *[f"{table.key} > {bound}" for bound in upper_bounds],
        ]
        upper_predicates = [
            *[f"{table.key} <= {bound}" for bound in upper_bounds],
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=self.properties
        )
        return df.toDF(*[name.lower() for name in df.columns]).select(table.columns)

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database. Derby ships with Spark and opens no port.

    The database is only visible within its own process, so this requires local mode.
    """
    if not is_single_process(spark):
        raise ValueError(
            "executors cannot reach an embedded database: load one with a URL instead"
        )
    scheme, _, folder = files.qualify_path(
        spark, new_output_folder(spark, "database")
    ).partition(":")
    location = folder if scheme == "file" else f"memory:{folder.rpartition('/')[2]}"
    return f"jdbc:derby:{location};create=true"


def create_table_sql(table: Table, utf16_lengths: bool = False) -> str:
    """Build the CREATE TABLE statement.

    ``utf16_lengths`` doubles VARCHAR lengths for databases that count UTF-16 code units, as some code points need two.
    """

    def build_column_ddl(field: Field) -> str:
        if field.type == "string":
            length = field.max_length or max(map(len, field.allowed))
            parts = [field.name, f"VARCHAR({2 * length if utf16_lengths else length})"]
        else:
            parts = [field.name, (field.server_type or field.type).upper()]
        if field.default is not None:
            parts.append(f"DEFAULT {sql_literal(field.default)}")
        if field.required:
            parts.append("NOT NULL")
        return " ".join(parts)

    lines = [*map(build_column_ddl, table.fields), f"PRIMARY KEY ({table.key})"]
    for field in table.fields:
        if field.allowed:
            lines.append(
                f"CHECK ({field.name} IN ({', '.join(map(sql_literal, field.allowed))}))"
            )
        if field.references:
            lines.append(
                f"FOREIGN KEY ({field.name}) REFERENCES {field.references} ({field.name})"
            )
    return f"CREATE TABLE {table.name} (\n    " + ",\n    ".join(lines) + "\n)"


def sql_literal(value: str | bool) -> str:
    return (
        str(value).upper()
        if isinstance(value, bool)
        else "'" + value.replace("'", "''") + "'"
    )


def _has_table(statement, name: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(
            connection.getCatalog(), connection.getSchema(), stored_name, None
        )
    ) as matches:
        while matches.next():
            if matches.getString("TABLE_NAME") == stored_name:
                return True
    return False
