"""Expose a star schema to SQL users and BI tools as views or Spark catalog tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from bonebed.schema import Field, Table, quoted
from bonebed.sources.database import sql_literal


def register_views(dataframes: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(name)


def create_tables(
    spark: SparkSession,
    database: str,
    tables: Iterable[Table],
    location: str | None = None,
) -> None:
    """Create the database (at ``location``, if given) and its Parquet tables with column defaults, if missing."""
    location_clause = f"LOCATION {json.dumps(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")
    for table in tables:
        name = f"{quoted(database)}.{quoted(table.name)}"
        columns = ", ".join(map(_column_ddl, table.fields))
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
            if table.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause}"
        )


def refresh_table(df: DataFrame, database: str, table: Table) -> DataFrame:
    """Overwrite a catalog table with ``df`` and return the refreshed table."""
    spark = df.sparkSession
    name = f"{quoted(database)}.{quoted(table.name)}"
    df.select(spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name).select(table.columns)


def _column_ddl(field: Field) -> str:
    default_clause = (
        "" if field.default is None else f" DEFAULT {sql_literal(field.default)}"
    )
    return f"{quoted(field.name)} {field.type}{default_clause}"
