"""Profile, clean, load and analyse fossil occurrence records with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from bonebed.fossils.inputs import read_clean_files, read_star_tables
from bonebed.fossils.star import STAR
from bonebed.jobs import discover_batch_jobs, discover_streaming_jobs
from bonebed.operators.cleaning import MissingColumnsError
from bonebed.operators.constraints import ConstraintError
from bonebed.plans.loading import open_warehouse, run_star_load
from bonebed.plans.server import run_database_load, set_up_database
from bonebed.session import build_session
from bonebed.sources.catalog import register_views
from bonebed.sources.csv_files import write_csv
from bonebed.sources.database import URL_SETTING, Database, create_table_sql
from bonebed.sources.outputs import superseded_outputs, write_table


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bonebed").setLevel(logging.INFO)
    try:
        options.action(options)
    except (
        AnalysisException,
        ConstraintError,
        FileExistsError,
        MissingColumnsError,
    ) as error:
        raise SystemExit(f"bonebed: {error}") from error


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs and reports."""
    for name, job in sorted(discover_batch_jobs().items()):
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job or report on a data directory."""
    job = discover_batch_jobs()[options.job]
    job_kwargs = {
        name: value
        for name in ("target", "database", "url")
        if (value := getattr(options, name))
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} takes no --{min(unsupported)}; use --output to keep its result"
        )
    _output_result(job(_create_session(options), options.data, **job_kwargs), options)


def _list_expired(options: argparse.Namespace) -> None:
    """List superseded outputs and unused warehouse directories. Nothing is deleted."""
    spark = _create_session(options)
    unused_dirs = open_warehouse(spark, options.folder).unused_folders(options.keep)
    for path in (
        *superseded_outputs(spark, options.folder, options.keep),
        *unused_dirs,
    ):
        print(path)


def _load_warehouse(options: argparse.Namespace) -> None:
    """Rebuild a warehouse from clean files, or resume an interrupted rebuild."""
    run_star_load(_create_session(options), options.clean, options.warehouse)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL query against the five star schema tables."""
    spark = _create_session(options)
    register_views(read_star_tables(spark, options.data))
    _output_result(spark.sql(options.query), options)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on an inbox directory, either until all available files are processed or indefinitely."""
    trigger = {"processingTime": options.every} if options.every else None
    discover_streaming_jobs()[options.job](
        _create_session(options), options.inbox, options.target, trigger
    ).awaitTermination()


def _setup_database(options: argparse.Namespace) -> None:
    """Drop and recreate the star schema tables in a database."""
    set_up_database(Database(_create_session(options), options.url))


def _load_database(options: argparse.Namespace) -> None:
    """Load clean files into a database's empty star schema tables."""
    database = Database(
        _create_session(options), options.url, connections=options.connections
    )
    run_database_load(
        read_clean_files(database.spark, options.clean), database, options.target
    )


def _print_database_ddl(options: argparse.Namespace) -> None:
    """Print the CREATE TABLE statements for the star schema."""
    for table in STAR.tables:
        print(f"{create_table_sql(table)};\n")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.order_by:
        sort_keys = [key.partition(":") for key in options.order_by.split(",")]
        df = df.orderBy(
            [
                desc(name) if direction == "desc" else asc_nulls_last(name)
                for name, _, direction in sort_keys
            ]
        )
    if not options.output:
        df.show(options.rows, truncate=False)
    elif options.output.endswith(".csv"):
        write_csv(df, options.output)
    else:
        write_table(df, options.output)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--data", required=True, help="the data folder or warehouse to read"
    )
    result_parser.add_argument(
        "--output",
        help="write the result here: as CSV if the name ends in .csv, or else as Parquet",
    )
    result_parser.add_argument(
        "--order-by",
        metavar="COLUMNS",
        help="sort the result, for example by dataset_type,n:desc",
    )
    result_parser.add_argument(
        "--rows", type=int, default=50, help="without --output, show this many rows"
    )
    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--url", help=f"the JDBC URL; by default the setting {URL_SETTING}"
    )
    clean_parser = argparse.ArgumentParser(add_help=False)
    clean_parser.add_argument(
        "--clean",
        required=True,
        help="the folder with dinos_clean.csv and plants_clean.csv",
    )

    parser = argparse.ArgumentParser(prog="bonebed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)
    run_parser = add_command(
        "run", _run_job, session_parser, result_parser, database_parser
    )
    run_parser.add_argument("job", choices=sorted(discover_batch_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--target", help="the folder for the tables that the job writes"
    )
    run_parser.add_argument("--database", help="the catalog database to publish to")
    expired_parser = add_command("expired", _list_expired, session_parser)
    expired_parser.add_argument("folder", help="a job's target, or a warehouse")
    expired_parser.add_argument(
        "--keep", type=int, default=1, help="how many earlier versions to retain"
    )
    add_command("load", _load_warehouse, session_parser, clean_parser).add_argument(
        "--warehouse", required=True
    )
    add_command("sql", _run_sql, session_parser, result_parser).add_argument("query")
    stream_parser = add_command("stream", _run_stream, session_parser)
    stream_parser.add_argument("job", choices=sorted(discover_streaming_jobs()))
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--target", required=True, help="the folder for the job's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )
    add_command("database-setup", _setup_database, session_parser, database_parser)
    database_load_parser = add_command(
        "database-load", _load_database, session_parser, database_parser, clean_parser
    )
    database_load_parser.add_argument(
        "--target", required=True, help="the folder for rejected rows and the report"
    )
    database_load_parser.add_argument(
        "--connections", type=int, default=8, help="the most connections per table"
    )
    add_command("database-ddl", _print_database_ddl)
    return parser
