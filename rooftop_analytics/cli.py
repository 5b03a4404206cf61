"""Rooftop solar estimates on Spark: run a job or a ready-made query."""

import argparse
import ast
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics import schemas
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION, MAX_PRECISION
from rooftop_analytics.functions.places import FIRST_YEAR, LAST_YEAR
from rooftop_analytics.operators import irradiance, market
from rooftop_analytics.plans import ingest, publish, refresh, stored_estimates
from rooftop_analytics.queries.catalog import QUERIES
from rooftop_analytics.session import build_session
from rooftop_analytics.sinks import database, parquet
from rooftop_analytics.sources.tables import InputTables, read_parquet

# Maps each JDBC credential option to the environment variable it is read from.
CREDENTIAL_VARIABLES = {
    "user": "ROOFTOP_JDBC_USER",
    "password": "ROOFTOP_JDBC_PASSWORD",
}

EXIT_YEAR_FAILED_CHECK = 3


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.run(spark or build_session(args.master), args)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    report = ingest.ingest_years(
        _build_irradiance_source(spark, args),
        args.first_year,
        args.last_year,
        args.output,
        args.fields,
        args.mode,
    )
    print(f"ingested the years {report.years}")
    return EXIT_YEAR_FAILED_CHECK if report.failure else 0


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    report = publish.publish_years(
        args.surveys,
        args.irradiance,
        _zip_points(spark, args),
        args.first_year,
        args.last_year,
        _build_database(args),
        args.table,
        args.precision,
        args.mode,
    )
    print(f"published {report.n_rows} rows to {args.table}")
    return 0


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    tables = InputTables(spark, args.data)
    report = refresh.refresh_years(
        _build_irradiance_source(spark, args),
        tables.planes,
        tables.zip_points,
        args.first_year,
        args.last_year,
        args.irradiance,
        args.estimates,
        args.precision,
        args.years_per_step,
    )
    if args.jdbc_url:
        _build_database(args).write(
            refresh.read_estimates(spark, args.estimates), args.table, "overwrite"
        )
    print(f"refreshed the years {report.years_computed}")
    return EXIT_YEAR_FAILED_CHECK if report.failure else 0


def _run_estimate(spark: SparkSession, args: argparse.Namespace) -> int:
    stored = stored_estimates.store_estimates(
        args.surveys,
        args.irradiance,
        _zip_points(spark, args),
        args.output,
        args.precision,
        args.methods,
    )
    print(f"stored the estimates {list(stored)} in {args.output}")
    return 0


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.jdbc_url:
        raw_estimates = _build_database(args).read(
            spark, args.table, range(FIRST_YEAR, LAST_YEAR + 1)
        )
        estimates = schemas.conform_to_schema(
            raw_estimates, schemas.ZIP_ESTIMATES_SCHEMA, args.table
        )
    else:
        estimates = stored_estimates.read_zip_estimates(spark, args.estimates)
    return _output_result(
        market.build_dashboard_graphs(estimates, args.year, args.state, args.city), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(
        QUERIES[args.name](
            spark, args.data, **{name: _parse_literal(text) for name, text in args.set}
        ),
        args,
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)
    return 0


def _zip_points(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_parquet(
        spark,
        schemas.drop_fields(schemas.ZIP_POINTS_SCHEMA, "place_name", "state"),
        args.zip_points,
    )


def _build_irradiance_source(
    spark: SparkSession, args: argparse.Namespace
) -> ingest.IrradianceSource:
    if args.matrix_files:
        return ingest.FileIrradianceSource(
            spark,
            args.matrix_files,
            {"meta": args.meta_dataset, "ghi": args.ghi_dataset},
        )
    return ingest.TableIrradianceSource(
        *InputTables(spark, args.data).read_all(
            "ghi_matrix", "sites", "irradiance_files"
        )
    )


def _build_database(args: argparse.Namespace) -> database.Database:
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return database.Database(args.jdbc_url, dict(args.jdbc_option) | credentials)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_literal(text: str):
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rooftop-analytics", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    data_help = "folder of the input tables"

    command = subparsers.add_parser(
        "ingest", help="reduce yearly irradiance matrices to annual totals"
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=data_help)
    _add_matrix_options(command, source_group)
    _add_year_options(command)
    command.add_argument("--output", required=True, help="folder for the annual totals")
    command.add_argument(
        "--fields",
        nargs="+",
        default=irradiance.COORDINATE_COLUMNS,
        help="site metadata to keep",
    )
    command.add_argument("--mode", choices=parquet.SAVE_MODES, default="errorifexists")
    command.set_defaults(run=_run_ingest)

    command = subparsers.add_parser(
        "publish", help="estimate survey years and write them to a database"
    )
    _add_input_options(command)
    _add_estimate_options(command, needs_database=True)
    command.add_argument("--mode", choices=parquet.SAVE_MODES, default="append")
    command.set_defaults(run=_run_publish)

    command = subparsers.add_parser(
        "refresh", help="ingest and estimate years; safe to repeat and to restart"
    )
    command.add_argument("--data", required=True, help=data_help)
    _add_matrix_options(command, command)
    command.add_argument(
        "--irradiance", required=True, help="folder for the annual totals"
    )
    command.add_argument("--estimates", required=True, help="folder for the estimates")
    command.add_argument("--years-per-step", type=int, default=refresh.YEARS_PER_STEP)
    _add_estimate_options(command, needs_database=False)
    command.set_defaults(run=_run_refresh)

    command = subparsers.add_parser(
        "estimate", help="store estimates from survey files and annual totals"
    )
    _add_input_options(command)
    _add_precision_option(command)
    methods = list(stored_estimates.ESTIMATION_METHODS)
    command.add_argument("--methods", nargs="+", choices=methods, default=methods)
    command.add_argument("--output", required=True, help="folder for the estimates")
    command.set_defaults(run=_run_estimate)

    command = subparsers.add_parser(
        "dashboard", help="build the dashboard's graphs from stored estimates"
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--estimates", help="folder of per-ZIP estimates")
    _add_database_options(command, source_group, required=False)
    command.add_argument("--year", type=int)
    command.add_argument("--state")
    command.add_argument("--city")
    _add_result_options(command)
    command.set_defaults(run=_run_dashboard)

    command = subparsers.add_parser("query", help="run a ready-made query")
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    command.add_argument("--data", required=True, help=data_help)
    command.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    _add_result_options(command)
    command.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _add_year_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--first-year", type=int, default=FIRST_YEAR)
    command.add_argument("--last-year", type=int, default=LAST_YEAR)


def _add_matrix_options(command: argparse.ArgumentParser, source_group) -> None:
    source_group.add_argument(
        "--matrix-files",
        help="take the irradiance from the binary matrices in this folder",
    )
    command.add_argument(
        "--meta-dataset",
        default="meta",
        help="name of the site metadata in an HDF5 file",
    )
    command.add_argument(
        "--ghi-dataset", default="ghi", help="name of the matrix in an HDF5 file"
    )


def _add_input_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--surveys", required=True, help="folder of <city>_<state>_<yy> folders"
    )
    command.add_argument(
        "--irradiance", required=True, help="folder of the annual totals"
    )
    command.add_argument(
        "--zip-points", required=True, help="Parquet with zip, latitude and longitude"
    )


def _add_result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    command.add_argument("--show", type=int, default=20, metavar="ROWS")


def _add_precision_option(command: argparse.ArgumentParser) -> None:
    precisions = range(1, MAX_PRECISION + 1)
    command.add_argument(
        "--precision",
        type=int,
        choices=precisions,
        default=DEFAULT_PRECISION,
        metavar="N",
    )


def _add_database_options(
    command: argparse.ArgumentParser, source_group, required: bool
) -> None:
    credentials_help = (
        f"credentials come from {' and '.join(CREDENTIAL_VARIABLES.values())}"
    )
    source_group.add_argument(
        "--jdbc-url",
        required=required,
        help=f"database of the estimates; {credentials_help}",
    )
    command.add_argument(
        "--jdbc-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    command.add_argument("--table", default=publish.DEFAULT_TABLE)


def _add_estimate_options(
    command: argparse.ArgumentParser, needs_database: bool
) -> None:
    _add_year_options(command)
    _add_precision_option(command)
    _add_database_options(command, command, needs_database)
