"""The command line: one subcommand per job, for a person or a scheduler to call."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

import tallyhouse.queries
from tallyhouse.forecasting.families import TRAINERS
from tallyhouse.operators.quality import audit_files
from tallyhouse.plans import (
    bronze,
    dashboards,
    gold,
    issues,
    maintenance,
    silver,
    sql,
    training,
)
from tallyhouse.plans.full_run import STAGE_INPUTS, FullRun, run_etl
from tallyhouse.plans.incremental import load_new_files
from tallyhouse.schema import BRONZE_TYPES
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.datasets import (
    ROWS_PER_FILE,
    read_dataset,
    stream_dataset,
    write_dataset,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.loads import append_silver, ingest_csv
from tallyhouse.streaming.totals import keep_gold_current

MAX_DISPLAY_ROWS = 100
SERIES_KEYS = ("productline", "productcode")

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand. A report is shown, or written in full to ``--output``."""
    options = _build_parser().parse_args(arguments)
    spark = build_session(options.master)
    report = options.job(
        Warehouse(spark, options.warehouse, options.namespace), options
    )
    if report is None:
        return
    if options.output:
        write_dataset(report, options.output)
    else:
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The functions in ``tallyhouse.queries`` that need only a session and a data folder."""
    found = {}
    for module in pkgutil.iter_modules(
        tallyhouse.queries.__path__, "tallyhouse.queries."
    ):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = inspect.signature(function).parameters.values()
            if [p.name for p in parameters if p.default is p.empty] == [
                "spark",
                "data_dir",
            ]:
                found[name] = function
    return found


def _run(warehouse: Warehouse, options: Options) -> DataFrame | None:
    """Run or resume all stages from CSV files to models, or run a single stage."""
    run = FullRun(warehouse, options.csv, options.run_id)
    if options.stage:
        run.run_stage(options.stage)
        return None
    run.run()
    return run.summary()


def _etl(warehouse: Warehouse, options: Options) -> None:
    """Take CSV files through bronze and silver to gold and the features."""
    run_etl(warehouse, options.csv)


def _load_new(warehouse: Warehouse, options: Options) -> None:
    """Add the CSV files that aren't loaded yet to bronze, silver, gold and the features."""
    print(f"{load_new_files(warehouse, options.csv)} new files")


def _audit_files(warehouse: Warehouse, options: Options) -> DataFrame:
    """Check CSV files for wrong headers and malformed lines."""
    return audit_files(read_lines(warehouse.spark, options.csv))


def _extract(warehouse: Warehouse, options: Options) -> None:
    """Replace bronze with the lines of CSV files."""
    bronze.extract(warehouse, options.csv)


def _load_directly(warehouse: Warehouse, options: Options) -> None:
    """Load CSV files into a typed table and a Parquet copy, without bronze."""
    silver.load_directly(warehouse, options.csv)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Carry the CSV files that are new since the last call into bronze and silver."""
    ingest_csv(warehouse, options.csv).awaitTermination()
    landed = stream_dataset(warehouse.spark, warehouse.bronze, BRONZE_TYPES)
    append_silver(warehouse, landed).awaitTermination()
    if options.gold:
        keep_gold_current(warehouse).awaitTermination()


def _transform(warehouse: Warehouse, options: Options) -> None:
    """Replace silver with the cleaned bronze rows."""
    job = silver.transform_with_quarantine if options.quarantine else silver.transform
    job(warehouse, read_dataset(warehouse.spark, options.bronze or warehouse.bronze))


def _gold(warehouse: Warehouse, _: Options) -> None:
    """Replace gold with silver's monthly totals."""
    gold.build_gold(warehouse, silver.silver_lines(warehouse))


def _features(warehouse: Warehouse, _: Options) -> None:
    """Replace the monthly features that the product lines' models learn from."""
    gold.build_features(warehouse, silver.silver_lines(warehouse))


def _cube(warehouse: Warehouse, _: Options) -> None:
    """Replace the dashboards' table of totals for every combination of filters."""
    gold.build_cube(warehouse, silver.silver_lines(warehouse))


def _train(warehouse: Warehouse, options: Options) -> None:
    """Fit and store models: per product line from the features, or per product from silver."""
    for family in [options.family] if options.family else TRAINERS:
        if options.per == "productline":
            training.train_product_lines(warehouse, family)
        else:
            training.train_products(warehouse, family, silver.silver_lines(warehouse))


def _roll_forward(warehouse: Warehouse, options: Options) -> None:
    """Update the stored smoothing models with new months, without fitting them again."""
    store = warehouse.models_per(options.per)
    training.update_models(store, silver.silver_lines(warehouse), options.per)


def _forecast(warehouse: Warehouse, options: Options) -> None:
    """Replace the tables of forecasts and of their 80 percent bands, from the stored models."""
    models = warehouse.models_per(options.per).load()
    training.publish_forecasts(warehouse, models, options.per, options.horizon)
    training.publish_bands(warehouse, models, options.per, options.horizon)


def _issue(warehouse: Warehouse, options: Options) -> None:
    """Train on the sales known at a time, and add the forecasts to the dated history."""
    issues.issue_forecasts(warehouse, options.at, options.per, options.horizon)


def _score(warehouse: Warehouse, options: Options) -> DataFrame:
    """Set every issued forecast against the sales that have arrived since."""
    return issues.score_issues(warehouse, options.per)


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Publish one dashboard report, or all of them, from the warehouse's own tables."""
    if options.name:
        dashboards.publish_reports(warehouse, [options.name])
        return warehouse.table(options.name).read()
    dashboards.publish_reports(warehouse)
    return dashboards.report_measures(warehouse)


def _bridge(warehouse: Warehouse, options: Options) -> DataFrame:
    """Explain each product's change in sales between two date ranges by volume and price."""
    return sql.bridge_between(warehouse.silver, options.base, options.period)


def _merge(warehouse: Warehouse, options: Options) -> None:
    """Merge a Parquet feed of corrections into silver, and into any gold and features."""
    corrections = read_dataset(warehouse.spark, options.corrections)
    totals = warehouse.gold if warehouse.gold.exists() else None
    maintenance.merge_corrections(warehouse.silver, corrections, totals)
    gold.refresh_features(warehouse)


def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Reload a date range of silver from bronze, and update any gold and features."""
    rows = read_dataset(warehouse.spark, options.bronze or warehouse.bronze)
    totals = warehouse.gold if warehouse.gold.exists() else None
    maintenance.backfill(
        warehouse.silver, rows, options.first_day, options.last_day, totals
    )
    gold.refresh_features(warehouse)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Rewrite silver's small files into few large ones."""
    maintenance.compact(warehouse.silver, options.rows_per_file)


def _zorder(warehouse: Warehouse, options: Options) -> None:
    """Write a copy of silver that is clustered on several columns."""
    maintenance.write_zordered(
        silver.silver_lines(warehouse), options.target, options.columns
    )


def _register(warehouse: Warehouse, _: Options) -> None:
    """Enter the warehouse's tables in the catalog again, and list them."""
    print(*sql.restore_catalog(warehouse), sep="\n")


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a SQL statement on the warehouse's tables."""
    sql.restore_catalog(warehouse)
    return sql.run_sql(warehouse.spark, options.statement, **dict(options.param))


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    query = get_named_queries()[options.name]
    if "warehouse" in inspect.signature(query).parameters:
        return query(warehouse.spark, options.data_dir, warehouse)
    return query(warehouse.spark, options.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=tallyhouse.__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder, as any Hadoop URI"
    )
    parser.add_argument(
        "--namespace", default="db", help="catalog namespace of its tables"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, reports: bool = False) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        if reports:
            sub.add_argument(
                "--output", help="Parquet folder to replace with the whole result"
            )
        return sub

    run = command(_run, reports=True)
    run.add_argument(
        "--run-id", required=True, help="a run is resumed under the same id"
    )
    run.add_argument("--stage", choices=STAGE_INPUTS, help="run only this stage")
    audit = command(_audit_files, reports=True)
    stream = command(_stream)
    stream.add_argument("--gold", action="store_true", help="bring gold up to date too")
    for sub in (
        run,
        audit,
        stream,
        *map(command, (_etl, _load_new, _extract, _load_directly)),
    ):
        sub.add_argument("csv", help="a CSV file or a folder of them")

    transform = command(_transform)
    backfill = command(_backfill)
    transform.add_argument(
        "--quarantine", action="store_true", help="set unreadable rows aside"
    )
    backfill.add_argument("first_day", type=date.fromisoformat)
    backfill.add_argument("last_day", type=date.fromisoformat)
    for sub in (transform, backfill):
        sub.add_argument(
            "--bronze", help="a bronze folder other than the warehouse's own"
        )
    for job in (_gold, _features, _cube, _register):
        command(job)

    train = command(_train)
    forecast = command(_forecast)
    issue = command(_issue)
    train.add_argument("--family", choices=TRAINERS, help="train only this family")
    issue.add_argument(
        "--at", type=datetime.fromisoformat, help="time of issue; by default now"
    )
    for sub in (forecast, issue):
        sub.add_argument("--horizon", type=int, default=12, help="months to forecast")
    for sub in (
        train,
        forecast,
        issue,
        command(_score, reports=True),
        command(_roll_forward),
    ):
        sub.add_argument("--per", choices=SERIES_KEYS, default="productline")

    command(_report, reports=True).add_argument(
        "name", nargs="?", choices=dashboards.REPORTS
    )
    bridge = command(_bridge, reports=True)
    for name in ("--base", "--period"):
        bridge.add_argument(
            name, nargs=2, type=date.fromisoformat, required=True, metavar="DAY"
        )

    command(_merge).add_argument(
        "corrections", help="Parquet file or folder of changes"
    )
    command(_compact).add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    zorder = command(_zorder)
    zorder.add_argument("target", help="Parquet folder to replace")
    zorder.add_argument("--columns", nargs="+", default=maintenance.ZORDER_COLUMNS)

    statement = command(_sql, reports=True)
    statement.add_argument("statement", help="SQL text, which may hold :name markers")
    statement.add_argument(
        "--param", nargs=2, action="append", default=[], help="name and value"
    )
    query = command(_query, reports=True)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="folder of <table>.parquet inputs")
    return parser
