"""Command-line interface to refresh and query a warehouse, or list, run and explain built-in jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tierwright.definitions import get_definition, has_definition
from tierwright.feeds import FEEDS, Feed
from tierwright.jobs import all_jobs
from tierwright.plans import checks
from tierwright.plans.bronze import FaultyFile
from tierwright.plans.warehouse import GOLD, STAGES, ImpossibleDates, Warehouse
from tierwright.session import build_session
from tierwright.sources import files
from tierwright.sources.landing import HiddenFiles

# Job argument parsers by parameter type. Arguments of any other type are passed as strings.
_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except ImpossibleDates as exc:
        raise SystemExit(f"Silver was left as it was. {exc}") from None
    except (FaultyFile, HiddenFiles) as exc:
        raise SystemExit(f"The load stopped: {exc}") from None


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the folder that holds the warehouse")
    warehouse_args.add_argument(
        "--prefix", default="", help="goes before the namespace names"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="a new folder for the result; default: show a few rows"
    )
    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument("job", type=_job_name)

    parser = argparse.ArgumentParser(prog="tierwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command(
        "refresh",
        _refresh,
        "load new files, rebuild Silver, publish Gold",
        warehouse_args,
    )
    _add_refresh_options(refresh)
    query = add_command(
        "query",
        _query,
        "run SQL on the tables and views of a warehouse",
        warehouse_args,
        output_args,
    )
    query.add_argument("sql")
    withdraw = add_command(
        "withdraw",
        _withdraw,
        "take one day's files back out of all layers",
        warehouse_args,
    )
    withdraw.add_argument("day", type=date.fromisoformat)
    add_command(
        "unused",
        _list_unused,
        "list the folders that a warehouse no longer needs",
        warehouse_args,
    )
    add_command("jobs", _list_jobs, "list the ready-made jobs")
    _add_run_options(
        add_command("run", _run_job, "run a ready-made job", job_args, output_args)
    )
    add_command(
        "sql",
        _print_definition,
        "print the DuckDB query that states a job's result",
        job_args,
    )
    return parser


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", help="a folder with a subfolder of files for each feed"
    )
    parser.add_argument(
        "--feed",
        action="append",
        default=[],
        type=_feed_location,
        metavar="NAME=PATH",
        help="one feed's file, folder or pattern; may be given several times",
    )
    parser.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")
    parser.add_argument("--stop-after", choices=STAGES, default=GOLD, metavar="STAGE")
    parser.add_argument(
        "--strict", action="store_true", help="stop at an impossible sales date"
    )
    parser.add_argument(
        "--max-rejected",
        type=float,
        metavar="SHARE",
        help="stop at a file with a larger share of unreadable records, such as 0.05",
    )
    parser.add_argument(
        "--merge-sales",
        action="store_true",
        help="add new sales to Silver without rebuilding it",
    )
    parser.add_argument(
        "--store-gold", action="store_true", help="also store Gold as tables"
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data", help="a warehouse, or a folder with the raw Parquet tables"
    )
    parser.add_argument(
        "--target", help="where a job that stores tables keeps them; default: nowhere"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as cutoff=2024-07-01; may be given several times",
    )


def _feed_location(text: str) -> tuple[Feed, str]:
    name, _, path = text.partition("=")
    if name not in FEEDS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(FEEDS)}"
        )
    return FEEDS[name], path


def _job_name(name: str) -> str:
    if name not in all_jobs():
        raise argparse.ArgumentTypeError(
            f"no job is called {name}; see `tierwright jobs`"
        )
    return name


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    input_paths = [path for _, path in options.feed] + (
        [options.landing] if options.landing else []
    )
    if missing_paths := [path for path in input_paths if not files.exists(spark, path)]:
        raise SystemExit(f"nothing found at {', '.join(missing_paths)}")
    feed_dirs = {
        feed: f"{options.landing}/{name}"
        for name, feed in FEEDS.items()
        if options.landing
    }
    run_time = options.run_time or datetime.now().replace(microsecond=0)
    print(f"If this refresh stops, finish it with --run-time {run_time.isoformat()}")
    warehouse = Warehouse(spark, options.warehouse, options.prefix)
    warehouse.refresh(
        feed_dirs | dict(options.feed),
        run_time,
        options.stop_after,
        strict=options.strict,
        merge_sales=options.merge_sales,
        max_rejected=options.max_rejected,
    )
    checks.reconcile_bronze(warehouse).orderBy("table_name").show()
    if options.stop_after == GOLD:
        checks.audit_gold_keys(warehouse).orderBy("view_name").show()
        if options.store_gold:
            warehouse.store_gold()


def _query(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    try:
        warehouse.attach()
    except FileNotFoundError as exc:
        raise SystemExit(f"{exc}; refresh the warehouse first") from None
    _write_or_show(warehouse.spark.sql(options.sql), options.output)


def _withdraw(options: argparse.Namespace) -> None:
    _open_warehouse(options).withdraw(options.day)


def _list_unused(options: argparse.Namespace) -> None:
    for path in _open_warehouse(options).unused_paths():
        print(path)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = build_session()
    if not files.exists(spark, options.warehouse):
        raise SystemExit(f"nothing found at {options.warehouse}")
    return Warehouse(spark, options.warehouse, options.prefix)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    if options.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} takes no --target; use --output to keep its result"
        )
    job_kwargs = dict(_parse_job_argument(job, setting) for setting in options.set)
    if options.target:
        job_kwargs["target"] = options.target
    _write_or_show(job(build_session(), options.data, **job_kwargs), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _parse_job_argument(job: Callable, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    params = inspect.signature(job).parameters.values()
    param_types = {p.name: p.annotation for p in params if p.default is not p.empty}
    if name not in param_types:
        raise SystemExit(
            f"{job.__name__} has no parameter {name}; it has {list(param_types)}"
        )
    try:
        return name, _ARGUMENT_PARSERS.get(param_types[name], str)(text)
    except ValueError as exc:
        raise SystemExit(f"cannot read {setting}: {exc}") from None


def _print_definition(options: argparse.Namespace) -> None:
    if not has_definition(options.job):
        raise SystemExit(
            f"{options.job} estimates or learns its result; SQL cannot state it"
        )
    print(get_definition(options.job))
