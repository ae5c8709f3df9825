"""Command line for the campaign jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from canvass import preset
from canvass.models import store
from canvass.models.binning import MAX_BINS
from canvass.models.model import ResponseModel
from canvass.models.tuning import FULL_GRID, TREE_COUNT_GRID, Grid
from canvass.operators import quality
from canvass.plans import full_run, scoring, training, validation
from canvass.plans.lookup import read_lookup
from canvass.plans.prepare import CustomerFiles
from canvass.queries.directory import all_queries
from canvass.session import build_session
from canvass.sources import storage
from canvass.sources.csv_files import read_feed
from canvass.sources.schemas import CAMPAIGN, MORTGAGE, Feed
from canvass.sources.tables import Tables, read_parquet

_OPTIONS = {
    "--campaign": dict(
        required=True, help="campaign file: Parquet, or CSV with a header"
    ),
    "--mortgage": dict(
        required=True, help="mortgage file: Parquet, or CSV with a header"
    ),
    "--as-of": dict(
        required=True, type=date.fromisoformat, help="date for ages, as YYYY-MM-DD"
    ),
    "--output": dict(required=True, help="folder for the results"),
    "--lookup": dict(required=True, help="table of post_town and postcode_area"),
    "--pages": dict(
        required=True, help="table of stored web pages that list postal districts"
    ),
    "--deliveries": dict(
        required=True, help="table of delivered files with their header lines"
    ),
    "--model": dict(
        required=True, help="folder of a saved model, or of the saved_* tables"
    ),
    "--model-name": dict(help="which model to take from the saved_* tables"),
    "--trees": dict(
        type=int, nargs="+", default=TREE_COUNT_GRID["trees"], help="counts to try"
    ),
    "--full-grid": dict(action="store_true", help="also tune depth and regularisation"),
    "--max-bins": dict(
        type=int, default=MAX_BINS, help="cuts to try per numeric feature"
    ),
    "--lenient": dict(
        action="store_true", help="also read irregular names and free-form dates"
    ),
    "--multi-line": dict(
        action="store_true", help="allow line breaks in quoted CSV fields"
    ),
    "--withhold": dict(
        nargs="+",
        default=(),
        choices=preset.FEATURES.names,
        metavar="FEATURE",
        help="leave out",
    ),
}


def _read_feed(
    spark: SparkSession, args: Namespace, feed: Feed, labelled: bool = True
) -> DataFrame:
    path = getattr(args, feed.name)
    rows = read_feed(spark, path, feed, args.multi_line)
    report = quality.check_columns(rows, validation.required_columns(feed, labelled))
    if missing := quality.failed_subjects(report):
        raise SystemExit(f"{path} lacks these columns: {', '.join(missing)}")
    return rows


def _files(
    spark: SparkSession, args: Namespace, labelled: bool = True
) -> CustomerFiles:
    campaign, mortgage = (
        _read_feed(spark, args, feed, labelled) for feed in (CAMPAIGN, MORTGAGE)
    )
    lookup = read_lookup(spark, args.lookup)
    return CustomerFiles(campaign, mortgage, lookup, args.as_of, args.lenient)


def _load_model(spark: SparkSession, args: Namespace) -> ResponseModel:
    if args.model_name:
        return store.ModelCatalog.of(Tables(spark, args.model)).load(args.model_name)
    return store.load_model(spark, args.model)


def _build_param_grid(args: Namespace) -> Grid:
    return {**(FULL_GRID if args.full_grid else {}), "trees": args.trees}


def train(spark: SparkSession, args: Namespace) -> int:
    """Tune, evaluate, explain and save a response model."""
    files = _files(spark, args)
    features = preset.FEATURES.without(args.withhold)
    settings = features, _build_param_grid(args), args.max_bins
    training.train_response_model(files, args.output, *settings).show(vertical=True)
    return 0


def score(spark: SparkSession, args: Namespace) -> int:
    """Score the mortgage book with a saved model and write the target list."""
    files = _files(spark, args, labelled=False)
    scoring.score_mortgage_book(files, _load_model(spark, args), args.output)
    return 0


def check(spark: SparkSession, args: Namespace) -> int:
    """Check that the data suits a saved model; exits with 1 if a check fails."""
    report = validation.validate_scoring_run(
        _files(spark, args),
        read_parquet(spark, args.deliveries, "csv_files"),
        _load_model(spark, args).layout(spark),
        args.output,
        preset.FEATURES.without(args.withhold),
    )
    report.orderBy("check_name").show(truncate=False)
    return 1 if validation.failed_checks(report) else 0


def run(spark: SparkSession, args: Namespace) -> int:
    """Build the lookup, train, score and check; resumes if the output folder holds a part."""
    full_run.train_score_and_check(
        _read_feed(spark, args, CAMPAIGN),
        _read_feed(spark, args, MORTGAGE),
        read_parquet(spark, args.pages, "postcode_pages"),
        read_parquet(spark, args.deliveries, "csv_files"),
        args.as_of,
        args.output,
        preset.FEATURES.without(args.withhold),
        _build_param_grid(args),
        args.max_bins,
        args.lenient,
    )
    return 0


def query(spark: SparkSession, args: Namespace) -> int:
    """Run any query on a folder of tables and store its result."""
    function = all_queries()[args.name]
    offered = {"output": f"{args.output}/state", "as_of": args.as_of}
    accepted = inspect.signature(function).parameters
    if args.as_of and "as_of" not in accepted:
        raise SystemExit(f"{args.name} takes no as-of date")
    options = {
        name: value for name, value in offered.items() if value and name in accepted
    }
    storage.write_table(
        function(spark, args.data, **options), f"{args.output}/result"
    ).show()
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="canvass", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[SparkSession, Namespace], int], *flags: str
    ) -> ArgumentParser:
        about = command.__doc__
        options = commands.add_parser(command.__name__, help=about, description=about)
        options.set_defaults(command=command)
        for flag in flags:
            options.add_argument(flag, **_OPTIONS[flag])
        return options

    common = (
        "--campaign",
        "--mortgage",
        "--as-of",
        "--output",
        "--lenient",
        "--multi-line",
    )
    tuning = ("--trees", "--full-grid", "--max-bins", "--withhold")
    add(train, *common, "--lookup", *tuning)
    add(score, *common, "--lookup", "--model", "--model-name")
    add(
        check,
        *common,
        "--lookup",
        "--deliveries",
        "--model",
        "--model-name",
        "--withhold",
    )
    add(run, *common, "--pages", "--deliveries", *tuning)
    any_query = add(query, "--output")
    any_query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="%(choices)s"
    )
    any_query.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    any_query.add_argument("--as-of", **{**_OPTIONS["--as-of"], "required": False})
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("canvass").setLevel(logging.INFO)
    return args.command(build_session(), args)
