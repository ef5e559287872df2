"""The jobs on the command line. Inputs are Parquet unless named *.csv or --csv is set."""

from __future__ import annotations

import argparse
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartreel.functions.parsing import DATE_FORMATS
from cartreel.operators.itemsets import Thresholds
from cartreel.operators.rating_model import ModelSettings, RatingModel
from cartreel.operators.tfidf import Analyzer
from cartreel.plans import model_upkeep, serving
from cartreel.plans.basket_analysis import run_basket_analysis
from cartreel.plans.catalog_inputs import CatalogInputs
from cartreel.plans.catalog_update import CatalogStores
from cartreel.plans.feed_export import export_feeds, verify_exports
from cartreel.plans.ingest import REQUIRED_COLUMNS, load_csv
from cartreel.plans.intake import FeedIngestor
from cartreel.plans.neighbor_build import NeighborBuild
from cartreel.plans.recommenders import run_hybrid_recommendations, run_similar_titles
from cartreel.queries.listing import all_queries
from cartreel.session import build_session
from cartreel.sources.csv_export import LINE_ENDS
from cartreel.sources.csv_feeds import CsvDialect
from cartreel.sources.inputs import Csv, InputSource, read_input
from cartreel.sources.results import FILE_FORMATS, RunOutput
from cartreel.sources.scratch import outputs_under, scratch_scope
from cartreel.sources.tables import read_parquet

_MAX_DISPLAY_ROWS = 20

# The options that name an input, and the table that each is read as.
_INPUT_TABLES = {
    "purchases": "purchases",
    "metadata": "film_metadata",
    "links": "film_links",
    "ratings": "ratings",
    "requests": "title_requests",
    "pairs": "score_pairs",
    "stop_words": "stop_words",
}
_STORE_HELP = {
    "neighbors": "output of the neighbors or catalog job, in place of --metadata and --links",
    "model": "output of the train job, in place of --ratings",
}


def _baskets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the products that sell together."""
    thresholds = Thresholds(
        args.min_support, args.min_count, args.min_confidence, args.min_lift
    )
    purchases = _resolve_input(args, "purchases")
    return run_basket_analysis(spark, purchases, args.output, thresholds, args.format)


def _similar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer title requests with the most similar titles."""
    requests = _resolve_input(args, "requests")
    if args.neighbors:
        return serving.serve_similar(
            spark, args.neighbors, requests, _get_run_output(args), args.k
        )
    inputs = _get_catalog_inputs(args)
    return run_similar_titles(spark, inputs, requests, args.output, args.k, args.format)


def _hybrid(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer user and title requests with personal lists."""
    requests = _resolve_input(args, "requests")
    if args.neighbors or args.model:
        stores = _get_arg(args, "neighbors"), _get_arg(args, "model")
        return serving.serve_hybrid(
            spark, *stores, requests, _get_run_output(args), args.pool_size, args.k
        )
    return run_hybrid_recommendations(
        spark,
        _get_catalog_inputs(args),
        _resolve_input(args, "ratings"),
        requests,
        args.output,
        settings=_get_model_settings(args),
        pool_size=args.pool_size,
        k=args.k,
        folds=args.folds,
        file_format=args.format,
    )


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the requests that no earlier run has answered, from stored models."""
    requests = _read_input_arg(spark, args, "requests")
    stores = (args.neighbors, args.model)
    return serving.serve_new_requests(
        requests, *stores, args.output, args.pool_size, args.k
    )


def _neighbors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build, or go on building, the table of every film's most similar films."""
    build = NeighborBuild(spark, _get_catalog_inputs(args), args.output, args.k)
    build.run()
    return build.result()


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the catalog, its text model and its neighbor lists, for the update job to maintain."""
    stores = CatalogStores(spark, args.output)
    stores.build(_get_catalog_inputs(args).read(spark), args.k)
    return stores.catalog.films()


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a Parquet table of edits to the stores of the catalog job; report how lists changed."""
    edits = read_parquet(spark, args.edits, "film_edits")
    links = _read_input_arg(spark, args, "links")
    analyzer = Analyzer(args.stop_words and _read_input_arg(spark, args, "stop_words"))
    stores = CatalogStores(spark, args.stores)
    return stores.update(args.batch_id, edits, links, analyzer, args.output)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit the rating model and publish it in the output folder."""
    ratings = _resolve_input(args, "ratings")
    return model_upkeep.train(
        spark, ratings, args.output, _get_model_settings(args)
    ).rows()


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate ratings for user and item pairs with a published model."""
    model = RatingModel.load(spark, args.model)
    pairs = _read_input_arg(spark, args, "pairs")
    return _get_run_output(args).append("estimates", model.predict(pairs))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load delivered CSV files into a typed table with a quarantine."""
    records = load_csv(
        spark, args.files, args.table, args.output, _get_csv_dialect(args, "files")
    )
    return records.groupBy("usable").count()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the new CSV files in each feed's folder, and show the ledger of all loaded ones."""
    folders = {name: vars(args).get(name) for name in _INPUT_TABLES}
    feeds = {
        _INPUT_TABLES[n]: Csv(path, _get_csv_dialect(args, n))
        for n, path in folders.items()
        if path
    }
    if not feeds:
        raise SystemExit("Name the folder of at least one feed")
    intake = FeedIngestor(spark, feeds, args.output)
    ledger = intake.run()
    intake.verify()
    return ledger


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write tables as CSV feeds, beside any earlier export, and show what reading them gives."""
    tables = {
        table: _read_input_arg(spark, args, n)
        for n, table in _INPUT_TABLES.items()
        if vars(args).get(n)
    }
    if not tables:
        raise SystemExit("Name at least one table")
    export_feeds(tables, args.output, args.line_end)
    return verify_exports(tables, args.output)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made analysis. The tables and models that it stores go to NAME_files."""
    output = _get_run_output(args)
    with outputs_under(f"{args.output}/{args.name}_files/{output.run}"):
        result = all_queries()[args.name](spark, args.data)
    return output.append(args.name, result.withColumnRenamed("run", "source_run"))


def _get_arg(args: Namespace, name: str) -> str:
    if not vars(args)[name]:
        raise SystemExit(f"This job needs --{name}")
    return vars(args)[name]


def _get_csv_dialect(args: Namespace, name: str) -> CsvDialect:
    formats = tuple(args.date_format or DATE_FORMATS)
    return CsvDialect(
        date_formats=formats, multiline=name not in (args.single_line or ())
    )


def _resolve_input(args: Namespace, name: str) -> InputSource:
    path = _get_arg(args, name)
    is_csv = args.csv or path.rstrip("/").endswith(".csv")
    return Csv(path, _get_csv_dialect(args, name)) if is_csv else path


def _read_input_arg(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    return read_input(spark, _resolve_input(args, name), _INPUT_TABLES[name])


def _get_run_output(args: Namespace) -> RunOutput:
    return RunOutput(args.output, args.format)


def _get_catalog_inputs(args: Namespace) -> CatalogInputs:
    stop_words = args.stop_words and _resolve_input(args, "stop_words")
    min_doc_freq = vars(args).get("min_doc_freq", 0)
    return CatalogInputs(
        _resolve_input(args, "metadata"),
        _resolve_input(args, "links"),
        stop_words,
        min_doc_freq,
    )


def _get_model_settings(args: Namespace) -> ModelSettings:
    tuned = args.rank, args.regularization, args.iterations, args.seed
    return ModelSettings(*tuned, joint=args.joint)


def _add_csv_options(job: ArgumentParser) -> None:
    options = job.add_argument_group("CSV input")
    options.add_argument("--csv", action="store_true", help="read all inputs as CSV")
    options.add_argument(
        "--date-format",
        action="append",
        metavar="PATTERN",
        help="to try; may be repeated",
    )
    options.add_argument(
        "--single-line",
        action="append",
        choices=[*_INPUT_TABLES, "files"],
        help="an input without line breaks in its fields, whose large files may be split",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartreel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        run: Callable,
        *paths: str,
        optional: Sequence[str] = (),
        formats: bool = True,
        **options,
    ) -> ArgumentParser:
        job = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        job.set_defaults(run=run)
        for name in (*paths, "output"):
            job.add_argument(f"--{name}", required=True, metavar="PATH")
        for name in optional:
            job.add_argument(f"--{name}", metavar="PATH", help=_STORE_HELP.get(name))
        _add_csv_options(job)
        if run in (_hybrid, _train):
            job.add_argument(
                "--joint", action="store_true", help="learn biases with the factors"
            )
        if run in (_similar, _hybrid, _neighbors):
            options["min_doc_freq"] = 0
        if run in (_similar, _hybrid, _neighbors, _catalog, _update):
            job.add_argument(
                "--stop-words", metavar="PATH", help="in place of the English list"
            )
        for name, default in options.items():
            flag = name.replace("_", "-")
            words = name.replace("_", " ")
            job.add_argument(
                f"--{flag}", type=type(default), default=default, help=words
            )
        if formats:
            job.add_argument(
                "--format", choices=FILE_FORMATS, default="parquet", help="of results"
            )
        return job

    films = ("metadata", "links")
    stores = ("neighbors", "model")
    tunable = ("rank", "regularization", "iterations", "seed")
    model = {name: getattr(ModelSettings(), name) for name in tunable}
    command(_baskets, "purchases", **vars(Thresholds()))
    command(_similar, "requests", optional=(*films, "neighbors"), k=10)
    sources = (*films, "ratings", *stores)
    command(_hybrid, "requests", optional=sources, k=10, pool_size=25, folds=5, **model)
    command(_serve, *stores, "requests", formats=False, k=10, pool_size=25)
    command(_neighbors, *films, formats=False, k=30)
    command(_catalog, *films, formats=False, k=30)
    update = command(_update, "stores", "edits", "links", formats=False)
    update.add_argument(
        "--batch-id", required=True, help="a batch is applied once per id"
    )
    command(_train, "ratings", formats=False, **model)
    command(_predict, "model", "pairs")
    command(_load, "files", formats=False).add_argument(
        "table", choices=REQUIRED_COLUMNS
    )
    command(_ingest, optional=("purchases", *films, "ratings"), formats=False)
    export = command(_export, optional=("purchases", *films, "ratings"), formats=False)
    export.add_argument(
        "--line-end", choices=LINE_ENDS, default="lf", help="of every record"
    )
    command(_query, "data").add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of what it stored."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        stored = args.run(spark, args)
        stored.orderBy(*stored.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=60)
