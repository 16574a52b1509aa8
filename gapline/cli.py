"""Load market data, train gap models and score what-if requests on Spark."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapline.config import Config
from gapline.evaluation.calibration import calibrate_on_validation
from gapline.evaluation.drift import compute_quarterly_drift
from gapline.features.names import DIRECTION
from gapline.ingest.status import PRICE_HISTORY, REPORT_HISTORY
from gapline.ml.bundle import ModelBundle
from gapline.ml.preprocess import feature_names
from gapline.plans import (
    extracts,
    fundamentals,
    load,
    predict,
    train,
    training_table,
    workflow,
)
from gapline.plans.csv_files import load_csv_files
from gapline.plans.point_in_time import publish_point_in_time_events
from gapline.plans.tracking import track_arrivals
from gapline.plans.tuning import tune_and_save
from gapline.queries import catalog
from gapline.schemas import API_RESPONSES, CSV_LINES, PRICE_FEED, SCORING_REQUESTS
from gapline.session import build_session
from gapline.sources.bucketed import BucketedTables
from gapline.sources.database import Database
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder, TableSource
from gapline.streaming import prices, requests, responses

_MAX_DISPLAY_ROWS = 70
_BUCKETED_DIR = "_bucketed"

_STREAMS = {
    "prices": (PRICE_FEED, prices.start_price_upserts),
    "next-bar-features": (PRICE_FEED, prices.start_next_bar_features),
    "earnings": (API_RESPONSES, responses.start_report_upserts),
    "fetch-health": (API_RESPONSES, responses.start_fetch_health),
}


def _load_config(path: str) -> Config:
    return Config.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


_ARGUMENTS = {
    "--store": {"required": True, "help": "folder of the table store"},
    "--landing": {
        "required": True,
        "help": "folder with the raw input, one <table>.parquet each",
    },
    "--data": {"required": True, "help": "folder with one <table>.parquet per table"},
    "--models": {"required": True, "help": "folder of the saved models"},
    "--target": {"required": True, "help": "folder of the store to write to"},
    "--export": {"required": True, "help": "folder with the five CSV files"},
    "--files": {
        "required": True,
        "help": "a CSV file with a header, or a folder of them",
    },
    "--table": {"required": True, "help": "name of the table to replace"},
    "--columns": {
        "required": True,
        "help": "the fields in order, such as 'id bigint, note string'",
    },
    "--buckets": {
        "type": int,
        "help": "how many; by default the number of shuffle partitions",
    },
    "--bucketed": {
        "action": "store_true",
        "help": "read the store's last bucketed copy instead of its tables",
    },
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--schema": {"required": True, "help": "database schema that holds the tables"},
    "--limit": {
        "type": int,
        "help": "load only this many symbols; all others lose their rows",
    },
    "--config": {
        "type": _load_config,
        "default": Config(),
        "help": "JSON file with settings to override",
    },
    "--live": {
        "action": "store_true",
        "help": "let landed live earnings overrule the stored calendar",
    },
    "--start-at": {
        "choices": workflow.STAGES,
        "default": workflow.STAGES[0],
        "help": "stage to resume from",
    },
    "--interval": {
        "help": "keep running at this trigger interval instead of ending when caught up"
    },
    "--output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": sorted(catalog()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


def _import_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a directory of Parquet tables into the store."""
    return load.import_tables(Store(spark, args.store), ParquetFolder(spark, args.data))


def _import_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import tables from a JDBC database into the store."""
    return load.import_tables(
        Store(spark, args.store), Database(spark, args.url, args.schema)
    )


def _load_export(spark: SparkSession, args: Namespace) -> None:
    """Atomically overwrite the five fundamentals tables from a directory of CSV files."""
    fundamentals.load_export_folder(Store(spark, args.store), args.export)


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Atomically overwrite a table with typed records from CSV files of any size."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(args.columns)
    }
    return (
        load_csv_files(Store(spark, args.store), args.files, args.table, column_types)
        .groupBy("file")
        .count()
    )


def _load_fundamentals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the landed CSV exports in date order and quarantine invalid lines."""
    store, landing = _open_store_and_landing(spark, args)
    fundamentals.quarantine_lines(store, landing.read(CSV_LINES))
    return fundamentals.load_landed_exports(store, landing.read(CSV_LINES))


def _load_symbols(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the landed stock lists into the symbols table."""
    store, landing = _open_store_and_landing(spark, args)
    return (
        load.load_symbols(store, landing.read(API_RESPONSES)).groupBy("action").count()
    )


def _reload_prices(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the price table from the landed history chunks."""
    store, landing = _open_store_and_landing(spark, args)
    load.reload_history(store, landing.read(API_RESPONSES), PRICE_HISTORY, args.limit)


def _reload_earnings(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the earnings calendar from the landed report histories."""
    store, landing = _open_store_and_landing(spark, args)
    load.reload_history(store, landing.read(API_RESPONSES), REPORT_HISTORY, args.limit)


def _upsert_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the price feed into the price table."""
    store, landing = _open_store_and_landing(spark, args)
    return load.upsert_prices(store, landing.read(PRICE_FEED)).groupBy("action").count()


def _upsert_earnings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the landed reports into the earnings calendar."""
    store, landing = _open_store_and_landing(spark, args)
    return (
        load.upsert_reports(store, landing.read(API_RESPONSES))
        .groupBy("action")
        .count()
    )


def _load_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load fundamentals, symbols, prices and reports."""
    return workflow.load_all(*_open_store_and_landing(spark, args))


def _build_events(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the training table of event features and targets."""
    training_table.build_training_table(Store(spark, args.store), args.config.features)


def _update_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the price feed and landed reports, and apply the changes to the training table."""
    store, landing = _open_store_and_landing(spark, args)
    incoming = landing.read(PRICE_FEED), landing.read(API_RESPONSES)
    return training_table.apply_arrivals(store, *incoming, args.config.features)


def _publish_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write column-pruned, sorted copies of the seven model input tables."""
    return extracts.publish_extracts(
        Store(spark, args.store), Store(spark, args.target)
    )


def _publish_point_in_time(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the price move across each earnings release, with the fundamentals that were public before it."""
    source = ParquetFolder(spark, args.data)
    return publish_point_in_time_events(
        source, Store(spark, args.target), args.config.features
    )


def _bucket(spark: SparkSession, args: Namespace) -> None:
    """Copy the model inputs bucketed by symbol, so that jobs with --bucketed build features without a shuffle."""
    BucketedTables.publish(
        spark, Store(spark, args.store), f"{args.store}/{_BUCKETED_DIR}", args.buckets
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and compare six models, and save the best classifier and regressor."""
    run = train.train_and_save(
        _open_model_inputs(spark, args), args.models, args.config
    )
    run.correlations.orderBy("corr_rank").show(_MAX_DISPLAY_ROWS, truncate=False)
    return run.metrics.orderBy("task", "model", "split")


def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Grid-search the winsorization percentage and ridge penalty, and save the best MLlib pipeline."""
    return tune_and_save(
        train.split_events(_open_model_inputs(spark, args), args.config),
        args.models,
        args.config,
    )


def _calibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Calibrate the saved classifier's probabilities on the validation split and evaluate on the forward split."""
    bundle = ModelBundle.load(spark, args.models)
    scored = bundle.score(
        train.split_events(_open_model_inputs(spark, args), bundle.config)
    )
    return calibrate_on_validation(
        scored.select("symbol", "date", "split", DIRECTION, "prob_up")
    )


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report quarterly feature drift relative to the training split."""
    events = train.split_events(_open_model_inputs(spark, args), args.config)
    config = args.config.preprocess
    return compute_quarterly_drift(events, feature_names(config), config).orderBy(
        "ks", ascending=False
    )


def _track(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the same updates as update-events and log the saved models' predictions for each new event."""
    store, landing = _open_store_and_landing(spark, args)
    return track_arrivals(
        store, landing.read(PRICE_FEED), landing.read(API_RESPONSES), args.models
    )


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the landed requests with the saved models."""
    store, landing = _open_store_and_landing(spark, args)
    source = (
        predict.with_live_reports(store, landing.read(API_RESPONSES))
        if args.live
        else store
    )
    return predict.predict(landing.read(SCORING_REQUESTS), source, args.models)


def _predict_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the landed requests using only live reports, without the stored calendar."""
    store, landing = _open_store_and_landing(spark, args)
    return predict.predict_live(
        landing.read(SCORING_REQUESTS), landing.read(API_RESPONSES), store, args.models
    )


def _workflow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the load, train and predict workflow end to end."""
    return workflow.run_workflow(
        *_open_store_and_landing(spark, args), args.models, args.config, args.start_at
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a store table as raw input arrives."""
    store, landing = _open_store_and_landing(spark, args)
    source_table, start_query = _STREAMS[args.stream]
    start_query(landing.stream(source_table), store, args.interval).awaitTermination()


def _stream_gap_labels(spark: SparkSession, args: Namespace) -> None:
    """Label the stored reports with their gap as bars arrive."""
    store, landing = _open_store_and_landing(spark, args)
    prices.start_gap_labels(
        landing.stream(PRICE_FEED), store, store, args.interval
    ).awaitTermination()


def _stream_predictions(spark: SparkSession, args: Namespace) -> None:
    """Score requests as they arrive."""
    store, landing = _open_store_and_landing(spark, args)
    request_stream = landing.stream(SCORING_REQUESTS)
    requests.start_predictions(
        request_stream, store, args.models, store, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    return catalog()[args.query](spark, args.data)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], str]
] = {
    "import-folder": (_import_folder, "--data --store"),
    "import-database": (_import_database, "--url --schema --store"),
    "load-export": (_load_export, "--export --store"),
    "load-csv": (_load_csv, "--files --columns --store --table"),
    "load-fundamentals": (_load_fundamentals, "--landing --store"),
    "load-symbols": (_load_symbols, "--landing --store"),
    "reload-prices": (_reload_prices, "--landing --store --limit"),
    "reload-earnings": (_reload_earnings, "--landing --store --limit"),
    "upsert-prices": (_upsert_prices, "--landing --store"),
    "upsert-earnings": (_upsert_earnings, "--landing --store"),
    "load-all": (_load_all, "--landing --store"),
    "build-events": (_build_events, "--store --config"),
    "update-events": (_update_events, "--landing --store --config --output"),
    "publish-extracts": (_publish_extracts, "--store --target"),
    "publish-point-in-time": (_publish_point_in_time, "--data --target --config"),
    "bucket": (_bucket, "--store --buckets"),
    "train": (_train, "--store --bucketed --models --config"),
    "tune": (_tune, "--store --bucketed --models --config --output"),
    "calibrate": (_calibrate, "--store --bucketed --models --output"),
    "drift": (_drift, "--store --bucketed --config --output"),
    "track": (_track, "--landing --store --models --output"),
    "predict": (_predict, "--landing --store --models --live --output"),
    "predict-live": (_predict_live, "--landing --store --models --output"),
    "workflow": (_workflow, "--landing --store --models --config --start-at --output"),
    "stream": (_stream, "stream --landing --store --interval"),
    "stream-gap-labels": (_stream_gap_labels, "--landing --store --interval"),
    "stream-predictions": (
        _stream_predictions,
        "--landing --store --models --interval",
    ),
    "query": (_query, "query --data --output"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = ArgumentParser(prog="gapline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, output=None)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write or display its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gapline").setLevel(logging.INFO)
    result = args.job(build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _open_store_and_landing(
    spark: SparkSession, args: Namespace
) -> tuple[Store, ParquetFolder]:
    return Store(spark, args.store), ParquetFolder(spark, args.landing)


def _open_model_inputs(spark: SparkSession, args: Namespace) -> TableSource:
    return (
        BucketedTables.open(spark, f"{args.store}/{_BUCKETED_DIR}")
        if args.bucketed
        else Store(spark, args.store)
    )
