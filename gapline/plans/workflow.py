"""Job orchestration: all loaders, and the end-to-end workflow from raw input to predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapline.config import Config
from gapline.ingest.status import HISTORIES, digest
from gapline.plans.fundamentals import load_landed_exports
from gapline.plans.load import build_inventory, load_symbols, reload_history
from gapline.plans.predict import predict, prepare_requests
from gapline.plans.train import train_and_save
from gapline.schemas import API_RESPONSES, CSV_LINES, SCORING_REQUESTS
from gapline.session import materialize, run_concurrently, run_jobs_concurrently
from gapline.sources.store import Store
from gapline.sources.tables import TableSource

STAGES = ("load", "train", "predict")


def load_all(store: Store, landing: TableSource) -> DataFrame:
    """Load fundamentals, symbols, prices and reports, and return the inventory of the store.

    Histories are loaded after symbols so that newly listed symbols are included. A rejected export does not
    stop the other loaders. History parsing needs no stored table, so it runs concurrently with the first two loaders.
    """
    responses = landing.read(API_RESPONSES)

    def load_exports_and_symbols() -> None:
        load_landed_exports(store, landing.read(CSV_LINES))
        load_symbols(store, responses)

    def parse_histories() -> list[DataFrame]:
        return run_concurrently(
            store.spark,
            lambda history: materialize(digest(responses, history)),
            HISTORIES,
        )

    _, parsed_histories = run_jobs_concurrently(
        store.spark, load_exports_and_symbols, parse_histories
    )
    for history, parsed_history in zip(HISTORIES, parsed_histories):
        reload_history(store, responses, history, digested=parsed_history)
    return build_inventory(store)


def train_and_predict(
    requests: DataFrame,
    source: TableSource,
    model_folder: str,
    config: Config = Config(),
) -> DataFrame:
    """Train and save the models while building request features, then score ``requests`` with the saved models."""
    _, prepared_requests = run_jobs_concurrently(
        requests.sparkSession,
        lambda: train_and_save(source, model_folder, config),
        lambda: prepare_requests(requests, source, config),
    )
    return predict(requests, source, model_folder, prepared_requests)


def run_workflow(
    store: Store,
    landing: TableSource,
    model_folder: str,
    config: Config = Config(),
    start_at: str = "load",
) -> DataFrame:
    """Load the data, train the models and score the pending requests.

    Each stage reads only the persisted output of earlier stages, so an interrupted run can resume with ``start_at``.
    """
    stages = STAGES[STAGES.index(start_at) :]
    if "load" in stages:
        load_all(store, landing)
    if "train" in stages:
        return train_and_predict(
            landing.read(SCORING_REQUESTS), store, model_folder, config
        )
    return predict(landing.read(SCORING_REQUESTS), store, model_folder)
