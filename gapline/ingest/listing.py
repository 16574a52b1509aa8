"""Extract symbol names and universe membership from the vendor's stock list."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.functions.parsing import empty_to_null
from gapline.operators.versions import get_latest_records
from gapline.sources.responses import ARRIVAL_ORDER, Endpoint, parse_records

LISTING = Endpoint(
    "listing",
    "struct<symbol: string, companyName: string, name: string, exchange: string, exchangeShortName: string,"
    " isActivelyTrading: variant, type: string>",
)


@dataclass(frozen=True)
class Universe:
    """Filters on listed securities, combined with AND. Matching is case-insensitive; unset or empty filters are skipped."""

    exchange: str | None = None
    exchange_short_name: str | None = None
    security_type: str | None = None
    active: bool | None = None

    def contains(self) -> Column:
        """Build the membership predicate for rows from ``parse_listing_entries``."""
        predicates = [
            (
                F.col(name) == expected
                if isinstance(expected, bool)
                else F.upper(name) == F.upper(F.lit(expected))
            )
            for name, expected in vars(self).items()
            if expected not in (None, "")
        ]
        return reduce(operator.and_, predicates, F.lit(True))


def parse_listing_entries(responses: DataFrame) -> DataFrame:
    """Parse all stock list responses into one row per entry. Only a JSON ``true`` marks an entry as active."""
    record = F.col("record")
    return parse_records(responses, LISTING).select(
        *ARRIVAL_ORDER,
        record["symbol"].alias("symbol"),
        F.coalesce(empty_to_null(record["companyName"]), record["name"]).alias("name"),
        record["exchange"].alias("exchange"),
        record["exchangeShortName"].alias("exchange_short_name"),
        record["type"].alias("security_type"),
        F.to_json(record["isActivelyTrading"]).eqNullSafe("true").alias("active"),
    )


def get_latest_names(responses: DataFrame) -> DataFrame:
    """Return ``symbol, name`` from the latest entry for each symbol."""
    entries = (
        parse_listing_entries(responses)
        .filter(F.col("symbol") != "")
        .select("symbol", "name", *ARRIVAL_ORDER)
    )
    return get_latest_records(entries, ["symbol"], ARRIVAL_ORDER).select(
        "symbol", "name"
    )


def get_universe_members(
    responses: DataFrame, universes: Mapping[str, Universe]
) -> DataFrame:
    """Return one row per entry and matching ``universe``, in a single pass over the stock lists."""
    memberships = F.array(
        *(F.when(universe.contains(), name) for name, universe in universes.items())
    )
    return parse_listing_entries(responses).withColumn(
        "universe", F.explode(F.array_compact(memberships))
    )


def limit_symbols(symbols: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first ``limit`` symbols in code-point order, or all symbols if ``limit`` is None."""
    keys = symbols.select("symbol")
    return keys if limit is None else keys.orderBy("symbol").limit(limit)
