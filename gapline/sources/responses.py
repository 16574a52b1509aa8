"""Parse records from raw vendor API responses.

Each body is parsed as a variant and then cast to the declared record schema. ``from_json`` is unsuitable:
it treats a single object as a one-element array, and drops an entire array if one element is malformed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HTTP_OK = 200

# Among records with the same key, the one that sorts last by these columns is the latest.
ARRIVAL_ORDER = ("fetched_at", "response_id", "pos")

_END_MARKER = "end of body"


@dataclass(frozen=True)
class Endpoint:
    """A vendor endpoint and the Spark SQL type of its records.

    If ``wrapped`` is set, the record array may also be nested in the ``historical`` field of an object.
    """

    name: str
    record_type: str
    wrapped: bool = False

    def only(self, *keys: str) -> Endpoint:
        """Return a copy with the record schema pruned to ``keys``, to avoid casting unused fields."""
        return replace(self, record_type=build_string_struct(*keys))


def build_string_struct(*keys: str) -> str:
    """Build a struct type of string fields, since the vendor may send quoted or invalid numbers."""
    return f"struct<{', '.join(f'`{key}`: string' for key in keys)}>"


def calls(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the endpoint's responses with the body replaced by ``succeeded`` and ``elements``.

    A call succeeded if it has status 200 and valid JSON of any shape. ``elements`` is its record
    array with non-object elements set to NULL, or NULL if there is no such array.

    Duplicate object keys are valid JSON, and the last value is used. Spark's parser only allows them
    through a session config, which this function sets as a side effect.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    framed_json = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_MARKER}"]'))
    )
    parsed = responses.filter(F.col("endpoint") == endpoint.name).withColumn(
        "_json", _prevent_inlining(F.when(F.col("status") == HTTP_OK, framed_json))
    )
    succeeded = F.try_variant_get("_json", "$[1]", "string").eqNullSafe(_END_MARKER)
    paths = ("$[0]", "$[0].historical") if endpoint.wrapped else ("$[0]",)
    records = F.coalesce(
        *(
            F.try_variant_get("_json", path, f"array<{endpoint.record_type}>")
            for path in paths
        )
    )
    return parsed.withColumns(
        {"succeeded": succeeded, "elements": F.when(succeeded, records)}
    ).drop("body", "_json")


def elements(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Explode successful calls into one row per array element, with ``pos`` and ``record`` (NULL for non-objects)."""
    ok_calls = calls(responses.filter(F.col("status") == HTTP_OK), endpoint)
    exploded = ok_calls.select(
        "*", F.posexplode_outer("elements").alias("pos", "record")
    )
    # An inner explode would make Catalyst infer a size filter that casts every array two more times.
    return exploded.filter(F.col("pos").isNotNull()).drop("succeeded", "elements")


def parse_records(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the ``elements`` that are JSON objects."""
    return elements(responses, endpoint).filter(F.col("record").isNotNull())


def _prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Catalyst does not inline it into downstream filters."""
    return F.explode(F.array(value))
