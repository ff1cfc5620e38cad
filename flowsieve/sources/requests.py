"""Parse JSON scoring requests: an object mapping feature names to values, or a non-empty array of such objects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, posexplode, transform, when

from flowsieve.functions.arrays import with_pushdown_barrier
from flowsieve.functions.json_text import is_json_value, member_number, member_texts
from flowsieve.sources.uploads import fill_missing_with_zero

STATUS_OK = "ok"


def deduplicate_requests(log_df: DataFrame) -> DataFrame:
    """Return one row per request (request_id, deliveries, body). Duplicates are combined before the shuffle."""
    return log_df.groupBy("request_id").agg(
        count("*").alias("deliveries"), first("body").alias("body")
    )


def request_status(body: Column, objects: Column) -> Column:
    """Return ``ok`` if the body parsed into ``objects``, ``wrong_shape`` for other valid JSON, else ``unreadable``."""
    return (
        when(objects.isNotNull(), STATUS_OK)
        .when(is_json_value(body), "wrong_shape")
        .otherwise("unreadable")
    )


def parse_requests(
    requests_df: DataFrame, feature_headers: Sequence[str], first_only: bool = False
) -> DataFrame:
    """Replace ``body`` with ``status`` and ``vectors`` (one feature vector per object, null for invalid requests).

    Infinities are preserved. Missing or non-numeric fields default to 0.
    """
    objects = F.slice("objects", 1, 1) if first_only else col("objects")
    vectors = transform(
        objects, lambda fields: fill_missing_with_zero(transform(fields, member_number))
    )
    return (
        requests_df.withColumn(
            "objects", with_pushdown_barrier(member_texts(col("body"), feature_headers))
        )
        .withColumns(
            {"status": request_status(col("body"), col("objects")), "vectors": vectors}
        )
        .drop("body", "objects")
    )


def explode_requests(parsed_df: DataFrame) -> DataFrame:
    """Explode valid requests into one row per object, with its ``row_no`` and ``features``."""
    return parsed_df.select(
        "*", posexplode("vectors").alias("row_no", "features")
    ).drop("vectors", "status")


def rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return (request_id, reason) for each invalid request."""
    return parsed_df.filter(col("status") != STATUS_OK).select(
        "request_id", col("status").alias("reason")
    )
