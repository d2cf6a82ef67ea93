"""Landed product-API responses: classify each fetch and parse its body.

A response table has one row per fetch: ``seq`` (rising in time),
``fetched_at``, the HTTP ``status`` (NULL when the connection failed) and
the response ``body`` text. Only a successful response whose body is a JSON
array carries products; every object of that array becomes one raw product
row under canonical field names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schemas import PRODUCT_FIELDS
from shopflow.sources.jsontext import products_of_array


def fetch_outcome(status: Column, objects: Column) -> Column:
    """'connection_failed', 'http_error', 'not_an_array' or 'ok'."""
    return (F.when(status.isNull(), F.lit("connection_failed"))
            .when(status >= 400, F.lit("http_error"))
            .when(objects.isNull(), F.lit("not_an_array"))
            .otherwise(F.lit("ok")))


def classify_fetches(responses: DataFrame) -> DataFrame:
    """Each fetch with its outcome and the products of its body (NULL unless ok).

    Stored bodies compress so well that one file split holds very many of them.
    They are dealt anew by their size, so that no task parses more than a few.
    Spark would parse a body again for each filter by what it holds, unless the
    function counts as one that may not be repeated.
    """
    body = F.when(F.col("status") < 400, F.col("body"))
    return (responses.hint("rebalance")
            .withColumn("objects", products_of_array.asNondeterministic()(body))
            .withColumn("outcome", fetch_outcome(F.col("status"), F.col("objects"))))


def products_of_fetches(fetches: DataFrame) -> DataFrame:
    """One raw product row per element of each classified fetch that is ok."""
    exploded = fetches.where(F.col("outcome") == "ok").select("seq", "fetched_at", F.posexplode("objects").alias("pos", "o"))
    return exploded.select("seq", "fetched_at", F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"o.{f}").alias(f) for f in PRODUCT_FIELDS])


def parse_api_payloads(responses: DataFrame) -> DataFrame:
    """Raw product rows, one per element of each successful array body.

    ``pos`` is the element's 0-based index; one that is no object has no
    values. Alias keys map to canonical names, the canonical value winning
    unless it is null. Strings stay exactly as they are; numbers get their
    shortest plain decimal form.
    """
    return products_of_fetches(classify_fetches(responses))


def response_summary(responses: DataFrame) -> DataFrame:
    """Fetches counted by outcome, with the product objects each outcome delivered."""
    c = classify_fetches(responses)
    return (c.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.sum(F.when(F.col("objects").isNotNull(), F.size("objects")).otherwise(0))
                 .cast("bigint").alias("n_objects"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at")))
