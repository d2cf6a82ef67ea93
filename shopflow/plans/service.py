"""The product service: the combined raw catalog, whole or one product at a time.

Clients either list every raw product row (both feeds, feed 2 under
canonical names, in arrival order) or look a product up by its exact id,
getting the first raw record with that id or "not found". Lookups are
answered in batches with one join, so a log of millions of lookups costs one
pass over the catalog rather than one scan per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.schemas import PRODUCT_FIELDS


class ProductService:
    """Answers listing and lookup requests over one raw catalog."""

    def __init__(self, raw_catalog: DataFrame):
        self.raw = raw_catalog
        self._first = cat.first_record_by_id(raw_catalog)

    def list_all(self) -> DataFrame:
        """Every raw product row with its arrival-order key."""
        return self.raw

    def get(self, product_id: str) -> DataFrame:
        """Zero or one row: the first raw record with exactly this id."""
        return self._first.where(F.col("product_id") == F.lit(product_id)).select(*PRODUCT_FIELDS)

    def answer(self, requests: DataFrame) -> DataFrame:
        """One response per lookup request: status 200 with the record, or 404."""
        found = self._first.select(*PRODUCT_FIELDS, F.lit(True).alias("_found"))
        j = requests.select("request_id", "requested_at", "product_id").join(found, "product_id", "left")
        status = F.when(F.col("_found").isNotNull(), F.lit(200)).otherwise(F.lit(404))
        return j.select("request_id", "requested_at", status.alias("status"),
                        F.col("product_id").alias("requested_id"),
                        *[F.when(F.col("_found").isNotNull(), F.col(c)).alias(c) for c in PRODUCT_FIELDS[1:]])
