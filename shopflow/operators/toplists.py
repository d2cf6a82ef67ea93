"""The best products of many date ranges at once, in Arrow batches.

A block holds the daily sales of some products. Running totals over its days
give each product's sum over a range as one difference, so a range costs one
look at two rows of totals, however many days or lines it covers.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Running totals (days times products) held at a time.
CELLS = 4_000_000

TOP_SCHEMA = "shape int, k_category string, k_brand string, start_date date, end_date date, product_id string, cents decimal(38,0), units bigint"
_CENTS = pa.decimal128(38, 0)


def _whole_numbers(cents: pa.ChunkedArray) -> np.ndarray:
    """64-bit numbers, or Python's where a sum might not fit into 64 bits."""
    if (pc.sum(pc.abs(cents)).as_py() or 0) < 1 << 62:
        return cents.cast(pa.int64()).to_numpy()
    return np.array([int(c) for c in cents.to_pylist()], object)


def _running(values: np.ndarray, day: np.ndarray, product: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    totals = np.zeros(shape, values.dtype)
    np.add.at(totals, (day + 1, product), values)
    return np.cumsum(totals, axis=0)


def best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function of a block's daily sales and the ranges asked for: up to k products for each range.

    The k best of the whole are among the k best of the blocks. Ties go to the
    smaller product id.
    """
    def best(sales: pa.Table, ranges: pa.Table) -> pa.Table:
        ids = sales["product_id"].combine_chunks().dictionary_encode()
        by_id = pc.array_sort_indices(ids.dictionary).to_numpy().astype(np.int64)
        rank = np.empty(len(by_id), np.int64)
        rank[by_id] = np.arange(len(by_id))
        product = rank[ids.indices.to_numpy()]
        days, day = np.unique(sales["order_date"].cast(pa.int32()).to_numpy(), return_inverse=True)
        cents, units = _whole_numbers(sales["cents"]), sales["units"].to_numpy()
        first = np.searchsorted(days, ranges["start_date"].cast(pa.int32()).to_numpy(), "left")
        after = np.searchsorted(days, ranges["end_date"].cast(pa.int32()).to_numpy(), "right")
        rows, products, revenue, quantity = [], [], [cents[:0]], [units[:0]]
        width = max(k, CELLS // (len(days) + 1))
        for low in range(0, len(by_id), width):
            here = (product >= low) & (product < low + width)
            at = day[here], product[here] - low, (len(days) + 1, min(width, len(by_id) - low))
            sums, counts, sold = (_running(v[here], *at) for v in (cents, units, np.ones(len(day), np.int32)))
            for i, (a, b) in enumerate(zip(first, after)):
                found = np.flatnonzero(sold[b] - sold[a])
                value = (sums[b] - sums[a])[found]
                if len(found) > k:
                    among = value >= np.partition(value, len(value) - k)[len(value) - k]
                    found, value = found[among], value[among]
                order = np.argsort(-value, kind="stable")[:k]
                found = found[order]
                rows.append(np.full(len(found), i))
                products.append(by_id[found + low])
                revenue.append(value[order])
                quantity.append((counts[b] - counts[a])[found])
        found = np.concatenate([np.zeros(0, np.int64), *rows])
        total = np.concatenate(revenue)
        total = pa.array([Decimal(c) for c in total], _CENTS) if total.dtype == object else pa.array(total).cast(_CENTS)
        keys = ranges.select(["shape", "k_category", "k_brand", "start_date", "end_date"]).take(pa.array(found))
        names = ids.dictionary.take(pa.array(np.concatenate([np.zeros(0, np.int64), *products])))
        return (keys.append_column("product_id", names).append_column("cents", total)
                .append_column("units", pa.array(np.concatenate(quantity))))
    return best
