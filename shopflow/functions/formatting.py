"""Display formats of the dashboard, as column expressions.

Money shows as '$1,234.50' (negative amounts as '$-5.00'), counts as
'1,234', and ratings with exactly two decimals ('4.50').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c) -> Column:
    """'$' followed by the amount with thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def count_text(c) -> Column:
    """An integer with thousands separators."""
    return F.format_number(_col(c), 0)


def rating_text(c) -> Column:
    """A number with exactly two decimals and no separators."""
    return F.regexp_replace(F.format_number(_col(c), 2), ",", "")
