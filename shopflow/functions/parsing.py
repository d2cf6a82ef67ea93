"""Column expressions that turn raw text into typed values.

Everything here is built from Spark's own functions, so it stays inside
whole-stage code generation. Text that does not fit the expected shape
becomes NULL; nothing raises, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# All end at the end of the text (\z): $ would also match before a trailing line break.
# An optional minus sign, digits, and an optional fraction: "12", "-3", "12.70".
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# An optional minus sign and digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# An ISO date, optionally followed by a space or 'T' and a time of day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

LARGEST_COUNT = (1 << 63) - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c) -> Column:
    """True when the text is a plain decimal number; NULL for NULL input."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_decimal(c, scale: int = 2) -> Column:
    """Plain decimal text to decimal(38, scale), rounded half up; else NULL."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast(f"decimal(38,{scale})"))


def parse_count(c) -> Column:
    """Plain decimal text truncated toward zero to a bigint; unparsable or NULL gives 0.

    A number too large for a bigint becomes the largest one, so that range
    checks find it.
    """
    c = _col(c)
    largest = F.when(c.startswith("-"), F.lit(-LARGEST_COUNT)).otherwise(F.lit(LARGEST_COUNT))
    truncated = F.when(is_number_text(c), F.coalesce(c.try_cast("decimal(38,18)").try_cast("bigint"), largest))
    return F.coalesce(truncated, F.lit(0).cast("bigint"))


def parse_int(c) -> Column:
    """Digits with an optional minus sign, within int range, to int; else NULL.

    The pattern rules out spaces and signs the cast itself would accept;
    ``try_cast`` gives NULL outside the int range.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_iso_date(c) -> Column:
    """ISO date text (optionally with a time) naming a real day, to a date; else NULL."""
    c = _col(c)
    # The pattern fixes the shape; the cast rejects days that do not exist.
    return F.when(c.rlike(ISO_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def parse_order_date(c, fmt: str | Column | None = None) -> Column:
    """The day an order date text names, or NULL if it has not exactly the given form.

    ``fmt`` (text or a column) says where the parts are, such as ``dd/MM/yyyy``:
    yyyy, MM and dd stand for four, two and two digits, other characters for
    themselves. Without one, ISO dates are read, with or without a time.
    """
    if fmt is None:
        return parse_iso_date(c)
    c, fmt = _col(c), F.lit(fmt) if isinstance(fmt, str) else fmt
    fits = F.translate(c, "123456789", "000000000") == F.translate(fmt, "yMd", "000")
    parts = [F.substring(c, F.instr(fmt, part), F.lit(len(part))) for part in ("yyyy", "MM", "dd")]
    day = F.when(fits, F.concat_ws("-", *parts).try_cast("date"))
    return F.when(fmt.isNull(), parse_iso_date(c)).otherwise(day)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def null_safe_differs(a, b) -> Column:
    """True when two values differ, NULL counting as equal to NULL."""
    return ~_col(a).eqNullSafe(_col(b))


def json_number_text(c) -> Column:
    """Rewrite a number Spark printed in E-notation ("1.23456785E7") as plain
    decimal text ("12345678.5"), the shortest form a JSON writer would give.
    Other text passes through unchanged."""
    c = _col(c)
    sci = c.rlike(r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+\z")
    digits = F.coalesce(c.try_cast("decimal(38,18)").cast("string"),
                        F.concat(c.try_cast("decimal(38,0)").cast("string"), F.lit(".0")))
    plain = F.regexp_replace(F.regexp_replace(digits, r"0+\z", ""), r"\.\z", ".0")
    return F.when(sci & plain.isNotNull(), plain).otherwise(c)
