"""Product objects from JSON text, value by value as the sender wrote them.

Spark's own JSON reader turns numbers into doubles and takes a string that
holds an object for an object, so prices could change and bad bodies slip
through. These functions keep the text of each number and tell a JSON array
from anything else. They run in Arrow batches; one text is one landed file or
response, and one text at a time is held as Python objects.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schemas import CANONICAL_TO_ALIAS, PRODUCT_FIELDS

# Numbers with larger exponents than this are cut to so many digits.
MOST_DIGITS = 1000

PRODUCTS_TYPE = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in PRODUCT_FIELDS]))
_ARROW_TYPE = pa.list_(pa.struct([(f, pa.string()) for f in PRODUCT_FIELDS]))


class _Number(str):
    """A JSON number in plain notation."""


def plain_number(text: str) -> str:
    """A JSON number without exponent and needless zeros; one with a fraction keeps a decimal."""
    if "e" in text or "E" in text:
        value, fraction = Decimal(text), "." in text
        if not value:
            return "0.0" if fraction else "0"
        if abs(value.adjusted()) > MOST_DIGITS:
            text = ("-" if value < 0 else "") + ("9" * MOST_DIGITS if value.adjusted() > 0 else "0.0")
        else:
            text = format(value, "f")
        text += ".0" if fraction and "." not in text else ""
    if "." in text:
        text = text.rstrip("0")
        text += "0" if text.endswith(".") else ""
    return text


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


_DECODER = json.JSONDecoder(parse_float=lambda t: _Number(plain_number(t)), parse_int=_Number, parse_constant=_refuse)


def _decoded(text: str):
    try:
        return _DECODER.decode(text)
    except (ValueError, RecursionError):
        return None


def _text(value) -> str | None:
    """A JSON value as text: strings as they are, nested values as JSON."""
    if value is None or isinstance(value, str):
        return value and value.encode("utf-8", "replace").decode()  # half of a surrogate pair is no character
    if isinstance(value, bool):
        return "true" if value else "false"
    quoted = {k: _nested(v) for k, v in value.items()} if isinstance(value, dict) else [_nested(v) for v in value]
    if isinstance(value, dict):
        return "{" + ",".join(f"{_nested(k)}:{v}" for k, v in quoted.items()) + "}"
    return "[" + ",".join(quoted) + "]"


def _nested(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str) and not isinstance(value, _Number):
        return json.dumps(_text(value), ensure_ascii=False)
    return _text(value)


def _product(value) -> dict:
    """The product fields of an object under either name, the canonical one first; all NULL for anything else."""
    if not isinstance(value, dict):
        return dict.fromkeys(PRODUCT_FIELDS)
    return {f: _text(value[f] if value.get(f) is not None else value.get(CANONICAL_TO_ALIAS[f])) for f in PRODUCT_FIELDS}


def array_products(text: str | None) -> list[dict] | None:
    """One product per element of a JSON array; None for any other text."""
    found = _decoded(text.strip(" \t\r\n")) if text else None
    return [_product(v) for v in found] if isinstance(found, list) else None


def feed_products(text: str | None) -> list[dict] | None:
    """The products of a feed file: a JSON array of objects, or one object per line; None for any other text."""
    text = (text or "").strip(" \t\r\n")
    found = _decoded(text) if text.startswith("[") else [_decoded(line) for line in text.split("\n") if line.strip(" \t\r")]
    if not isinstance(found, list) or not all(isinstance(v, dict) for v in found):
        return None
    return [_product(v) for v in found]


def _each(parse: Callable[[str | None], list[dict] | None], texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([], _ARROW_TYPE), *(pa.array([parse(t.as_py())], _ARROW_TYPE) for t in texts)])


@F.arrow_udf(PRODUCTS_TYPE)
def products_of_array(texts: pa.Array) -> pa.Array:
    return _each(array_products, texts)


@F.arrow_udf(PRODUCTS_TYPE)
def products_of_feed(texts: pa.Array) -> pa.Array:
    return _each(feed_products, texts)
