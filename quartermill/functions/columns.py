"""Helpers for naming columns and for evaluating expensive expressions once."""

import hashlib
import re
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import array, get, inline, struct, transform


def named_struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it."""
    return get(transform(array(value), body), 0)


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for ``select`` so that downstream filters do not recompute them.

    Predicate pushdown through a plain projection inlines the projected expression into the filter,
    which doubles the cost of parsing. Spark does not push the filter below a generator.
    """
    return inline(array(named_struct(**columns)))


def sanitize_column_name(name: str, taken: Collection[str] = ()) -> str:
    """Return a catalog-safe name for a source column.

    Catalogs are case-insensitive and reject many characters, while the source treats ``Status`` and
    ``status`` as distinct. Simple lowercase names are unchanged. Other names, and those in ``taken``, get a
    hash suffix derived only from the name, so every load maps them to the same column.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name) and name not in taken:
        return name
    stem = (
        re.sub(r"[^a-z0-9]+", "_", name.lower()).lstrip("_0123456789")[:40].rstrip("_")
    )
    digest = hashlib.sha256(name.encode("utf-8", "surrogatepass")).hexdigest()[:10]
    return f"{stem or 'column'}_{digest}"
