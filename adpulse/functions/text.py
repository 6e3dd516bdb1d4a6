"""Text rendering: report lines, the wall clock, and profile text.

Double rendering needs the shortest decimal that reads back as the same double. The JVM's
``Double.toString`` is neither always shortest nor always plain, so that one step runs as an
Arrow-batched pandas UDF; it only ever sees report rows, one per engaged window.
"""

from __future__ import annotations

import sys

from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_DAY_MS = 86_400_000

# Ship this module's functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _plain_shortest(x: float | None) -> str | None:
    if x is None or pd.isna(x):
        return None
    text = repr(float(x))
    if text in ("inf", "-inf", "nan"):
        return text
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    if "." not in text:
        text += ".0"
    return text


@F.pandas_udf(StringType())
def _shortest_double_text(values: pd.Series) -> pd.Series:
    return values.map(_plain_shortest)


def double_text(value: Column) -> Column:
    """Shortest round-trip decimal of a double, in plain notation with a digit after the point."""
    return _shortest_double_text(value)


def clock_text(epoch_ms: Column) -> Column:
    """Epoch milliseconds as the UTC wall clock ``HH:mm:ss`` (24-hour, zero-padded)."""
    of_day = F.pmod(epoch_ms, F.lit(_DAY_MS))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(of_day / 3_600_000).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000).cast("int"),
        F.floor(F.pmod(of_day, F.lit(60_000)) / 1000).cast("int"),
    )


def report_line(latency_ms: Column, category: Column, avg_score: Column, clock: Column) -> Column:
    """``(latency,category,avg,HH:mm:ss)`` with nothing added between the fields."""
    return F.concat(
        F.lit("("),
        latency_ms.cast("string"),
        F.lit(","),
        F.coalesce(category, F.lit("null")),
        F.lit(","),
        double_text(avg_score),
        F.lit(","),
        clock,
        F.lit(")"),
    )


def profile_text(entries: Column) -> Column:
    """A profile as ``[counts] [categories]`` in first-seen order, e.g. ``[6, 1] [sports, music]``."""
    ordered = F.sort_array(entries)
    counts = F.transform(ordered, lambda e: e["n"].cast("string"))
    categories = F.transform(ordered, lambda e: e["category"])
    return F.concat(
        F.lit("["),
        F.array_join(counts, ", ", "null"),
        F.lit("] ["),
        F.array_join(categories, ", ", "null"),
        F.lit("]"),
    )
