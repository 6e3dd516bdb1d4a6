"""Parsing of the event wire format ``timestamp,adId,category,attr[,watched]``.

The rules, applied per line:

* every trailing comma is removed, then the line is split at each comma (no quoting);
* fewer than four fields is malformed;
* fields 2 to 4 are ad_id, category and attr, kept exactly as written;
* field 1, trimmed of characters up to U+0020 at both ends, must be a finite decimal number
  (sign, fraction and exponent allowed); truncated toward zero it is ``ts_ms`` and must fit a
  BIGINT;
* field 5, if present and trimmed likewise, must be a finite number; ``-1`` marks a click
  (``watched_pct`` NULL), anything else is the watched fraction, with no range check;
* later fields are ignored.

Everything is built from JVM-side expressions so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Java's String.trim() removes: every code point up to U+0020.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# Reasons a line is rejected, in the order they are checked.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_WATCHED = "bad_watched"

PARSED_COLUMNS = ["ts_ms", "ad_id", "category", "attr", "watched_pct"]


def edge_trim(text: Column) -> Column:
    """Trim code points up to U+0020 from both ends, as Java's ``String.trim``."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes one U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def is_valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def with_parsed_line(df: DataFrame, line_col: str) -> DataFrame:
    """Add ``ts_ms, ad_id, category, attr, watched_pct`` and ``parse_error`` parsed from ``line_col``.

    ``parse_error`` is NULL for a well-formed line and otherwise names the first failing check.
    The fields are meaningful only where ``parse_error`` is NULL.
    """
    line = F.col(line_col)
    split = df.withColumn("_fields", F.split(F.regexp_replace(line, r",+\z", ""), ",", -1))
    texts = split.withColumns(
        {
            "_nf": F.size("_fields"),
            "_ts_text": edge_trim(F.get("_fields", 0)),
            "_w_text": edge_trim(F.get("_fields", 4)),
        }
    )
    numbers = texts.withColumns(
        {
            "_ts": F.when(
                F.col("_ts_text").rlike(NUMBER_PATTERN),
                F.col("_ts_text").try_cast("decimal(38,18)").try_cast("bigint"),
            ),
            "_w": F.when(
                F.col("_w_text").rlike(NUMBER_PATTERN), F.col("_w_text").try_cast("double")
            ),
        }
    )
    has_watched = F.col("_nf") >= 5
    watched_ok = F.col("_w").isNotNull() & (F.abs("_w") < F.lit(float("inf")))
    error = (
        F.when(line.isNull(), F.lit(NULL_VALUE))
        .when(F.col("_nf") < 4, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(has_watched & ~watched_ok, F.lit(BAD_WATCHED))
    )
    parsed = numbers.withColumns(
        {
            "ts_ms": F.col("_ts"),
            "ad_id": F.get("_fields", 1),
            "category": F.get("_fields", 2),
            "attr": F.get("_fields", 3),
            "watched_pct": F.when(has_watched & (F.col("_w") != -1.0), F.col("_w")),
            "parse_error": error,
        }
    )
    return parsed.drop("_fields", "_nf", "_ts_text", "_w_text", "_ts", "_w")


def _rows_where(parsed: DataFrame, cols: list, keep: Column) -> DataFrame:
    """Keep rows where ``keep`` holds, projecting ``cols``.

    Written as a generator over a one-element array rather than a filter: a filter would be
    pushed below the parsing projections and would re-evaluate the whole parse inside its
    condition, once per reference. The generator reads each parsed field once.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return parsed.select(F.inline(F.when(keep, F.array(F.struct(*fields)))))


def parsed_rows(parsed: DataFrame, cols: list) -> DataFrame:
    """The well-formed rows of :func:`with_parsed_line` output, as ``cols``."""
    return _rows_where(parsed, cols, F.col("parse_error").isNull())


def rejected_rows(parsed: DataFrame, cols: list) -> DataFrame:
    """The malformed rows of :func:`with_parsed_line` output, as ``cols``."""
    return _rows_where(parsed, cols, F.col("parse_error").isNotNull())
