"""Column expressions that normalise feed values into stored types.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
Strict conversions rely on ANSI mode (Spark's default): bad text raises instead of
turning into NULL, so a malformed feed value stops a load rather than hiding in it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_utc(ms: str | Column) -> Column:
    """Epoch milliseconds as a zoneless UTC wall-clock timestamp.

    Adding to a zoneless epoch keeps the result independent of the session time zone
    (``timestamp_millis`` followed by a cast would shift with it).
    """
    return F.timestamp_add("MILLISECOND", _col(ms), utc_midnight("1970-01-01"))


def epoch_ms_utc_date(ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds instant."""
    return F.to_date(epoch_ms_to_utc(ms))


def strict_date(text: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; impossible dates such as 2024-02-30 raise."""
    return F.to_date(_col(text), "yyyy-MM-dd")


def observation_value(text: str | Column) -> Column:
    """An observation's text as a double: exactly ``.`` means no observation (NULL);
    any other text must be a decimal number, so NaN, Infinity and 1.5d raise."""
    t = _col(text)
    wrong = F.raise_error(F.concat(F.lit("not a number: "), t)).cast("double")
    number = F.when(t.rlike(_NUMBER), t.cast("double")).otherwise(wrong)
    return F.when(t.isNull() | (t == F.lit(".")), F.lit(None).cast("double")).otherwise(number)


def round_to_long(value: str | Column) -> Column:
    """Round to the nearest integer, exact halves to even, as a bigint.

    A plain cast would truncate 4027681845999.9995 to 4027681845999.
    """
    return F.rint(_col(value)).cast("bigint")


def london_date(utc_ts: str | Column) -> Column:
    """The Europe/London calendar date of a zoneless UTC timestamp, DST applied."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit("Europe/London"), _col(utc_ts)))


def snapshot_label(ticker: str | Column, statement: str | Column, day: str | Column) -> Column:
    """File label of a saved statement document: ``{ticker}_{STATEMENT}{YYYY-MM-DD}``."""
    return F.concat(_col(ticker), F.lit("_"), _col(statement), F.date_format(_col(day), "yyyy-MM-dd"))


def is_json_object(text: str | Column) -> Column:
    """True when the text is a JSON object (not an array, scalar, plain text or NULL)."""
    return parses_as_json(text) & F.json_object_keys(_col(text)).isNotNull()


def parses_as_json(text: str | Column) -> Column:
    """True when the text is one valid JSON document, of any length; a repeated key is allowed.

    Such a text makes an array of length 1 when put in brackets.
    """
    in_brackets = F.concat(F.lit("["), _col(text), F.lit("]"))
    return F.coalesce(F.json_array_length(in_brackets) == 1, F.lit(False))


def http_ok(status: str | Column) -> Column:
    """A 2xx HTTP status."""
    s = _col(status)
    return (s >= 200) & (s <= 299)


def utc_midnight(day: str | _dt.date) -> Column:
    """A zoneless timestamp literal at 00:00 of a day, built from text so that neither
    the Python nor the session time zone can shift it."""
    return F.lit(f"{_dt.date.fromisoformat(str(day)).isoformat()} 00:00:00").cast("timestamp_ntz")


def date_literal(day: str | _dt.date) -> Column:
    """A date literal from ``YYYY-MM-DD`` text (or a date)."""
    return F.lit(_dt.date.fromisoformat(str(day)).isoformat()).cast("date")
