"""Typing of exported text columns into Spark types.

Exports hold every value as text: padded, blank, sentinel words, junk. These
builders turn such text into typed values without ever failing under ANSI
mode: anything that does not fit the expected shape becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_LOCAL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TRUE_WORDS = ("true", "1", "t")
_FALSE_WORDS = ("false", "0", "f")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim spaces; empty text becomes NULL. Words like ``null`` are kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def to_integer(c, dtype: str = "int") -> Column:
    """Trimmed integer text (leading zeros allowed) to ``dtype``; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))


def to_double(c) -> Column:
    """Trimmed decimal text to double; blanks, words and junk become NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double")).otherwise(
        F.lit(None).cast("double")
    )


def to_flag(c) -> Column:
    """``true/1/t`` and ``false/0/f`` in any case, trimmed; anything else NULL."""
    t = F.lower(F.trim(_col(c)))
    return (
        F.when(t.isin(*_TRUE_WORDS), F.lit(True))
        .when(t.isin(*_FALSE_WORDS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def to_utc_instant(value, offset) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` text read in its offset to a UTC instant.

    A NULL or blank offset means ``+00:00``. Sentinels, date-only text,
    already-zoned text and impossible dates become NULL.
    """
    v = F.trim(_col(value))
    z = F.coalesce(F.nullif(F.trim(_col(offset)), F.lit("")), F.lit("+00:00"))
    return F.when(
        v.rlike(_LOCAL_TIME_TEXT),
        F.try_to_timestamp(F.concat(v, z), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    ).otherwise(F.lit(None).cast("timestamp"))


def _list_items(c) -> Column:
    body = F.trim(F.regexp_replace(_col(c), r"[\[\]]", ""))
    items = F.transform(
        F.split(body, ","),
        lambda x: F.nullif(F.trim(F.regexp_replace(F.trim(x), '"', "")), F.lit("")),
    )
    return F.when(F.coalesce(body, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        items
    )


def to_text_list(c) -> Column:
    """``["a", "b"]`` text to ``array<string>``; NULL, blank and ``[]`` give ``[]``.

    Items are trimmed and unquoted; an empty item is a NULL element.
    """
    return _list_items(c)


def to_int_list(c) -> Column:
    """``[1, 2]`` text to ``array<int>``; an empty or bad item is a NULL element."""
    return F.transform(
        _list_items(c),
        lambda x: F.when(x.rlike(_INT_TEXT), x.try_cast("int")).otherwise(
            F.lit(None).cast("int")
        ),
    )


def row_fingerprint(cols) -> Column:
    """Lower-case hex SHA-256 of the values as text, joined by ``|``.

    NULLs are skipped, so the fingerprint identifies repeated rows but is not
    a key: rows that differ only in which field is NULL can collide.
    """
    parts = [_col(c).cast(T.StringType()) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)
