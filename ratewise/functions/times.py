"""Timestamp parsing and calendar attributes (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.text import strip_ws

# The three layouts accepted for batch review times, tried in order.  Numbers
# may lack leading zeros; the shape is checked by a pattern and the calendar by
# the parser, so February 30 gives null.
_Y, _MO, _D = r"[0-9]{4}", r"(1[0-2]|0?[1-9])", r"(3[01]|[12][0-9]|0?[1-9])"
_H, _MI, _S = r"(2[0-3]|[01]?[0-9])", r"[0-5]?[0-9]", r"[0-5]?[0-9]"
BATCH_TIME_LAYOUTS = [
    (rf"^{_Y}-{_MO}-{_D} {_H}:{_MI}:{_S}$", "yyyy-M-d H:m:s"),
    (rf"^{_Y}/{_MO}/{_D} {_H}:{_MI}$", "yyyy/M/d H:m"),
    (rf"^{_Y}-{_MO}-{_D}T{_H}:{_MI}:{_S}$", "yyyy-M-d'T'H:m:s"),
]

# ISO-8601 date or date-time with optional fraction and offset.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_batch_time(col) -> Column:
    """Strict batch time: trimmed text in one of ``BATCH_TIME_LAYOUTS``.

    The result is the naive wall-clock time as written (a timestamp read in
    the UTC session); anything else, including dates without a time,
    fractions and offsets, gives null.
    """
    s = strip_ws(col)
    branches = [
        F.when(s.rlike(pattern), F.try_to_timestamp(s, F.lit(layout)))
        for pattern, layout in BATCH_TIME_LAYOUTS
    ]
    return F.coalesce(*branches)


def parse_iso_utc(col) -> Column:
    """Lenient ISO-8601 read: no offset means UTC, an offset is applied.

    White space is slow to look for, so only text that is no time as it stands is stripped.
    """
    c, s = _c(col), strip_ws(col)
    return (F.when(c.rlike(ISO_DATETIME_PATTERN), c.try_cast(T.TimestampType()))
            .when(s.rlike(ISO_DATETIME_PATTERN), s.try_cast(T.TimestampType())))


def strict_iso_utc(col) -> Column:
    """ISO-8601 read that fails the query on any non-null unreadable value."""
    c = _c(col)
    unreadable = F.raise_error(F.concat(F.lit("not an ISO-8601 time: "), c)).cast(T.TimestampType())
    return F.coalesce(parse_iso_utc(c), F.when(c.isNotNull(), unreadable))


def utc_date(col) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_c(col))


def date_key(col) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp."""
    d = F.to_date(_c(col))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday0(col) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def calendar_columns(date_col) -> list[Column]:
    """date_key, date, year, month, quarter, day_of_week, is_weekend."""
    d = _c(date_col)
    dow = day_of_week_sunday0(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
    ]


def iso_text(col) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss``, with six fraction digits only
    when the microseconds are not zero, and no offset."""
    c = _c(col)
    return F.when(
        F.date_format(c, "SSSSSS") == "000000", F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def iso_timestamps_everywhere(col, data_type: T.DataType) -> Column:
    """Rewrite every timestamp inside ``col`` (any depth) as ISO-8601 text.

    Walks the schema: structs are rebuilt field by field, arrays through
    ``transform`` and maps through ``transform_values``; other values pass
    unchanged.
    """
    c = _c(col)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return iso_text(c)
    if isinstance(data_type, T.StructType):
        if not any(_has_timestamp(f.dataType) for f in data_type.fields):
            return c
        fields = [iso_timestamps_everywhere(c.getField(f.name), f.dataType).alias(f.name)
                  for f in data_type.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(data_type, T.ArrayType):
        if not _has_timestamp(data_type.elementType):
            return c
        return F.transform(c, lambda x: iso_timestamps_everywhere(x, data_type.elementType))
    if isinstance(data_type, T.MapType):
        if not _has_timestamp(data_type.valueType):
            return c
        return F.transform_values(
            c, lambda _k, v: iso_timestamps_everywhere(v, data_type.valueType))
    return c


def _has_timestamp(data_type: T.DataType) -> bool:
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(data_type, T.StructType):
        return any(_has_timestamp(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _has_timestamp(data_type.elementType)
    if isinstance(data_type, T.MapType):
        return _has_timestamp(data_type.keyType) or _has_timestamp(data_type.valueType)
    return False
