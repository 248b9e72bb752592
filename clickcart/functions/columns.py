"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURCHASE = "transaction"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
HOUR_MS = 3_600_000.0
WEEK_MS = 7 * 24 * 3600 * 1000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_from_epoch_ms(c="timestamp") -> Column:
    """Epoch milliseconds as a zone-less timestamp holding UTC wall time.

    Adding an interval to the NTZ epoch never consults the session time zone.
    """
    return F.expr(f"timestampadd(MILLISECOND, {c}, {EPOCH_NTZ})") if isinstance(c, str) else \
        F.timestamp_add("MILLISECOND", c, F.expr(EPOCH_NTZ))


def epoch_ms_from_text(c="timestamp") -> Column:
    """Text holding epoch milliseconds or a date-time (UTC wall time) to epoch milliseconds.

    Date-times get an explicit UTC zone before parsing, so the session time
    zone never enters; null stays null and malformed text raises.
    """
    text = F.trim(col_(c))
    return F.when(text.rlike(r"^-?[0-9]+$"), text.cast("bigint")).otherwise(
        F.unix_millis(F.concat(text, F.lit(" UTC")).cast("timestamp")))


def purchase_label(event="event") -> Column:
    """1 when the event is exactly 'transaction' (case and spaces matter), else 0."""
    return F.when(col_(event) == F.lit(PURCHASE), 1).otherwise(0).cast("int")


def is_purchase(event="event") -> Column:
    return F.coalesce(col_(event) == F.lit(PURCHASE), F.lit(False))


def weekday(ts="ts") -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(col_(ts)).cast("int")


def calendar_columns(ts="ts") -> dict[str, Column]:
    hour = F.hour(col_(ts)).cast("int")
    dow = weekday(ts)
    return {
        "hour": hour,
        "dayofweek": dow,
        "year": F.year(col_(ts)).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "is_evening": hour.between(18, 23).cast("int"),
        "is_working_hours": hour.between(9, 17).cast("int"),
    }


def hours_between_ms(earlier_ms, later_ms) -> Column:
    """Fractional hours between two epoch-millisecond values.

    Durations are taken on epoch numbers rather than on zone-less timestamps,
    which would make some Spark date-time functions consult the session zone.
    """
    return (col_(later_ms) - col_(earlier_ms)).cast("double") / F.lit(HOUR_MS)


def safe_ratio(num, den) -> Column:
    """num / den as double, null when den is 0 (ANSI-safe)."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def dot(u="u", v="v") -> Column:
    """Dot product of two float arrays computed in double.

    Null when either side is missing, when the lengths differ, or when the
    result is NaN or infinite.
    """
    u, v = col_(u), col_(v)
    raw = F.aggregate(
        F.zip_with(u, v, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )
    return F.when(
        u.isNotNull() & v.isNotNull() & (F.size(u) == F.size(v)) & ~F.isnan(raw)
        & (F.abs(raw) != F.lit(float("inf"))),
        raw,
    )


def finite_or_null(c) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
