"""Column expressions that turn delivered text into typed values.

Every rule trims spaces first and maps anything that fails its guard to
null; nothing here raises on bad input. Guards are regular expressions
anchored with ``\\A`` and ``\\z`` (Java's ``$`` would also match before a
trailing newline), and every cast is a ``try_cast`` behind the guard, so
evaluation order never matters. All of these stay inside whole-stage
codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
BIGINT_MAX = 9223372036854775807
SMALLINT_MAX = 32767

_DIGITS = r"\A[0-9]+\z"
_DIGITS_DOT_ZERO = r"\A[0-9]+(\.0+)?\z"
# Plain signed decimal: digits with an optional fraction, or a dot and digits.
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Same shape, exact to cents: any fraction digits after the second are zeros.
_DECIMAL_CENTS = r"\A[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)\z"
# ISO date, optionally followed by a time, fraction and zone offset.
_ISO_INSTANT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)
_EMAIL = r"\A[^\s@]+@[^\s@]+\.[^\s@]+\z"
_STATE = r"\A[A-Z]{2}\z"
_WINDOW_ID = r"\A[0-9]{4}_Q[1-4]\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing spaces (spaces only, like SQL BTRIM)."""
    return F.trim(col_(c))


def blank_to_null(c: str | Column) -> Column:
    t = trimmed(c)
    return F.when(t != "", t)


def integer(c: str | Column, low: int, high: int, spark_type: str = "bigint",
            allow_dot_zero: bool = False) -> Column:
    """Digits only (optionally a ``.0`` suffix), within [low, high], else null."""
    t = trimmed(c)
    pattern = _DIGITS_DOT_ZERO if allow_dot_zero else _DIGITS
    number = t.try_cast("decimal(38,0)") if not allow_dot_zero else \
        F.regexp_replace(t, r"\.0+\z", "").try_cast("decimal(38,0)")
    return F.when(t.rlike(pattern) & number.between(low, high), number.try_cast(spark_type))


def money(c: str | Column, low: float | None, high_exclusive: float, *,
          signed_magnitude: bool = False, spark_type: str = "decimal(10,2)") -> Column:
    """Plain decimal exact to cents, within range; rejected (null), never rounded.

    ``signed_magnitude`` bounds the absolute value instead of the value, for
    signed amounts such as refunds.
    """
    t = trimmed(c)
    value = t.try_cast("decimal(38,2)")
    if signed_magnitude:
        in_range = F.abs(value) < F.lit(high_exclusive)
    else:
        in_range = (value >= F.lit(low)) & (value < F.lit(high_exclusive))
    return F.when(t.rlike(_DECIMAL) & t.rlike(_DECIMAL_CENTS) & in_range,
                  value.try_cast(spark_type))


def is_money_text(c: str | Column) -> Column:
    """True when trimmed text has the plain decimal shape (any scale)."""
    return trimmed(c).rlike(_DECIMAL)


def share(c: str | Column, scale: int = 4, spark_type: str = "decimal(5,4)") -> Column:
    """Plain decimal in [0, 1], rounded half away from zero to ``scale`` places."""
    t = trimmed(c)
    value = t.try_cast("decimal(38,30)")
    return F.when(t.rlike(_DECIMAL) & value.between(0, 1),
                  F.round(value, scale).try_cast(spark_type))


def instant(c: str | Column) -> Column:
    """ISO date or date-time text to a UTC instant; a missing zone means UTC."""
    t = trimmed(c)
    return F.when(t.rlike(_ISO_INSTANT), t.try_cast("timestamp"))


def wall_date(c: str | Column) -> Column:
    """The calendar date written in ISO date or date-time text, ignoring its zone."""
    t = trimmed(c)
    return F.when(t.rlike(_ISO_INSTANT), F.to_date(t.try_cast("timestamp_ntz")))


def category(c: str | Column, allowed: list[str]) -> Column:
    """Lower-cased label kept only if it is one of ``allowed``."""
    t = F.lower(trimmed(c))
    return F.when(t.isin(allowed), t)


def boolean(c: str | Column) -> Column:
    """'true' / 'false' in any case; anything else is null."""
    t = F.lower(trimmed(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def email(c: str | Column) -> Column:
    """Lower-cased address with one '@', no spaces, and a dot in the domain."""
    t = F.lower(trimmed(c))
    return F.when(t.rlike(_EMAIL), t)


def state(c: str | Column) -> Column:
    """Upper-cased two-letter code."""
    t = F.upper(trimmed(c))
    return F.when(t.rlike(_STATE), t)


def window_id(c: str | Column) -> Column:
    """Measurement window id shaped ``YYYY_Qn``."""
    t = trimmed(c)
    return F.when(t.rlike(_WINDOW_ID), t)


def raw_order(c: str | Column = "_raw_row_id") -> Column:
    """Delivery order of a raw id: its numeric value, or -1 when not all digits."""
    t = col_(c)
    return F.coalesce(F.when(t.rlike(_DIGITS), t.try_cast("decimal(38,0)")),
                      F.lit(-1).cast("decimal(38,0)"))
