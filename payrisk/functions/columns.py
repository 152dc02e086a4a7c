"""Column expressions shared by rules, checks and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Lower-case UUID text, 8-4-4-4-12 hexadecimal digits.  \z ends a text even before a line break.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_H = r"[0-9a-fA-F]{1,4}"


def _ipv6_forms() -> list[str]:
    """IPv6 has eight groups; an IPv4 address may end it in place of two, and :: stands for one group or more."""
    forms = [rf"({_H}:){{7}}{_H}", rf"({_H}:){{6}}{_IPV4}"]
    for before in range(8):
        left = rf"{_H}(:{_H}){{{before - 1}}}::" if before else "::"
        after = 7 - before
        ends = [rf"({_H}(:{_H}){{0,{after - 1}}})?"] if after else [""]
        if after >= 2:
            ends.append(rf"({_H}:){{0,{after - 2}}}{_IPV4}")
        forms += [left + end for end in ends]
    return forms


IP_PATTERN = rf"^({'|'.join([_IPV4, *_ipv6_forms()])})\z"


def micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column (exact, UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def is_admitted(status: str = "status", amount: str = "amount") -> Column:
    """A successful transaction with a positive amount (status text is exact)."""
    return (F.col(status) == F.lit("success")) & (F.col(amount) > F.lit(0))


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def rounded_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to two places, as decimal(16,2).

    Computed in integer hundredths, ``(200 * |s| + n) div (2 * n)``, so the
    rounding is exact for integer inputs at any group size.
    """
    s = total.cast("long")
    n = n.cast("long")
    magnitude = int_div(F.lit(200) * F.abs(s) + n, F.lit(2) * n)
    hundredths = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, (hundredths.cast(T.DecimalType(18, 0)) / F.lit(100))
                  .cast(T.DecimalType(16, 2)))


def labels_joined(pairs: list[tuple[Column, str]]) -> Column:
    """Labels of the true conditions, in the given order, joined by ', '."""
    return F.concat_ws(", ", *[F.when(cond, F.lit(label)) for cond, label in pairs])
