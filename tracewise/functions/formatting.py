"""Display formats used by the dashboard and report datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact-count units: thousands, millions, billions, trillions.
COMPACT_UNITS = (("K", 3), ("M", 6), ("B", 9), ("T", 12))


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def rounded_quotient(total: Column, n: Column) -> Column:
    """``total / n`` as a whole number, halves rounded away from zero; null when ``n`` is 0.

    Integer arithmetic: a decimal quotient is rounded once for its own scale already.
    """
    size = _whole_quotient(F.abs(total) * 2 + n, F.nullif(n, F.lit(0)) * 2)
    return F.when(total < 0, -size).otherwise(size)


def compact_count(c: Column | str) -> Column:
    """Counts as the dashboard shows them: ``950``, ``8.3K``, ``1M``.

    Below 1000 the plain integer. Otherwise the value in K, M, B or T with at
    most one decimal, rounded half away from zero in integer arithmetic,
    a trailing ``.0`` dropped; the unit is chosen after rounding, so 999950
    gives ``1M`` rather than ``1000K``.
    """
    n = _as_col(c).cast("bigint")
    magnitude = F.abs(n)
    sign = F.when(n < 0, F.lit("-")).otherwise(F.lit(""))
    scaled = None
    # Take the first unit whose rounded value stays below 1000 (T otherwise).
    for i, (unit, exp) in enumerate(COMPACT_UNITS):
        tenth = 10 ** (exp - 1)
        tenths = _whole_quotient(magnitude + F.lit(tenth // 2), F.lit(tenth))
        digit = tenths % 10
        text = F.concat(sign, _whole_quotient(tenths, F.lit(10)).cast("string"),
                        F.when(digit > 0, F.concat(F.lit("."), digit.cast("string"))).otherwise(F.lit("")),
                        F.lit(unit))
        if i + 1 < len(COMPACT_UNITS):
            fits = tenths < 10000
            scaled = F.when(fits, text) if scaled is None else scaled.when(fits, text)
        else:
            scaled = scaled.otherwise(text)
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(magnitude < 1000, n.cast("string"))
            .otherwise(scaled))


def thousands(c: Column | str) -> Column:
    """An integer with comma thousands separators: ``12,345``."""
    return F.format_number(_as_col(c).cast("bigint"), 0)


def usd_text(c: Column | str) -> Column:
    """Money as ``$1,234.50``: two decimals, halves rounded away from zero.

    Pass the exact decimal amount; rounding happens in decimal arithmetic, so
    the text never depends on binary floating point.
    """
    amount = F.round(_as_col(c).cast("decimal(38,6)"), 2)
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def grade_severity(score: Column | str) -> Column:
    """Severity of a finding from its unrounded score in 0..1.

    At least 0.8 is ``critical``, at least 0.5 ``warn``, anything else
    (including a missing score) ``info``.
    """
    s = _as_col(score)
    return (F.when(s >= 0.8, F.lit("critical"))
            .when(s >= 0.5, F.lit("warn"))
            .otherwise(F.lit("info")))
