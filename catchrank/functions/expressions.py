"""Column expressions that carry the library's missing-value rules.

Spark's aggregates skip NULL; the analyses here need the opposite in most
places: a total with one unknown term is unknown.  Division never raises:
a nonzero amount over zero is infinite (so that catch against a zero limit
caps to 1) and zero over zero is missing.  All helpers are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchrank import config

ColumnOrName = Column | str

INF = float("inf")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum that is NULL when any summed value is NULL.

    With ``where``, only rows meeting the condition take part; the result is
    NULL when no row does.
    """
    value = _col(value)
    if where is None:
        return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))
    picked = F.when(where, value)
    return F.when(F.count(picked) == F.count(F.when(where, F.lit(1))), F.sum(picked))


def strict_avg(value: ColumnOrName) -> Column:
    """Mean that is NULL when any value is NULL."""
    value = _col(value)
    return F.when(F.count(value) == F.count(F.lit(1)), F.avg(value))


def strict_max(value: ColumnOrName) -> Column:
    """Maximum that is NULL when any value is NULL."""
    value = _col(value)
    return F.when(F.count(value) == F.count(F.lit(1)), F.max(value))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` that never raises.

    A positive (negative) amount over zero is +inf (-inf), zero over zero and
    any NULL input give NULL.
    """
    num, den = _col(num), _col(den)
    over_zero = F.when(num > 0, F.lit(INF)).when(num < 0, F.lit(-INF))
    return F.when(den == 0, over_zero).otherwise(F.try_divide(num.cast("double"), den.cast("double")))


def finite_or(value: ColumnOrName, default: float) -> Column:
    """The value when it is a finite number, else ``default``."""
    value = _col(value)
    bad = value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(INF))
    return F.when(bad, F.lit(default)).otherwise(value)


def fill_missing(value: ColumnOrName, default: float = 0.0) -> Column:
    """Replace NULL and NaN by ``default``."""
    value = _col(value).cast("double")
    return F.coalesce(F.nanvl(value, F.lit(default)), F.lit(default))


def cap_value(value: ColumnOrName, upper: float = 1.0) -> Column:
    """Upper clamp that keeps NULL (``least`` would turn NULL into the cap)."""
    value = _col(value)
    return F.when(value > upper, F.lit(upper)).otherwise(value)


def coefficient_of_variation(value: ColumnOrName) -> Column:
    """Sample standard deviation over mean of the non-NULL values.

    Zero when undefined (one value, no values, zero mean) or not finite.
    """
    value = _col(value)
    return finite_or(F.try_divide(F.stddev_samp(value), F.avg(value)), 0.0)


def row_sum(cols: list[ColumnOrName] | tuple[ColumnOrName, ...], skip_missing: bool = True) -> Column:
    """Add columns within a row; with ``skip_missing`` a NULL term counts as 0."""
    terms = [F.coalesce(_col(c), F.lit(0.0)) if skip_missing else _col(c) for c in cols]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def scale_by_constant(value: ColumnOrName, divisor: float) -> Column:
    """Divide by a fixed nonzero constant, unclamped."""
    if divisor == 0:
        raise ValueError("divisor must be nonzero")
    return _col(value).cast("double") / F.lit(float(divisor))


def encode_flag(flag: ColumnOrName, yes_value: ColumnOrName) -> Column:
    """Exactly ``yes`` scores ``yes_value``, any other text 0, NULL stays NULL."""
    flag = _col(flag)
    return F.when(flag == config.FLAG_YES, _col(yes_value).cast("double")).when(flag.isNotNull(), F.lit(0.0))


def weighted_value(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Product of a metric value and its weight; NULL if either is NULL."""
    return _col(value) * _col(weight)


def stock_label(*cols: ColumnOrName) -> Column:
    """Concatenate the parts with no separator, a NULL part written ``NA``."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])
