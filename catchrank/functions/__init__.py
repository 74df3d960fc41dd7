"""Column expressions with the library's missing-value rules."""

from catchrank.functions.expressions import (
    cap_value,
    coefficient_of_variation,
    encode_flag,
    fill_missing,
    finite_or,
    ratio,
    row_sum,
    scale_by_constant,
    stock_label,
    strict_avg,
    strict_max,
    strict_sum,
    weighted_value,
)

__all__ = [
    "cap_value",
    "coefficient_of_variation",
    "encode_flag",
    "fill_missing",
    "finite_or",
    "ratio",
    "row_sum",
    "scale_by_constant",
    "stock_label",
    "strict_avg",
    "strict_max",
    "strict_sum",
    "weighted_value",
]
