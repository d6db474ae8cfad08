"""Column expressions used by the operators: text, wages, dates and rounding."""

from laborlens.functions.dates import as_timestamp, month_key, parse_date_text
from laborlens.functions.rounding import percent, round_exact, round_half_even, thousands
from laborlens.functions.text import (
    casefold,
    contains_any,
    decimal_value,
    folded_in,
    integer_value,
    is_integer_text,
    nonblank,
    starts_with_any,
    upper_state,
    ustrip,
)
from laborlens.functions.wages import (
    annual_wage,
    annualize,
    is_unit_outlier,
    normalize_pay_unit,
    parse_amount,
    unit_cutoff,
)

__all__ = [
    "annual_wage",
    "annualize",
    "as_timestamp",
    "casefold",
    "contains_any",
    "decimal_value",
    "folded_in",
    "integer_value",
    "is_integer_text",
    "is_unit_outlier",
    "month_key",
    "nonblank",
    "normalize_pay_unit",
    "parse_amount",
    "parse_date_text",
    "percent",
    "round_exact",
    "round_half_even",
    "starts_with_any",
    "thousands",
    "unit_cutoff",
    "upper_state",
    "ustrip",
]
