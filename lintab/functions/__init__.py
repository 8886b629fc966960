"""Column expressions shared by the operators."""

from lintab.functions.arith import as_column, greatest_of, ieee_divide, is_finite

__all__ = [
    "as_column",
    "greatest_of",
    "ieee_divide",
    "is_finite",
]
