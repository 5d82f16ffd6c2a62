"""Column expressions shared by the operators; all are Spark built-ins."""

from shopledger.functions.calendar import calendar_parts, lifespan_days, year_month
from shopledger.functions.money import amount_dec, exact_mean, price_dec
from shopledger.functions.text import blank_to_null, category, title_case

__all__ = [
    "amount_dec",
    "blank_to_null",
    "calendar_parts",
    "category",
    "exact_mean",
    "lifespan_days",
    "price_dec",
    "title_case",
    "year_month",
]
