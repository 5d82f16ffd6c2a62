"""Thresholds and limits of the analyses, in one place.

The composite runs (:mod:`shopledger.plans.runs`) take an
:class:`AnalysisSettings`; the single operators take the same values as
keyword parameters with the same defaults.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class AnalysisSettings:
    # Value segments: spend at or above high_value is "High Value", at or above
    # medium_value "Medium Value", else "Low Value".
    high_value: float = 1000
    medium_value: float = 100
    # Frequency classes: 1 line "One-time", 2..occasional_max "Occasional",
    # up to regular_max "Regular", anything else "Frequent".
    occasional_max: int = 5
    regular_max: int = 20
    # Cleaning: quantity and unit price must be strictly above these.
    min_quantity: int = 0
    min_unit_price: float = 0
    # Ranking lengths of the main results and of the light-profile results.
    top_products: int = 20
    top_customers: int = 20
    peak_hours: int = 5
    top_light: int = 10
    # Bins of the spend histogram.
    histogram_bins: int = 50


DEFAULT_SETTINGS = AnalysisSettings()
