"""Column expressions shared by the jobs: trimming, money and ratios."""

from storewise.functions.columns import (
    full_name,
    line_revenue,
    normalised_email,
    safe_ratio,
    trim_spaces,
)

__all__ = ["full_name", "line_revenue", "normalised_email", "safe_ratio", "trim_spaces"]
