"""Column names, sentinels and default parameters shared by the operators.

Every operator takes these as keyword arguments; the values here are the
defaults of the forecasting workflow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Imputation fills for store attributes.
DISTANCE_FILL = 100000.0
COMPETITION_YEAR_FILL = 1900
COMPETITION_MONTH_FILL = 1
PROMO2_YEAR_FILL = 2100
PROMO2_WEEK_FILL = 1
CATEGORY_FILL = "missing"

# A competitor strictly closer than this many metres counts as near.
NEAR_COMPETITOR_METRES = 1000.0

# Holiday proximity is capped at this many days, which also stands for "none".
HOLIDAY_DISTANCE_CAP = 999

# Days to Christmas are clipped to [0, CHRISTMAS_CLIP].
CHRISTMAS_CLIP = 60

# Look-back features: lags in days, rolling mean windows, spread window, promo window.
SALES_LAGS = (7, 14, 28, 365)
ROLLING_WINDOWS = (7, 28)
ROLLING_STD_WINDOW = 7
PROMO_WINDOW = 28

# Month tokens of the recurring-promotion interval, matched exactly (case-sensitive).
MONTH_TOKENS = {
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}

# Raw holiday spellings that mean "no holiday" once stripped.
NO_HOLIDAY_SPELLINGS = ("0", "0.0", "nan")

# Normalised holiday codes and their model encoding; anything else encodes as 0.
HOLIDAY_CODES = {"0": 0, "a": 1, "b": 2, "c": 3}

# Holdout split: the last six weeks are validation.
HOLDOUT_WEEKS = 6


@dataclass(frozen=True)
class GBTSettings:
    """Boosted-tree settings; features and rows are drawn anew for each round."""

    learning_rate: float = 0.03
    max_rounds: int = 3000
    patience: int = 100
    max_leaves: int = 128
    min_rows_per_leaf: int = 50
    feature_fraction: float = 0.8
    bagging_fraction: float = 0.8
    seed: int = 42
    max_bins: int = 64

    def replace(self, **kw) -> "GBTSettings":
        values = {**self.__dict__, **kw}
        return GBTSettings(**values)


@dataclass(frozen=True)
class TuningSpace:
    """Ranges of the seeded random search over boosted-tree settings."""

    trials: int = 30
    seed: int = 42
    max_leaves: tuple = (31, 511)
    min_rows_per_leaf: tuple = (20, 300)
    feature_fraction: tuple = (0.5, 1.0)
    bagging_fraction: tuple = (0.5, 1.0)
    extra: dict = field(default_factory=dict)
