"""Campaign business rules for customer activity, offer conversion and pricing. All arithmetic uses doubles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from pricetide.functions.numbers import is_finite

TICK_SECONDS = 360
MIN_DAY_FACTOR = 1
MAX_DAY_FACTOR = 10
DISCOUNT_PER_MULTIPLIER = 0.5


@dataclass(frozen=True)
class CampaignRules:
    """Campaign thresholds. A tick's day factor scales both the customer's seed and the multiplier."""

    activity_threshold: float = 100.0
    min_impact: float = 0.1
    default_multiplier: float = 0.01
    max_quantity: int = 3

    def is_active(self, day_factor: Column) -> Column:
        """Return whether the customer's activity score exceeds the threshold. Requires a `seed` column."""
        return activity_score(day_factor) > self.activity_threshold

    def sells(self, multiplier: Column, day_factor: Column) -> Column:
        """Return whether an offer to an active customer sells. Null, NaN and infinite multipliers never sell."""
        return is_finite(multiplier) & (multiplier * day_factor >= self.min_impact)

    def default_sells(self, day_factor: Column) -> Column:
        """Return whether an offer sells at the default multiplier, which applies when the model has none."""
        return self.sells(lit(self.default_multiplier), day_factor)


def activity_score(day_factor: Column) -> Column:
    """Compute the customer's activity score from the `seed` column and the day factor."""
    return col("seed").cast("double") * day_factor / 10.0


def sale_price(list_price: Column, multiplier: Column) -> Column:
    """Compute the discounted price without rounding or clamping; a multiplier above 2 makes it negative."""
    return list_price * (1.0 - multiplier * DISCOUNT_PER_MULTIPLIER)
