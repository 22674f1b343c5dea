"""Daily demand forecast per product: recent demand level multiplied by day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from pricetide.learning.history import HORIZON_DAYS, filter_lines_before
from pricetide.plans.orders import aggregate_daily_units
from pricetide.sources.scratch import stage

LEVEL_HALF_LIFE_WEEKS = 4.0
SEASONALITY_HALF_LIFE_WEEKS = 26.0
# A product's own weekday shares outweigh the global prior only once it has sold this many units.
_PRIOR_UNITS = 20_000.0


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    cutoff: date,
    days: int = HORIZON_DAYS,
    level_half_life: float = LEVEL_HALF_LIFE_WEEKS,
    seasonality_half_life: float = SEASONALITY_HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast daily `units` for every catalog product for `days` days, starting at the cutoff.

    Uses every week since a product's first order line, weighted by exponential decay. Half-lives are in weeks.
    """
    daily_units = aggregate_daily_units(
        filter_lines_before(lines, cutoff).join(products, "product_id", "left_semi")
    )
    age_weeks = ceil(datediff(lit(cutoff), "order_day") / 7)
    units = col("units").cast("double")
    decay = 0.5 ** (1 / level_half_life)
    level = (
        F.sum(units * F.pow(decay, age_weeks - 1))
        * (1 - decay)
        / (1 - F.pow(decay, F.max(age_weeks)))
    )
    weighted_units = units * F.pow(0.5, (age_weeks - 1) / seasonality_half_life)
    weekday_totals = [
        F.sum(when(F.weekday("order_day") == weekday, weighted_units))
        for weekday in range(7)
    ]
    by_weekday = array(*[greatest(total, lit(0.0)) for total in weekday_totals])
    history = stage(
        daily_units.groupBy("product_id").agg(
            level.alias("weekly"), by_weekday.alias("by_weekday")
        )
    )
    global_totals = [
        total or 0.0
        for total in history.agg(
            *[F.sum(col("by_weekday")[day]) for day in range(7)]
        ).first()
    ]
    global_shares = lit(
        [(total + 1) / (sum(global_totals) + 7) for total in global_totals]
    )

    weekday = F.weekday("forecast_day")
    product_total = aggregate("by_weekday", lit(0.0), lambda acc, x: acc + x)
    share = (col("by_weekday")[weekday] + _PRIOR_UNITS * global_shares[weekday]) / (
        product_total + _PRIOR_UNITS
    )
    return (
        products.select("product_id")
        .join(history, "product_id", "left")
        .withColumn(
            "forecast_day",
            explode(sequence(lit(cutoff), date_add(lit(cutoff), days - 1))),
        )
        .select(
            "product_id",
            "forecast_day",
            greatest(col("weekly") * share, lit(0.0)).alias("units"),
        )
    )
