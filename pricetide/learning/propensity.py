"""Purchase propensity and churn risk models for a four-week prediction horizon.

Both models are trained the same way. Training features are computed as of one horizon before the cutoff
(the `then` snapshot), and a logistic regression is fitted on the outcomes observed up to the cutoff. The same
features, computed as of the cutoff (the `now` snapshot), are used for scoring. Features are rates and shares
rather than counts, so they are comparable across both dates. For training they are rounded to multiples of
`grid_step`; a smaller step fits more closely but gives the regression more bins to iterate over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    posexplode,
    rint,
    struct,
    transform,
    when,
    zip_with,
)

from pricetide.functions.binding import with_columns_once
from pricetide.functions.utc import utc_date
from pricetide.learning.history import HORIZON_DAYS, filter_lines_before
from pricetide.plans.model_format import MODEL_PRODUCTS
from pricetide.sources.local import array_literal
from pricetide.sources.scratch import materialize, stage

# Half-life of the exponential decay applied to purchase weights.
_HALF_LIFE_DAYS = 60.0
# Smoothing priors: days of exposure for the order rate, and purchase days at the global average product affinity.
_PRIOR_DAYS = 20.0
_AFFINITY_PRIOR_WEIGHT = 4.0
# Features are log-scaled, so this step keeps each rate within an eighth of its true value.
GRID_STEP = 0.25

# Daily purchases are encoded as a bitmask: one bit per model product, plus one for any other product.
_POSITIONS = range(len(MODEL_PRODUCTS))


def _aggregate_history_before(as_of_date: date) -> Column:
    """Build a recency-weighted aggregate of a customer's purchase days before `as_of_date`."""
    age = datediff(lit(as_of_date), "day")
    past_age = when(age > 0, age)
    weight = F.pow(0.5, past_age / _HALF_LIFE_DAYS)
    return struct(
        F.sum(weight).alias("orders"),
        F.min(past_age).alias("silence"),
        F.max(past_age).alias("first_age"),
        array(
            *[
                F.sum(weight * bit_get("bought", lit(position)))
                for position in _POSITIONS
            ]
        ).alias("purchases"),
    )


def _summarize_activity(
    lines: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Return each customer's training (`then`) and scoring (`now`) snapshots, and the purchases `between` them.

    Order lines are first aggregated by day, which deduplicates purchases and caps each customer at one row per day.
    """
    training_cutoff = cutoff - timedelta(HORIZON_DAYS)
    bitmasks = array_literal([1 << position for position in _POSITIONS], "int")
    product_mask = map_from_arrays(array_literal(MODEL_PRODUCTS, "string"), bitmasks)[
        col("product_id")
    ]
    activity = (
        filter_lines_before(lines, cutoff)
        .groupBy("customer_id", utc_date("order_date").alias("day"))
        .agg(
            F.max("order_date").alias("last"),
            bit_or(coalesce(product_mask, lit(1 << len(_POSITIONS)))).alias("bought"),
        )
        .groupBy("customer_id")
        .agg(
            _aggregate_history_before(training_cutoff).alias("then"),
            _aggregate_history_before(cutoff).alias("now"),
            bit_or(when(col("day") >= lit(training_cutoff), col("bought"))).alias(
                "between"
            ),
            F.max("last").alias("last_order"),
        )
    )
    return stage(
        customers.select("customer_id", "created_at", "seed").join(
            activity, "customer_id", "left"
        )
    )


def _with_features(
    activity: DataFrame, snapshot_name: str, as_of_date: date
) -> DataFrame:
    """Add features for the `then` or `now` snapshot. Product affinities are shrunk toward the global average."""
    snapshot = col(snapshot_name)
    orders = coalesce(snapshot["orders"], lit(0.0))
    purchases = coalesce(
        snapshot["purchases"], array_literal([0.0] * len(_POSITIONS), "double")
    )
    purchase_sums = [F.sum(purchases[position]) for position in _POSITIONS]
    global_stats = activity.agg(
        F.max(snapshot["first_age"]), F.sum(orders), *purchase_sums
    ).first()
    history_days, total_orders, *total_purchases = (
        value or 0 for value in global_stats
    )
    global_shares = array_literal(
        [
            (product_total + 0.5) / (total_orders + 1)
            for product_total in total_purchases
        ],
        "double",
    )

    def compute_log_affinity(
        customer_purchases: Column, global_share: Column
    ) -> Column:
        return F.log(
            (
                coalesce(customer_purchases, lit(0.0))
                + _AFFINITY_PRIOR_WEIGHT * global_share
            )
            / (orders + _AFFINITY_PRIOR_WEIGHT)
        )

    tenure_days = datediff(lit(as_of_date), utc_date("created_at"))
    observed_days = greatest(
        least(tenure_days, lit(history_days)), snapshot["first_age"], lit(0)
    )
    exposure = (1 - F.pow(0.5, observed_days / _HALF_LIFE_DAYS)) * (
        _HALF_LIFE_DAYS / log(2)
    )
    order_rate = (orders + 0.5) / (exposure + _PRIOR_DAYS)
    recency_days = coalesce(snapshot["silence"], observed_days)
    # Fraction of the horizon in which the account exists; some customers sign up during or after it.
    horizon_coverage = greatest(
        least(1 + tenure_days / HORIZON_DAYS, lit(1.0)), lit(0.01)
    )
    return with_columns_once(
        activity,
        log_rate=F.log(order_rate * when(orders > 0, 1.0).otherwise(horizon_coverage)),
        log_silence=log1p(recency_days),
        missed_orders=log1p(recency_days * order_rate),
        log_seed=log1p(greatest("seed", lit(0))),
        log_tastes=zip_with(purchases, global_shares, compute_log_affinity),
    )


def _fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: Column, grid_step: float
) -> list[float]:
    """Fit a logistic regression and return its intercept followed by its coefficients.

    Examples are binned by feature values and counted in one pass, so the solver iterates over only a few thousand
    weighted rows. With fewer than two classes, return an intercept-only model of the smoothed base rate.
    """
    binned_features = [
        (rint(col(name) / grid_step) * grid_step).alias(name) for name in features
    ]
    binned_df = materialize(
        training_df.groupBy(
            *binned_features, label.cast("double").alias("label")
        ).count()
    )
    label_counts = dict(binned_df.groupBy("label").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return [
            log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1))
        ] + [0.0] * len(features)
    # Use a solver with a line search: reweighted least squares diverges once bins hold thousands of examples.
    regression = LogisticRegression(weightCol="count", regParam=1e-4)
    model = regression.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            binned_df
        )
    )
    return [
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    ]


def _predict_probability(
    weights: Sequence[float], features: Sequence[Column]
) -> Column:
    """Return the predicted probability, rounded to six decimals to suppress floating-point noise from summation order."""
    intercept, *coefficients = weights
    logit = sum(
        (feature * coefficient for feature, coefficient in zip(features, coefficients)),
        lit(intercept),
    )
    return rint(1e6 / (1 + exp(-logit))) / 1e6


def predict_purchase_propensity(
    lines: DataFrame, customers: DataFrame, cutoff: date, grid_step: float = GRID_STEP
) -> DataFrame:
    """Return a campaign model whose `multipliers` are each customer's probabilities of buying products 00 to 09 in the horizon."""
    activity = _summarize_activity(lines, customers, cutoff)
    training_df = _with_features(
        activity, "then", cutoff - timedelta(HORIZON_DAYS)
    ).select("*", posexplode("log_tastes").alias("position", "log_taste"))
    label = bit_get(coalesce("between", lit(0)), "position")
    weights = _fit_logistic_regression(
        training_df, ["log_rate", "missed_orders", "log_taste"], label, grid_step
    )
    probabilities = transform(
        "log_tastes",
        lambda log_affinity: _predict_probability(
            weights, [col("log_rate"), col("missed_orders"), log_affinity]
        ),
    )
    return stage(
        _with_features(activity, "now", cutoff).select(
            "customer_id", probabilities.alias("multipliers")
        )
    )


def predict_churn_risk(
    lines: DataFrame, customers: DataFrame, cutoff: date, grid_step: float = GRID_STEP
) -> DataFrame:
    """Return each known past buyer's last order time and probability of placing no order in the horizon."""
    activity = _summarize_activity(lines, customers, cutoff)
    features = ["log_rate", "log_silence", "missed_orders", "log_seed"]
    training_df = _with_features(
        activity, "then", cutoff - timedelta(HORIZON_DAYS)
    ).filter(col("then.orders").isNotNull())
    churn_risk = _predict_probability(
        _fit_logistic_regression(
            training_df, features, col("between").isNull(), grid_step
        ),
        [col(name) for name in features],
    )
    buyers = _with_features(activity, "now", cutoff).filter(
        col("last_order").isNotNull()
    )
    return buyers.select("customer_id", "last_order", churn_risk.alias("lapse_risk"))
