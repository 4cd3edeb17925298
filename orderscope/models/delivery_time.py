"""Predict an order's delivery time from features available at purchase.

A linear regression on log delivery time uses distance, the estimated delivery date and the order's
contents. The log transform reduces the influence of rare orders that take months. Predictions are
then adjusted by a per-seller effect estimated from the residuals.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from orderscope.frames import Frames
from orderscope.functions.conditions import is_true
from orderscope.functions.times import SECONDS_PER_DAY, seconds_between
from orderscope.marketplace import Marketplace
from orderscope.operators.joins import salted_lookup
from orderscope.operators.percentiles import median, percentiles
from orderscope.operators.ranks import with_row_number
from orderscope.operators.reshape import aggregate, alias_columns
from orderscope.sources.scratch import materialize

PURCHASE_ORDER = ("order_purchase_timestamp", "order_id")
TRAIN_FRACTION = Fraction(4, 5)
RIDGE_PENALTY = 0.005

# Shrink each seller's effect toward 0 as if they had this many extra orders with zero residual.
SELLER_PRIOR_ORDERS = 8


def _safe_log1p(value: Column | str) -> Column:
    """Return log(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def _features() -> dict[str, Column]:
    promised_seconds = seconds_between(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    return {
        "log_distance": _safe_log1p("distance_km"),
        "root_distance": sqrt(zeroifnull("distance_km")),
        "unlocated": isnull("distance_km").cast("double"),
        "interstate": zeroifnull(col("crosses_states").cast("double")),
        "log_promised_days": _safe_log1p(promised_seconds / SECONDS_PER_DAY),
        "log_items": _safe_log1p("units"),
        "log_value": _safe_log1p("value"),
        "log_freight_per_item": _safe_log1p(col("freight") / col("units")),
    }


def build_order_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build the model features for order facts of any status. Features are never null."""
    shipment_stats = aggregate(
        shipments,
        "order_id",
        distance_km=F.max("distance_km"),
        crosses_states=bool_or(col("seller_state") != col("customer_state")),
        units=F.sum("items_count"),
        value=F.sum("product_value").cast("double"),
        freight=F.sum("freight_value").cast("double"),
    )
    return orders.join(shipment_stats, "order_id", "left").select(
        *PURCHASE_ORDER, "delivery_time_days", *alias_columns(_features())
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """A fitted delivery time model. Its methods use `shipments` to map orders to sellers."""

    regression: PipelineModel
    seller_effects: DataFrame
    longest_log_days: float

    @classmethod
    def fit(cls, features_df: DataFrame, shipments: DataFrame) -> "DeliveryTimeModel":
        """Fit on materialized `build_order_features` output with no null delivery times."""
        labelled_df = features_df.withColumn("label", _safe_log1p("delivery_time_days"))
        stages = [
            VectorAssembler(inputCols=list(_features()), outputCol="features"),
            LinearRegression(regParam=RIDGE_PENALTY, solver="normal"),
        ]
        regression = Pipeline(stages=stages).fit(labelled_df)
        residuals = regression.transform(labelled_df).select(
            "order_id", (col("label") - col("prediction")).alias("residual")
        )
        effects = aggregate(
            salted_lookup(shipments, residuals, "order_id", spread_by="seller_id"),
            "seller_id",
            effect=F.sum("residual") / (count("*") + SELLER_PRIOR_ORDERS),
        )
        return cls(
            regression, materialize(effects), labelled_df.agg(F.max("label")).first()[0]
        )

    def predict(self, features_df: DataFrame, shipments: DataFrame) -> DataFrame:
        """Add `predicted_days` to the order features, clipped to [0, training maximum]."""
        effects = aggregate(
            salted_lookup(
                shipments, self.seller_effects, "seller_id", spread_by="order_id"
            ),
            "order_id",
            effect=avg("effect"),
        )
        scored_df = self.regression.transform(features_df).join(
            effects, "order_id", "left"
        )
        log_days = greatest(col("prediction") + zeroifnull("effect"), lit(0))
        days = expm1(least(log_days, lit(self.longest_log_days)))
        # Round to remove floating-point noise from nondeterministic summation order.
        return scored_df.select(
            *features_df.columns, F.round(days, 4).alias("predicted_days")
        )


def backtest(market: Marketplace) -> Frames:
    """Backtest the model on delivered orders using a chronological train/test split.

    Returns `predictions` for both splits and an `evaluation` comparing the test mean absolute
    error with a baseline that always predicts the training median. Shipments with location data
    are read three times, so `market` should share them.
    """
    orders = market.delivered_orders().filter(isnotnull("delivery_time_days"))
    shipments = market.shipments("location")
    features_df = materialize(
        build_order_features(orders, shipments).withColumn("is_test", _is_test(orders))
    )
    train_df = features_df.filter(~col("is_test"))
    if train_df.isEmpty():
        scored_df = features_df.withColumn("predicted_days", expm1("log_promised_days"))
    else:
        scored_df = DeliveryTimeModel.fit(train_df, shipments).predict(
            features_df, shipments
        )
    predictions = materialize(
        scored_df.select("order_id", "is_test", "delivery_time_days", "predicted_days")
    )
    return {"predictions": predictions, "evaluation": _evaluate(predictions)}


def _is_test(orders: DataFrame) -> Column:
    """Return a condition matching orders placed after the earliest `TRAIN_FRACTION` of orders."""
    numerator, denominator = TRAIN_FRACTION.as_integer_ratio()
    numbered = with_row_number(
        orders.select(*PURCHASE_ORDER), PURCHASE_ORDER, "position", "orders"
    )
    train_df = numbered.filter(
        col("position") * denominator <= col("orders") * numerator
    )
    cutoff_df = materialize(aggregate(train_df, last=F.max(struct(*PURCHASE_ORDER))))
    return ~is_true(struct(*PURCHASE_ORDER) <= cutoff_df.scalar())


def _evaluate(predictions: DataFrame) -> DataFrame:
    train_df = predictions.filter(~col("is_test"))
    baseline = percentiles(train_df, days=median("delivery_time_days")).first()["days"]
    actual = col("delivery_time_days")
    baseline = lit(baseline).cast("double")
    return aggregate(
        predictions.filter("is_test"),
        test_orders=count("*"),
        training_median_days=baseline,
        model_error_days=avg(F.abs(actual - col("predicted_days"))),
        baseline_error_days=avg(F.abs(actual - baseline)),
    )
