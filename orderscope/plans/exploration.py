"""Run the exploratory analysis as a single job that publishes the data for every chart."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import NumericType

from orderscope.exploration import distances, orders
from orderscope.frames import Frames, LazyFrames
from orderscope.marketplace import Marketplace
from orderscope.operators.reshape import explode_rows, union_all
from orderscope.sources.snapshots import Snapshot, Store


@dataclass(frozen=True)
class Chart:
    """An exploratory chart's topic, the function that computes its data, and its key columns."""

    topic: str
    compute: Callable[[Marketplace], DataFrame]
    key: tuple[str, ...]


CHARTS = {
    chart.compute.__name__: chart
    for chart in (
        Chart("distributions", orders.feature_distributions, ("feature",)),
        Chart(
            "distributions", orders.feature_histograms, ("feature", "variant", "bin")
        ),
        Chart("distributions", orders.items_per_order, ("items_count",)),
        Chart("outliers", orders.box_statistics, ("chart", "group_value")),
        Chart("outliers", orders.extreme_orders, ("feature", "position", "order_id")),
        Chart("reviews", orders.comments_by_score, ("review_score",)),
        Chart("correlations", orders.spearman_matrix, ("feature_x", "feature_y")),
        Chart("correlations", distances.correlation_sensitivity, ("relationship",)),
        Chart("correlations", orders.scatter_sample, ("order_id",)),
        Chart("correlations", orders.freight_ratio_sample, ("order_id",)),
        Chart("distances", distances.geo_sample_coverage, ()),
        Chart("distances", distances.distance_distribution, ("feature",)),
        Chart("distances", distances.distance_freight_sample, distances.PAIR_KEY),
        Chart("distances", distances.distance_delivery_sample, ("order_id",)),
        Chart("distances", distances.farthest_pairs, ("position", *distances.PAIR_KEY)),
        Chart("installments", orders.installment_value_summary, ("installments",)),
        Chart("installments", orders.installment_value_correlation, ("pair",)),
    )
}


def explore(market: Marketplace, store: Store) -> Snapshot:
    """Publish each of the `CHARTS` under its name. All are small enough to plot on one machine."""
    return store.publish(LazyFrames(CHARTS, lambda name: CHARTS[name].compute(market)))


def flatten_chart_metrics(chart_tables: Frames) -> DataFrame:
    """Unpivot all numeric chart measures into one table: topic, chart, point, measure and value."""

    def unpivot_measures(name: str, chart: Chart) -> DataFrame:
        df = chart_tables[name]
        measures = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType) and field.name not in chart.key
        ]
        return df.select(
            lit(chart.topic).alias("topic"),
            lit(name).alias("chart"),
            concat_ws(" / ", *chart.key).alias("point"),
            explode_rows(
                {"measure": m, "value": col(m).cast("double")} for m in measures
            ),
        )

    return union_all(unpivot_measures(name, chart) for name, chart in CHARTS.items())
