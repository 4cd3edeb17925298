"""Dashboard marts: unrounded tables at a declared grain that a BI tool can slice freely."""

from orderscope.frames import Frames, LazyFrames
from orderscope.marketplace import Marketplace
from orderscope.marts import dashboard

MARTS = {
    mart.__name__: mart
    for mart in (
        dashboard.dashboard_orders,
        dashboard.dashboard_order_categories,
        dashboard.dashboard_order_sellers,
        dashboard.dashboard_order_geography,
        dashboard.dashboard_payments,
        dashboard.dashboard_installment_orders,
    )
}


def all_marts(market: Marketplace) -> Frames:
    """Return all `MARTS` keyed by name, each built lazily on first access."""
    return LazyFrames(MARTS, lambda name: MARTS[name](market))
