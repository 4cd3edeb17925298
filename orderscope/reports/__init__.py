"""Business reports. Each is a function that takes a `Marketplace` and returns a DataFrame.

Rates and shares are percentages. Only final values are rounded, half away from zero, and division
by zero returns null.
"""

from orderscope.frames import Frames, LazyFrames
from orderscope.marketplace import Marketplace
from orderscope.reports import (
    customers,
    delivery,
    geography,
    payments,
    products,
    reviews,
    sales,
    sellers,
)

# Reports published by every refresh.
REPORTS = {
    report.__name__: report
    for report in (
        sales.business_kpis,
        sales.monthly_dynamics,
        products.category_performance,
        products.top_products,
        customers.purchase_frequency,
        customers.customer_value,
        customers.new_vs_returning,
        customers.cohort_retention,
        customers.buyer_rfm,
        geography.customer_states,
        geography.top_cities,
        geography.seller_states,
        geography.geolocation_coverage,
        geography.distance_summary,
        sellers.top_sellers,
        sellers.seller_concentration,
        payments.payment_methods,
        payments.installment_distribution,
        payments.installment_usage,
        payments.multiple_payments,
        payments.primary_payment_value,
        delivery.delivery_performance,
        delivery.fulfillment_stages,
        delivery.monthly_delivery,
        delivery.state_delivery,
        delivery.freight_metrics,
        delivery.state_freight,
        reviews.review_metrics,
        reviews.satisfaction_distribution,
        reviews.monthly_reviews,
        reviews.reviews_by_timeliness,
    )
}


def all_reports(market: Marketplace) -> Frames:
    """Return all `REPORTS` keyed by name, each computed lazily on first access."""
    return LazyFrames(REPORTS, lambda name: REPORTS[name](market))
