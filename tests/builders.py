"""Source row builders with defaults, so tests specify only the relevant fields."""

DEFAULT_TIMESTAMP = "2023-01-10 12:00:00"


def order(
    order_id,
    customer=None,
    status="delivered",
    bought=DEFAULT_TIMESTAMP,
    approved=None,
    shipped=None,
    arrived=None,
    promised="2023-01-20 00:00:00",
):
    """Build an order row. The customer ID defaults to the order ID."""
    return (
        order_id,
        customer or order_id,
        status,
        bought,
        approved,
        shipped,
        arrived,
        promised,
    )


def customer(customer_id, buyer=None, zip_prefix="01000", city="alfa", state="QA"):
    return customer_id, buyer or customer_id, zip_prefix, city, state


def seller(seller_id, zip_prefix="01000", city="alfa", state="QA"):
    return seller_id, zip_prefix, city, state


def product(product_id, category=None):
    return product_id, category, *[1] * 7


def item(order_id, number=1, price=10, freight=1, product_id="p", seller_id="s"):
    return order_id, number, product_id, seller_id, DEFAULT_TIMESTAMP, price, freight


def payment(order_id, number=1, method="credit_card", installments=1, value=10):
    return order_id, number, method, installments, value


def review(order_id, score, review_id="r", message=None, title=None):
    return (
        review_id,
        order_id,
        score,
        title,
        message,
        DEFAULT_TIMESTAMP,
        DEFAULT_TIMESTAMP,
    )


def geocode(zip_prefix, lat, lng, city="alfa", state="QA"):
    return zip_prefix, lat, lng, city, state


def update(update_id, changed_at, updated_row):
    return update_id, changed_at, *updated_row
