"""Tests for the order backlog and handover deadline reports against hand-computed results."""

from orderscope.reports.operations import daily_order_backlog, seller_handover_deadlines
from tests.builders import item, order
from tests.support import rows


def day(day_of_month: int, time: str = "23:59:59") -> str:
    return f"2023-01-{day_of_month:02d} {time}"


def test_backlog_tracks_open_and_overdue_orders_by_stage(market_of):
    orders = [
        order(
            "steady", None, "delivered", day(1), day(2), day(3), day(5), promised=day(3)
        ),
        order(
            "shipped early",
            None,
            "shipped",
            day(4),
            day(5),
            day(2),
            None,
            promised=day(1),
        ),
        order("arrived at once", None, "delivered", day(2), None, None, day(2)),
        order("undated", bought=day(1)),
        order("gone", status="unavailable", bought=day(5)),
    ]
    items = [item("steady", 1, price="10.10"), item("steady", 2, price=5), item("gone")]
    backlog_df = daily_order_backlog(market_of(orders=orders, order_items=items))
    assert backlog_df.count() == 5 * 3
    nonzero_df = backlog_df.filter("open_orders + overdue_orders + product_value != 0")
    assert [
        (date.day, *rest, str(value)) for date, *rest, value in rows(nonzero_df)
    ] == [
        (1, "awaiting_approval", 1, 0, "15.10"),
        (2, "awaiting_carrier", 1, 0, "15.10"),
        (3, "in_transit", 1, 0, "15.10"),
        (4, "in_transit", 2, 2, "15.10"),
        (5, "in_transit", 1, 1, "0.00"),
    ]


def test_classifies_each_handover_outcome(market_of):
    at_deadline = day(10, "12:00:00")
    after_deadline = day(10, "18:00:00")
    orders = [
        order("late_handover", shipped=after_deadline, arrived=day(21)),
        order("late_transport", shipped=at_deadline, arrived=day(22)),
        order("on_time", shipped=day(9, "00:00:00"), arrived=day(19)),
        order("recovered", shipped=after_deadline, arrived=day(20)),
        order("unknown", shipped=after_deadline),
        order("open", status="shipped", shipped=after_deadline),
    ]
    items = [item(row[0], item_number) for row in orders for item_number in (1, 2)]
    report_df = seller_handover_deadlines(market_of(orders=orders, order_items=items))
    assert report_df.filter("order_id != outcome").isEmpty()
    assert rows(
        report_df, "outcome", "handover_delay_days", "delivery_deviation_days"
    ) == [
        ("late_handover", 0.25, 1),
        ("late_transport", 0.0, 2),
        ("on_time", -1.5, -1),
        ("recovered", 0.25, 0),
        ("unknown", 0.25, None),
    ]
