"""Synthetic marketplace data covering every data quality issue allowed in the source tables.

Includes orphan rows, hot keys, ties, nulls, negative amounts and durations, fractional seconds,
timestamps in a daylight saving gap, a month with no orders, and spelling variants of the same name.
"""

import random
from datetime import datetime, timedelta

STATES = ["QA", "QB", "qb", "ZZ", ""]
CITIES = [
    "alfa",
    "Alfa",
    "alfa ",
    "álfa",
    "a\u0301lfa",
    "beta",
    "",
    "\U0001f3d9",
    "\uffee",
]
AMOUNTS = [
    "0.00",
    "0.01",
    "9.99",
    "10.00",
    "10.00",
    "19.95",
    "50.00",
    "120.45",
    "999.99",
    "-1.50",
]
MESSAGES = [
    None,
    None,
    "",
    "  ",
    "\n",
    "\t",
    "NULL",
    'a "b", c\\',
    "d\r\ne",
    "ótimo \U0001f600",
]
CATEGORIES = [
    ("brinquedos", "toys"),
    ("jogos", "toys"),
    ("livros", "books"),
    ("sem_nome", None),
    ("sem_uso", "unused"),
    ("", "blank"),
]
NUM_ORDERS = 400


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def make_skewed_key(prefix: str, num_keys: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(num_keys)}"

    def make_address() -> tuple:
        zip_prefix = int(make_skewed_key("", 24))
        state = STATES[zip_prefix % 4] if rng.random() < 0.95 else rng.choice(STATES)
        return f"{zip_prefix:05d}", rng.choice(CITIES), state

    def add_random_hours(timestamp: datetime, min_hours: float, max_hours: float):
        hours = rng.choice(
            [
                rng.uniform(min_hours, max_hours),
                round(rng.uniform(min_hours, max_hours)),
            ]
        )
        return maybe_null(timestamp + timedelta(hours=hours))

    def make_order(order_id: str) -> tuple:
        month = rng.choice([1, 3, 3, 4, 5, 6, 11])
        day = rng.choice([1, 5, 12, 12, 28])
        purchased_at = datetime(2023, month, day, rng.choice([0, 2, 13, 23]), 30)
        status = rng.choice(["delivered"] * 12 + ["canceled", "shipped", "Delivered"])
        event_times = (
            add_random_hours(purchased_at, -1, 30),
            add_random_hours(purchased_at, 0, 90),
            add_random_hours(purchased_at, -5, 600),
        )
        estimated_delivery = purchased_at + timedelta(days=rng.randrange(8, 18))
        return (
            order_id,
            f"c{rng.randrange(NUM_ORDERS + 20)}",
            status,
            purchased_at,
            *event_times,
            estimated_delivery,
        )

    def generate_child_keys(typical_max_rows: int):
        for order_index in range(NUM_ORDERS + 10):
            num_rows = (
                150
                if order_index == 0
                else rng.choice([0, 1, 1, 1, 1, 1, 2, typical_max_rows])
            )
            yield from (
                (f"o{order_index}", position + 2) for position in range(num_rows)
            )

    def make_geolocation() -> tuple:
        zip_prefix = int(make_skewed_key("", 22))
        lat = (
            -30
            + 1.5 * zip_prefix
            + (40 if zip_prefix == 20 else 0)
            + rng.randrange(9) / 100
        )
        lng = -70 + 1.7 * zip_prefix + rng.randrange(9) / 100
        state = STATES[zip_prefix % 4] if rng.random() < 0.9 else "XX"
        city_and_state = maybe_null(rng.choice(CITIES[:3])), maybe_null(state, 0.05)
        return (
            f"{zip_prefix:05d}",
            maybe_null(lat, 1 if zip_prefix == 21 else 0.1),
            maybe_null(lng),
            *city_and_state,
        )

    def make_order_update(update_id: int) -> tuple:
        updated_at = datetime(2023, 12, 1) + timedelta(hours=rng.randrange(40) * 30)
        order_row = make_order(make_skewed_key("o", NUM_ORDERS + 40))
        return update_id, updated_at, *(maybe_null(value, 0.04) for value in order_row)

    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    category_names = [name for name, _ in CATEGORIES if name != "sem_uso"] + [
        "avulso",
        "unknown",
        "toys",
    ]
    payment_methods = ["credit_card"] * 4 + ["voucher", "boleto", "Credit_Card"]
    updates = [make_order_update(update_id) for update_id in range(200)]
    return {
        "orders": [make_order(f"o{n}") for n in range(NUM_ORDERS)],
        "customers": [
            (f"c{n}", make_skewed_key("u", 200), *make_address())
            for n in range(NUM_ORDERS)
        ],
        "sellers": [(f"s{n}", *make_address()) for n in range(28)],
        "categories": CATEGORIES,
        "products": [
            (
                f"p{n}",
                maybe_null(rng.choice(category_names), 0.2),
                *(maybe_null(n % 5, 0.6) for _ in range(7)),
            )
            for n in range(45)
        ],
        "order_items": [
            (
                *key,
                make_skewed_key("p", 48),
                make_skewed_key("s", 30),
                dst_gap_time,
                *rng.choices(AMOUNTS, k=2),
            )
            for key in generate_child_keys(5)
        ],
        "payments": [
            (
                *key,
                rng.choice(payment_methods),
                rng.choice([-1, 0, 1, 1, 2, 3, 12]),
                rng.choice(AMOUNTS),
            )
            for key in generate_child_keys(4)
        ],
        "reviews": [
            (
                f"r{n}",
                order_id,
                rng.randint(1, 5),
                *rng.choices(MESSAGES, k=2),
                dst_gap_time,
                dst_gap_time,
            )
            for order_id, n in generate_child_keys(3)
        ],
        "geolocation": [make_geolocation() for _ in range(700)],
        "order_updates": updates + rng.choices(updates, k=40),
    }
