"""Small shop dataset with ties, nulls, skewed keys and invalid records. All data is synthetic."""

import random
from datetime import date, datetime, timedelta

HOT_CUSTOMER = 7
HOT_ORDER = 1000

NAMES = [
    *(
        "Mara Quill",
        " mara quill ",
        "Mara Quil",
        "Mara Quilt",
        "Mara Quilts",
        "Mára Quill",
    ),
    *(
        "Mára Quill",
        "MÁra Quill",
        "Mara \U0001f98auill",
        "Mraa Quill",
        "Guest",
        "Guests",
    ),
    *('Ode, "Lin"\\', "Two\nLines\r\n", "x" * 50, "", None),
]
CITIES = ["Northwick"] * 6 + ["northwick ", "Sud/Est, Old", "Éden", "Éden", "", None]
METHODS = ["card", "card", "Card", "card ", "cash", "ｚ", "\U0001f4b3", "", None]
CATEGORIES = ["Tea", "Tea", "Rugs", "Rugs", "Maps", "tea", "ｚ", "\U0001f375", "", None]
AMOUNTS = [
    *["500.00"] * 6,
    "0.00",
    "0.01",
    "-500.00",
    "999.99",
    "1000.00",
    "3000.00",
    "3000.01",
]

# Deliberately malformed strings, mixed with valid edge cases.
DATE_TEXTS = [
    *(
        "2026-02-30",
        "0000-01-01",
        "2026-1-5",
        "2026-01",
        "2026-01-05\n",
        "\t2026-01-05",
        "",
    ),
    *("２026-01-05", " 2026-01-05  ", "2024-02-29", "2025-06-01", None),
]
MONEY_TEXTS = [
    *("1e3", "1.", ".5", "1,5", "", "- 1", "99999999.995", "9" * 60, "12\n", "NaN"),
    *(
        "+007.005",
        "-0.005",
        "99999999.994",
        "1.004" + "9" * 60,
        "0" * 60 + "1",
        " 3 ",
        None,
    ),
]
QUANTITY_TEXTS = ["1.0", "2147483648", "two", "", "-2147483648", " +03 ", "0", None]


def _random_date(rng):
    """Return a random date, biased toward month ends and the 30- and 60-day boundaries."""
    start = rng.choice([date(2023, 1, 31), date(2024, 12, 1), date(2025, 8, 2)])
    return start + timedelta(rng.choice([0, 0, 1, 30, 31, 60, 61, 91, 121, 151, 152]))


def _maybe_null(rng, value, null_rate=0.08):
    return None if rng.random() < null_rate else value


def _random_order_values(rng, customer_ids):
    customer_id = HOT_CUSTOMER if rng.random() < 0.34 else rng.choice(customer_ids)
    amount = (
        rng.choice(AMOUNTS)
        if rng.random() < 0.8
        else f"{rng.randrange(900_000) / 100:.2f}"
    )
    values = customer_id, _random_date(rng), amount
    return *(_maybe_null(rng, value, 0.04) for value in values), rng.choice(METHODS)


def _add_ingestion_metadata(rng, rows):
    """Prepend an arrival id, a batch id and a timestamp near the start of US DST, then shuffle."""
    hour_offsets = [0, 1, 2, 24, 25, 26, 50]
    ingested_rows = [
        (
            arrival_id,
            0 if rng.random() < 0.3 else arrival_id // 2,
            datetime(2026, 3, 7, 1, 30)
            + timedelta(
                hours=rng.choice(hour_offsets), microseconds=rng.choice([-1, 0, 0, 1])
            ),
            *row,
        )
        for arrival_id, row in enumerate(rows, 1)
    ]
    return rng.sample(ingested_rows, len(ingested_rows))


def _generate_incoming_tables(rng, customers, order_ids):
    def random_key(existing_keys, new_keys):
        return rng.choice(
            [None, new_keys[0], rng.choice(existing_keys), *rng.sample(new_keys, 9)]
        )

    def random_text(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    customer_ids = [row[0] for row in customers]
    new_customers = range(500, 580)
    new_orders = range(5000, 5200)
    new_items = range(9000, 9900)
    redelivered = [
        (i, name, day and str(day), city) for i, name, day, city in customers[:12]
    ]
    incoming_customers = [
        (
            random_key(customer_ids, new_customers),
            random_text("Nell Orrin", ["y" * 51, "\U0001f98a" * 50, None]),
            random_text("2026-01-02", DATE_TEXTS),
            random_text("Northwick", ["z" * 30 + " ", *CITIES]),
        )
        for _ in range(120)
    ]
    orders = [
        (
            random_key(order_ids, new_orders),
            random_key(new_customers, [HOT_CUSTOMER] * 80 + customer_ids),
            random_text("2026-01-07", DATE_TEXTS),
            random_text("12.50", MONEY_TEXTS),
            random_text("card", ["m" * 21, *METHODS]),
        )
        for _ in range(300)
    ]
    items = [
        (
            random_key(range(100), new_items),
            random_key(order_ids, new_orders),
            random_text("Tea", ["c" * 31, *CATEGORIES]),
            random_text("2", QUANTITY_TEXTS),
            random_text("6.25", MONEY_TEXTS),
        )
        for _ in range(300)
    ]
    return {
        "incoming_customers": _add_ingestion_metadata(
            rng, redelivered + incoming_customers
        ),
        "incoming_orders": _add_ingestion_metadata(rng, orders),
        "incoming_order_items": _add_ingestion_metadata(rng, items),
    }


def _generate_change_log(rng, customer_ids, order_ids):
    changes = [
        (
            change_id,
            datetime(2026, 3, 8, 1) + timedelta(minutes=rng.randrange(0, 200, 5)),
            rng.choice(["insert", "insert", "update", "delete", "delete", "DELETE"]),
            rng.choice(
                [HOT_ORDER, rng.choice(order_ids[:80]), rng.randrange(5000, 5040)]
            ),
            *_random_order_values(rng, customer_ids),
        )
        for change_id in range(300)
    ]
    changes += rng.sample(changes, 40)
    return rng.sample(changes, len(changes))


def _generate_campaign_tables(rng, customer_ids):
    def random_campaign_date(*offsets):
        return _maybe_null(rng, date(2026, 4, 1) + timedelta(rng.choice(offsets)))

    members = []
    for customer_id in customer_ids[:180] + customer_ids[-3:]:
        campaign = rng.choice(["Spring", "Spring", "spring ", "", None, "No controls"])
        is_control = _maybe_null(rng, campaign != "No controls" and rng.random() < 0.3)
        members.append((customer_id, campaign, random_campaign_date(0, 1), is_control))

    def generate_events(count):
        for event_id in range(count):
            customer_id, _, amount, _ = _random_order_values(rng, customer_ids)
            yield event_id, customer_id, random_campaign_date(
                -1, 0, 1, 2, 45, 90, 91, 92
            ), amount

    return {
        "campaign_members": members,
        "campaign_contacts": list(generate_events(300)),
        "followup_orders": list(generate_events(300)),
    }


def generate_edge_case_tables(seed=1):
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    customer_ids = [-(2**63), *range(220), 2**63 - 1]
    order_ids = [-(2**63), *range(HOT_ORDER, HOT_ORDER + 800), 2**63 - 1]
    customers = [
        (
            customer_id,
            rng.choice(NAMES),
            _maybe_null(rng, _random_date(rng)),
            rng.choice(CITIES),
        )
        for customer_id in customer_ids
    ]
    buyer_ids = [*customer_ids, 400, 401]
    orders = [
        (order_id, *_random_order_values(rng, buyer_ids)) for order_id in order_ids
    ]
    items = [
        (
            item_id,
            _maybe_null(
                rng, rng.choice([HOT_ORDER, *rng.sample([*order_ids, 3000, 3001], 2)])
            ),
            rng.choice(CATEGORIES),
            _maybe_null(rng, rng.choice([1, 1, 1, 2, 0, -1])),
            _maybe_null(
                rng, rng.choice(["500.00", "500.00", "250.00", "0.00", "19.99"])
            ),
        )
        for item_id in range(2200)
    ]
    items.append((2200, HOT_ORDER + 1, "Maps", 2**31 - 1, "99999999.99"))
    return {
        "shop_customers": customers,
        "shop_orders": rng.sample(orders, len(orders)),
        "shop_order_items": items,
        **_generate_incoming_tables(rng, customers, order_ids),
        "order_changes": _generate_change_log(rng, buyer_ids, order_ids),
        **_generate_campaign_tables(rng, buyer_ids),
    }
