"""Synthetic tables for a small retail chain, covering the edge cases their schemas allow.

The data includes many nulls, ties, zero and very large amounts, duplicate rows, unknown ids, hot keys, labels whose
code point order differs from their UTF-16 order, and deliberately malformed CSV lines.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.rows import LAYOUTS, TODAY, make_staged_lines

EDGE_CASE_LABELS = ["茶", "tea", "Tea", "tea ", "", "ｱ", "🌱"]
EDGE_CASE_TEXTS = [
    "無糖の緑茶 Green TEA",
    "100%果汁_A\\1",
    "豆",
    "ＢＢＱ bbq BBQ",
    "!?",
    "CAFÉ 🌱緑茶\n緑茶茶茶",
    '"甘い", (徳用',
    "  ",
]
EDGE_CASE_KEYWORDS = [
    "緑茶",
    "%",
    "_",
    "",
    "tea",
    "0%汁",
    "a\\1",
    "café",
    "_緑",
    "(徳",
    " ",
    "茶_緑",
    "none",
    "豆",
    "b%b%b%q",
    ".",
    "🌱",
]
BAD_FIELDS = [
    "",
    "NULL",
    '"NULL"',
    "null",
    '""',
    " 1",
    "-0",
    "+1",
    "１",
    "1.0",
    "1.25",
    "12345678901",
    "TRUE",
    "yes",
]
BAD_FIELDS += [
    "2024-02-29",
    "2100-02-29",
    "2026-9-01",
    "24:00:00",
    "7:00:00",
    '"a""b"',
    '"open',
    '"a"b',
    "a,b",
    "\t",
]
BAD_FIELDS += [
    "🌱" * 3,
    "🌱" * 5,
    "長" * 2000,
    "長" * 2001,
    '"' + '""' * 2000 + '"',
    "back\\",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def pick_or_null(*options):
        return None if rng.random() < 0.15 else rng.choice(options)

    def pick_skewed(options):
        return options[0] if rng.random() < 1 / 3 else rng.choice(options)

    def random_past_date(max_days: int) -> date:
        return TODAY - timedelta(rng.randint(0, max_days))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    product_ids = [f"P{i:05d}" for i in range(1, 46)]
    customer_ids = [f"C{i:09d}" for i in range(40)]
    store_ids = [f"S{i:04d}" for i in range(1, 6)]

    products = [
        {
            "product_id": product_id,
            "product_name": pick("緑茶", "Tea 100%", "豆 S, M", "Café"),
            "brand_name": pick_or_null("甲", "乙", "BBQ"),
            "manufacturer_name": pick("maker", "Maker", "maker "),
            "category_large": pick("青果", "惣菜", "飲みもの", "ｱ", "🌱"),
            "category_medium": pick_or_null(*EDGE_CASE_LABELS),
            "category_small": pick_or_null("小", "small"),
            "unit_price": pick_or_null(0, 100, 250, 9_999_999_999),
            "cost_price": pick_or_null(0, 60, 300, 9_999_999),
            "unit_volume": pick_or_null("500", "約2"),
            "unit_measure": pick_or_null("g"),
            "launch_date": pick_or_null(
                random_past_date(90), random_past_date(900), TODAY + timedelta(9)
            ),
            "product_description": pick_or_null(*EDGE_CASE_TEXTS),
            "is_new_product": pick_or_null(True, False, False),
        }
        for product_id in product_ids[:-2]
    ]
    customers = [{"customer_id": customer_ids[0]}] + [
        {
            "customer_id": customer_id,
            "gender": pick_or_null("F", "F", "F", "M", "f"),
            "age_group": pick_or_null("30s", "30s", "40s", "70s+"),
            "prefecture": pick_or_null(*EDGE_CASE_LABELS),
            "membership_tier": pick_or_null("basic", "plus", "royal", "royal", "Royal"),
            "family_size": pick_or_null(1, 4),
            "has_children": pick_or_null(True, True, False),
            "occupation": pick_or_null(*EDGE_CASE_LABELS),
        }
        for customer_id in customer_ids[1:-2]
    ]
    stores = [
        {
            "store_id": store_id,
            "store_name": "本店",
            "prefecture": pick_or_null(*EDGE_CASE_LABELS),
            "store_format": pick_or_null("SM", "sm"),
        }
        for store_id in store_ids[:-1]
    ]

    transactions = []
    while len(transactions) < 2400:
        receipt = {
            "basket_id": pick_skewed(
                ["B000000007", *(f"B{rng.randint(8, 3000):09d}" for _ in range(20))]
            ),
            "transaction_date": pick(
                *(random_past_date(75) for _ in range(8)),
                random_past_date(500),
                date(2025, 10, 1),
            ),
            "transaction_time": pick_or_null(
                0, 3600, 35_999, 36_000, 50_400, 64_800, 82_800, 86_399
            ),
            "customer_id": pick_skewed(customer_ids[: rng.randint(2, 40)]),
            "store_id": pick_skewed(store_ids),
            "day_of_week": pick_or_null("月", "日", "Mon"),
        }
        for _ in range(pick(1, 2, 3, 4, 6)):
            transactions.append(
                {
                    **receipt,
                    "transaction_id": (
                        f"{pick(*'TTTTTTTTX')}{len(transactions):09d}"
                        if len(transactions) != 1000
                        else "T000001000"
                    ),
                    "product_id": pick_skewed(product_ids[: pick(3, 45)]),
                    "quantity": pick_or_null(*[1] * 30, 2, 3, 0, -1, -1, 99_999),
                    "unit_selling_price": pick_or_null(0, 99, 100),
                    "discount_amount": pick_or_null(0, 0, 5, -5),
                    "sales_amount": pick_or_null(
                        *[100, -100, 0, 1, 201, 25] * 20, 9_999_999_999
                    ),
                }
            )

    inventory = [
        {
            "inventory_date": TODAY - timedelta(days_ago),
            "store_id": store_id,
            "product_id": product_id,
            "stock_quantity": pick_or_null(-3, 0, 2, 5, 6, 99_999_999),
            "reorder_point": pick_or_null(1, 5),
            "safety_stock": pick_or_null(2, 6),
            "days_of_supply": pick_or_null(
                Decimal("30.0"), Decimal("30.1"), Decimal("-0.1")
            ),
            "last_replenishment_date": pick_or_null(random_past_date(20)),
        }
        for days_ago in (0, 2, 3)
        for store_id in store_ids
        for product_id in rng.sample(product_ids, 15)
    ]

    def random_timestamp(day: date) -> datetime:
        return datetime.combine(day, pick(time(), time(6), time.max))

    prediction_log = [
        {
            "prediction_id": f"id-{i}",
            "prediction_timestamp": random_timestamp(random_past_date(45)),
            "sales_date": random_past_date(60),
            "category_medium": pick_or_null(*EDGE_CASE_LABELS[:3]),
            "sales_lag_1": pick_or_null(
                0.0, 0.0, 0.0, -0.0, 5.0, rng.uniform(-10, 500)
            ),
            "sales_lag_7": pick_or_null(7.0),
            "predicted_sales": pick_or_null(0.1, rng.uniform(-10, 500)),
            "actual_sales": pick_or_null(
                0.0, 0.1, 0.1, -50.0, float(rng.randint(1, 500)), None
            ),
        }
        for i in range(700)
    ]
    run_times = [
        datetime(2026, 9, 4),
        datetime(2026, 9, 3, 23, 59, 59),
        *(random_timestamp(random_past_date(50)) for _ in range(9)),
    ]
    forecasts = [
        {
            "forecast_date": created_at.date() + timedelta(days_ahead),
            "category_medium": category,
            "predicted_sales": pick(-2.5, 0.5, 100.25),
            "created_at": created_at,
        }
        for created_at in run_times
        for category in rng.sample([*EDGE_CASE_LABELS, "never sold"], 4)
        for days_ahead in range(1, 8)
    ]
    requests = [
        {
            "request_id": i,
            "query_text": pick_or_null(*EDGE_CASE_KEYWORDS, *EDGE_CASE_TEXTS),
            "category_large": pick(None, None, None, "青果", "🌱"),
            "manufacturer_name": pick(None, None, None, "maker"),
            "max_price": pick(None, None, None, 0, 100),
            "is_new_product": pick(None, None, None, True, False),
        }
        for i in range(150)
    ]
    updates = [
        {
            "update_id": i,
            "product_id": pick_skewed(product_ids),
            "updated_at": random_timestamp(random_past_date(1)),
            "product_description": pick_or_null(
                *EDGE_CASE_TEXTS, "  新茶 ", "\N{IDEOGRAPHIC SPACE}新茶\n"
            ),
        }
        for i in range(60)
    ]

    tables = {
        "product_master": products,
        "customer_master": customers,
        "store_master": stores,
        "pos_transactions": with_duplicates(transactions),
        "inventory": with_duplicates(inventory),
    }
    staged_lines = make_staged_lines("notes.csv", "a", "b") + make_staged_lines(
        "inventory_and_store_master.csv", "header", "S1,both,,,,,"
    )
    for name, rows in tables.items():
        records = [_format_csv_line(name, rng.choice(rows), rng) for _ in range(240)]
        header = ",".join(LAYOUTS[name].columns)
        noise_lines = ["", "   ", "\t", header, records[0]]
        staged_lines += make_staged_lines(
            f"{name}.csv", "\N{BYTE ORDER MARK}" + header, *records[:120], *noise_lines
        )
        staged_lines += make_staged_lines(
            f"_再送 {name}*[1]+%20.csv.gz", *records[100:200]
        )
        staged_lines += make_staged_lines(
            f"{name}_blank_header.csv", "", *records[200:]
        )
        staged_lines += make_staged_lines(
            f"{name}_empty.csv", header
        ) + make_staged_lines(f"{name}.CSV", header, records[0])
    return {
        **tables,
        "staged_lines": rng.sample(staged_lines, len(staged_lines)),
        "prediction_log": prediction_log,
        "forecast_results": with_duplicates(forecasts),
        "search_requests": requests,
        "description_updates": with_duplicates(updates),
    }


def _format_csv_line(table_name: str, row: dict, rng: random.Random) -> str:
    fields = []
    for field in LAYOUTS[table_name].fields:
        value = row.get(field.name)
        text = "" if value is None else str(value).replace("\n", " ")
        if field.kind == "time" and value is not None:
            text = f"{value // 3600:02d}:{value // 60 % 60:02d}:{value % 60:02d}"
        should_quote = '"' in text or "," in text or rng.random() < 0.2
        fields.append('"' + text.replace('"', '""') + '"' if should_quote else text)
    while rng.random() < 0.5:
        fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
    return ",".join(fields)
