"""Small synthetic test tables with the data quality problems their schemas allow.

Values are sampled from low-cardinality domains, so ties, duplicates and conflicts are common.
Every nullable column contains nulls.
"""

import random
from datetime import UTC, datetime, timedelta

from orderloom.schemas import LOCATION_COLUMNS
from tests.helpers import csv_record

PRODUCTS = ["", "p1", *(f"P{number}" for number in range(1, 25))]
DOMAINS = {
    "row_id": range(-3, 900),
    "order_id": ["", "o1", "Ó1", "O1 ", *(f"O{number}" for number in range(1, 70))],
    "order_date": [
        "1970-01-01",
        "2012-02-29",
        "2014-12-31",
        "2015-01-01",
        "2015-06-15",
        "2015-12-31",
        "2016-01-01",
    ],
    "ship_date": ["2011-01-01", "2015-06-20"],
    "ship_mode": ["Ground", "GROUND", "Air", ""],
    "customer_segment": ["Household", "household", "Business"],
    "city": [
        "",
        "Lima",
        "lima",
        "Lima ",
        "São Paulo",
        "Sao Paulo",
        "São Paulo",
        "Évry",
        "évry",
        "北京",
    ],
    "state": ["", "North", "South"],
    "country": ["Peru", "Brazil"],
    "continent": ["America", "Ásia", "Europe"],
    "product_id": PRODUCTS[:8] * 6 + PRODUCTS,
    "category": ["Office", "office", "Garden"],
    "sub_category": ["Desks", "Lamps", "Hoses", ""],
    "product_name": ['Desk, 60"', "Lamp", "lamp", "Ａ", "\U0001f33f"],
    "quantity": [-2, 0, 1, 1, 2, 5, 40],
    "unit_price": ["0", "0.01", "20", "50", "100", "100", "250", "1234.57"],
    "discount_perc": ["-5", "0", "0", "0", "12.5", "33.33", "100", "150"],
    "discount_pct": ["-0.05", "0", "0.25", "0.33", "60"],
    "unit_manufacturing_cost": ["0", "10.01", "60", "300"],
    "unit_shipping_cost": ["-1", "0", "1", "1", "2.5", "5", "90"],
    "order_priority": [
        "High",
        "High\r",
        "High \r",
        " HIGH\r\n",
        "high\n",
        "High\t",
        "Highest",
        "\r",
        "",
        "Low",
    ],
    "returned": ["Yes", "Yes", "YES", "yes", "Yes ", "Yes\n", "No", ""],
    "location_id": range(1, 16),
    "sub_category_id": range(1, 9),
    "category_id": range(1, 7),
}
BAD_FIELDS = {
    "row_id": ["#REF", "1.0", "9223372036854775808"],
    "order_date": ["2/30/2015", "1/5/15", "2015-01-05", " 1/5/2015"],
    "city": ["x" * 101, '"cut off', 'in"side', "two,fields"],
    "quantity": ["two", "2147483648", "1e3"],
    "unit_price": ["$5", ".5", "5.", "99999999.995", '"1,000"'],
}


def generate_messy_tables(seed=7):
    """Return generated rows for each standard table, keyed by table name."""
    rng = random.Random(seed)

    def random_row(**overrides):
        values = {
            name: None if rng.random() < 0.1 else rng.choice(domain)
            for name, domain in DOMAINS.items()
        }
        return values | overrides

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_timestamp():
        return datetime(2016, 1, 1, tzinfo=UTC) + timedelta(
            hours=6 * rng.randrange(-2, 6)
        )

    def random_location():
        return {column: rng.choice(DOMAINS[column]) for column in LOCATION_COLUMNS}

    def random_csv_line(line_no):
        invalid_fields = {
            name: rng.choice(values)
            for name, values in BAD_FIELDS.items()
            if rng.random() < 0.2
        }
        return {
            "file_name": "sales.csv",
            "line_no": line_no,
            "line_text": csv_record(**{"row_id": line_no, **invalid_fields}),
        }

    rare_product_rows = [
        random_row(
            product_id=f"R{number // 2}", product_name=f"Rare {(number + 1) // 2}"
        )
        for number in range(12)
    ]
    uncategorized_rows = [
        random_row(product_id="U1", category=None),
        random_row(product_id="U2", sub_category=None, product_name=None),
    ]
    new_dimension_members = {
        "category": "Toys",
        "sub_category": "Kites",
        "product_id": "K1",
        "city": "Oslo",
    }
    messages = [
        random_row(
            feed_id=n,
            sent_at=random_timestamp(),
            row_id=rng.choice([None, *range(120)]),
        )
        for n in range(300)
    ]
    locations = [random_location() for _ in range(10)]
    return {
        "staged_sales": with_duplicates(
            [random_row() for _ in range(500)] + rare_product_rows + uncategorized_rows
        ),
        "raw_sales": with_duplicates(
            [random_row() for _ in range(200)]
            + [random_row(quantity=9_999_999, unit_price="99999.99")] * 2
        ),
        "sales_feed": with_duplicates(
            [
                *messages,
                random_row(
                    feed_id=300,
                    sent_at=random_timestamp(),
                    row_id=5000,
                    **new_dimension_members,
                ),
            ]
        ),
        "order_returns": with_duplicates(
            [random_row() for _ in range(50)] + [random_row(order_id="unknown")]
        ),
        "sales_csv": [random_csv_line(line_no) for line_no in range(1, 200)],
        "wh_transaction": [
            random_row(transaction_id=3 * number - 6) for number in range(400)
        ],
        "wh_product": [
            random_row(product_id=product_id)
            for product_id in PRODUCTS[:1] + PRODUCTS[2:18]
        ],
        "wh_location": [
            {"location_id": number, **values}
            for number, values in enumerate(locations + locations[:2], 1)
        ],
        "wh_sub_category": [
            random_row(sub_category_id=number) for number in range(1, 7)
        ],
        "wh_category": [
            {"category_id": n, "category": name}
            for n, name in enumerate(["Office", None, "Office"], 1)
        ],
    }
