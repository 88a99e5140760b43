"""Small source tables covering the edge cases that the jobs must handle.

All values, including the malformed JSON and CSV, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.days import to_day_key
from tillhouse.schemas import FACT_SALES, TABLES

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        '""',
        '"',
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "#hash",
        "null",
        "\\N",
    ],
    *[
        "two\nlines",
        "dos\r\nline",
        "lone\rreturn",
        " padded\t",
        "Möbel 椅子 🪑",
        "\U0000feffmark",
        "\0",
    ],
]
SALE_DATE_KEYS = [
    *[
        20240229,
        20241220,
        20241231,
        20250101,
        20250124,
        20250125,
        20250131,
        20250207,
        20250208,
    ],
    *[
        20250303,
        20250602,
        20250715,
        20250930,
        20251001,
        20251129,
        20251220,
        20251231,
        20260105,
    ],
]
EDGE_CASE_DATE_KEYS = [
    None,
    0,
    -1,
    2025011,
    20250229,
    20251301,
    20250100,
    202501150,
    2**62,
    19000228,
    29991231,
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sales = _generate_sales(rng)
    dimensions = _generate_dimensions(rng)
    raw_files = _generate_raw_files(rng, sales)
    return {
        "fact_sales": sales,
        **dimensions,
        "raw_files": raw_files,
        "file_events": _generate_file_events(rng, raw_files),
        "dimension_bundles": _generate_bundles(rng, dimensions),
        "export_lines": _generate_export_lines(rng),
    }


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _generate_sale(rng: random.Random, sale_id: int | None) -> dict:
    quantity = _maybe_edge_case(rng, rng.randint(1, 4), [None, 0, -2, 40])
    price = _maybe_edge_case(
        rng,
        round(rng.uniform(50, 1000), 2),
        [None, 0.0, -0.0, -5.0, 99999.0, NAN, INFINITY],
    )
    discount = _maybe_edge_case(
        rng, rng.choice([0.0, 0.05, 0.1, 0.2, 0.25, 0.3]), [None, 15.0, 1.0, -0.1, NAN]
    )
    total = (
        0.0
        if None in (quantity, price, discount)
        else quantity * price * (1 - discount)
    )
    return {
        "sale_id": sale_id,
        "order_id": _maybe_edge_case(rng, rng.randint(1, 260), [None, 1, 1, -7]),
        "date_id": _maybe_edge_case(
            rng, rng.choice(SALE_DATE_KEYS), EDGE_CASE_DATE_KEYS
        ),
        "product_id": _maybe_edge_case(
            rng,
            min(rng.randint(1, 14), rng.randint(1, 14)),
            [None, -3, 2**53, 2**53 + 1],
        ),
        "customer_id": _maybe_edge_case(
            rng, rng.choice([1, rng.randint(2, 30), rng.randint(2, 400)]), [None, -1]
        ),
        "store_id": _maybe_edge_case(rng, rng.randint(1, 6), [None, -1, 901]),
        "quantity": quantity,
        "unit_price": price,
        "discount": discount,
        "total_amount": _maybe_edge_case(
            rng, round(total, 2), [None, NAN, -INFINITY, 0.125, -0.125, 1.005, 1e-7]
        ),
        "payment_method": _maybe_edge_case(
            rng,
            rng.choice(["CreditCard", "DebitCard", " paypal "]),
            [None, *EDGE_CASE_STRINGS],
        ),
        "device_type": _maybe_edge_case(
            rng,
            rng.choice(["Mobile", "Desktop"]),
            [None, "Mobıle", "Mobile\xa0", "DESKTOP "],
        ),
    }


def _generate_sales(rng: random.Random) -> list[dict]:
    sales = [_generate_sale(rng, sale_id) for sale_id in range(-5, 700)]
    for order_id in range(1000, 1025):
        sales += [
            {
                **_generate_sale(rng, order_id * 10 + item),
                "order_id": order_id,
                "product_id": item,
            }
            for item in (1, 2, 9, 10)
        ]
    sales += [
        {**_generate_sale(rng, 20_000 + n), "payment_method": text, "device_type": text}
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    sales += [{**_generate_sale(rng, 30_000), "order_id": None, "product_id": 77}]
    sales += rng.sample(sales, 40) + [sales[10]] * 400
    rng.shuffle(sales)
    return sales


def _generate_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    def sample_text(*choices: str) -> str | None:
        return _maybe_edge_case(rng, rng.choice(choices), [None, "", " usa", "straße"])

    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(365) if n != 30]
    return {
        "dim_date": [
            {
                "date_id": to_day_key(day),
                "full_date": day,
                "day": day.day,
                "month": day.month,
                "year": day.year,
                "quarter": (day.month + 2) // 3,
                "day_of_week": day.isoweekday() - 1,
                "is_weekend": day.isoweekday() in (6, 7),
            }
            for day in days
        ],
        "dim_product": [
            {
                "product_id": product_id,
                "product_name": name,
                "category": sample_text("Furniture"),
                "subcategory": sample_text("Chair", "Bed"),
                "brand": sample_text("Oakly", "Pinely"),
                "unit_cost": _maybe_edge_case(
                    rng, round(rng.uniform(20, 300), 3), [None, NAN]
                ),
            }
            for product_id, name in enumerate(EDGE_CASE_STRINGS, start=2)
        ],
        "dim_store": [
            {
                "store_id": n,
                "store_name": sample_text("Mall"),
                "city": sample_text("A", "B"),
                "state": sample_text("X"),
                "country": sample_text("USA", "UK"),
            }
            for n in range(2, 9)
        ],
        "dim_customer": [
            {
                "customer_id": n,
                "country": sample_text("USA", "UK"),
                "language": sample_text("English"),
            }
            for n in range(1, 60)
        ],
    }


def _make_dirty_record(rng: random.Random, row: dict) -> dict:
    """Convert a row to a JSON record, randomly dropping fields or giving them the wrong type."""
    mistyped = ["n/a", "12", "NaN", 1.0, 7, True, 2**63, [1], {"a": 1}, None]
    record = {}
    for name, value in row.items():
        if isinstance(value, date):
            value = _maybe_edge_case(rng, value.isoformat(), ["2025-02-30", "soon"])
        if isinstance(value, float) and not abs(value) < INFINITY:
            value = None
        if rng.random() < 0.02:
            value = rng.choice(
                mistyped[:6] if name in ("total_amount", "unit_cost") else mistyped
            )
        if rng.random() > 0.02:
            record[name] = value
    return record


def _generate_raw_files(rng: random.Random, sales: list[dict]) -> list[dict]:
    def generate_record() -> dict:
        existing_sale = rng.choice(sales)
        row = rng.choice(
            [
                existing_sale,
                {**existing_sale, "date_id": rng.choice(EDGE_CASE_DATE_KEYS)},
                _generate_sale(rng, rng.randint(650, 800)),
            ]
        )
        extra_fields = _maybe_edge_case(
            rng,
            {},
            [
                {"coupon_code": "SPRING"},
                {"coupon_code": 5},
                {"Sale_ID": 1},
                {"tags": []},
                {"gift": True},
            ],
        )
        return _make_dirty_record(rng, row) | extra_fields

    valid_json = json.dumps([generate_record(), generate_record()])
    bodies = [
        "",
        " \n",
        "[]",
        '{"array": []}',
        "null",
        "42",
        '{"error": "busy"}',
        '{"array": null}',
        '{"array": {}}',
    ]
    bodies += [
        valid_json[:-1],
        valid_json[:-20],
        valid_json + "]",
        valid_json + valid_json,
        valid_json[:-1] + ", 5]",
        valid_json[:-1] + ", null]",
        f"[{valid_json}]",
    ]
    bodies += [
        f'{{"Array": {valid_json}}}',
        f'{{"array": {valid_json}',
        f'\n {{"note": [1], "array": {valid_json}}} ',
    ]
    for _ in range(35):
        records = [generate_record() for _ in range(rng.randint(1, 30))]
        document = rng.choice([records, records, {"array": records}])
        bodies.append(
            json.dumps(
                document,
                indent=rng.choice([None, None, 2]),
                ensure_ascii=rng.random() < 0.5,
            )
        )

    partition_prefixes = [
        f"year=2025/month={month:02d}/day={day:02d}/"
        for month in (1, 2, 11)
        for day in (1, 2, 3, 28, 29)
    ]
    edge_case_prefixes = [
        "",
        "year=2025/month=1/",
        "year=2024/month=12/day=31/",
        "Year=2025/",
        "year=2025/_old/../",
    ]
    edge_case_names = [
        "a b (%d).json",
        "c+[%d]{x,y}.json",
        "%d.json.tmp",
        "_%d.json",
        "é%%41:%d.json",
        "%d.JSON",
        "7@%d.json",
    ]
    keys = [
        _maybe_edge_case(rng, rng.choice(partition_prefixes), edge_case_prefixes)
        + f"sales_{n}.json"
        for n in range(len(bodies))
    ]
    for i, name in enumerate(edge_case_names, start=len(bodies) - 15):
        keys[i] = rng.choice(partition_prefixes) + name % i
    for i, prefix in enumerate(edge_case_prefixes, start=len(bodies) - 7):
        keys[i] = f"{prefix}odd.json"
    keys[-1] = "year=2025/month=11/day=29/sales_2025-11-29.json"
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        start + timedelta(days=day, microseconds=offset)
        for day in (0, 31, 38, 243, 333)
        for offset in (-1, 0)
    ]
    file_ids = rng.sample(range(-5, 200), len(bodies))
    return [
        {
            "file_id": file_id,
            "object_key": key,
            "landed_at": rng.choice(timestamps),
            "body": body,
        }
        for file_id, key, body in zip(file_ids, keys, bodies, strict=True)
    ]


def _generate_file_events(rng: random.Random, raw_files: list[dict]) -> list[dict]:
    delays = [-60.000001, -60, 0, 2.5, 3600, 3600.000001, 90_000]
    notifications = [
        (
            quote(file["object_key"], safe="/+"),
            file["landed_at"] + timedelta(seconds=rng.choice(delays)),
        )
        for file in raw_files
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    notifications += [
        (key, notifications[0][1])
        for key in ("dimensions/dim_store.json", "100%+%zz%4.json", "%2541%C3%A9.json")
    ]
    events = [
        {
            "event_id": event_id,
            "event_time": event_time,
            "bucket_name": "raw",
            "object_key": key,
        }
        for event_id, (key, event_time) in enumerate(notifications)
    ]
    return events + rng.sample(events, 10) + [events[3]] * 30


def _generate_bundles(
    rng: random.Random, dimensions: dict[str, list[dict]]
) -> list[dict]:
    pages = []
    for month, day, hour in (
        (3, 3, 0),
        (3, 3, 23),
        (6, 2, 23),
        (7, 1, 0),
        (9, 30, 5),
        (12, 1, 3),
    ):
        fetched_at = datetime(2025, month, day, hour, tzinfo=timezone.utc)
        for page in range(4):
            data = {
                name: [
                    _make_dirty_record(rng, row)
                    for row in rng.choices(rows, k=min(len(rows), 25))
                ]
                + [None, 5]
                for name, rows in dimensions.items()
                if rng.random() < 0.9
            }
            body = json.dumps({"tables": ["dim_store"], "data": data})
            is_truncated = page == 3 or month == 7
            pages.append(
                (fetched_at, body[: -rng.choice([1, 2, 300])] if is_truncated else body)
            )
    pages += [
        (pages[-1][0], body)
        for body in ("", "[]", '{"data": null}', '{"data": {"dim_store": 5}}')
    ]
    rng.shuffle(pages)
    return [
        {"bundle_id": n, "fetched_at": ts, "body": body}
        for n, (ts, body) in enumerate(pages)
    ]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    valid_row = [
        "1",
        "2",
        "20250101",
        "3",
        "4",
        "5",
        "1",
        "99.5",
        "0.1",
        "89.55",
        "PayPal",
        "Mobile",
    ]
    edge_case_fields = [
        *[
            "",
            '""',
            '"7"',
            " 7",
            "7 ",
            "+7",
            "-0",
            "007",
            "7.",
            ".5",
            "1e3",
            "1.5E-3",
            "1e",
            "1e999",
            "NaN",
            "٣",
            "1d",
        ],
        *[
            '"1,000"',
            str(2**63 - 1),
            str(2**63),
            str(-(2**63)),
            'a"b',
            '"a"b',
            '"open',
            '"a""b"',
            '""""',
            '""""""',
        ],
        *[
            ' "a"',
            '" a "',
            "back\\",
            '"back\\"',
            "#1",
            "x" * 20_000,
            '"' + 'y""' * 5000 + '"',
        ],
    ]
    lines = [
        "",
        " ",
        ",".join(FACT_SALES.names),
        "," * 11,
        "," * 12,
        ",".join(valid_row[:-1]),
        ",".join(valid_row),
    ] * 2
    for field in edge_case_fields:
        lines += [
            ",".join([*valid_row[:i], field, *valid_row[i + 1 :]])
            for i in (0, 7, 10, 11)
        ]
    rng.shuffle(lines)
    return [
        {"line_id": n, "file_name": f"export_{n // 50}.csv", "line_text": line}
        for n, line in enumerate(lines)
    ]
