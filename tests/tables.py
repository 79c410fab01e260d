"""Builders for test data directories. All people, addresses and corrupt values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.sources import catalog
from tablewright.sources.definitions import Table

ALL_TABLES = (
    *catalog.DATABASE,
    catalog.EMPLOYEE_INTAKE,
    catalog.ORDER_FEED,
    catalog.ORDER_SHEETS,
    catalog.DELETE_REQUESTS,
)

BLANKS = [None, "", " ", "NULL", " None\t", "nan", "n/a", "-"]
NAMES = (
    'Ada Vole|ADA VOLE |Ada  Vole|Ada Vale|\xa0Élo Ünd|Жан Ро|a,"b"\\\r\nc\rd|#1|😀 x'
).split("|")
CITIES = ["Orvaport", "orvaport\n", "Beliwick", "Sköféll", "x" * 101]
DATES = (
    "2021-09-24|2021/9/4|04-09-2021|24/09/2021| 4/9/2021\xa0|05-05-2020|Sep 24 2021|MAY 4 1999|"
    "2021-03-14 02:30:00|2021-11-07T01:30:00|2021-02-30|02-29-2023|0000-01-01|24.09.2021|soon|"
    "2021-09/24|2021-09-24 24:00:00|0987-06-05"
).split("|")
NUMBERS = (
    "12|0|7.50|.5|1,349|₹1349|Rs. 1,349|rs.70|1349rs|2.85k|3 K|0.4m|5kg|48 units|-5|10-20|1e3|"
    "1.2.3|...|forty-one|Rs.five hundred|six point two five|4 thousand|zero hundred|point"
).split("|")
IDS = (
    "41|41|7|8|9|10|11|12|41.0|0041|4.1E+01| +7\n|-7|0.0|9223372036854775807|9223372036854775808|"
    "41.5|#41|7d"
).split("|")
TIMESTAMPS = [
    None,
    datetime(2012, 2, 29),
    datetime(2019, 1, 1),
    datetime(2019, 1, 1, 0, 0, 1),
    datetime(2022, 1, 1),
    datetime(2022, 1, 1, 0, 0, 0, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 6, 1),
    datetime(2027, 1, 1),
]
SALARIES = [
    None,
    *map(Decimal, ("0", "10.00", "10.05", "655.36", "50000", "99999999.99")),
]
INTAKE_SALARIES = [
    None,
    *map(
        Decimal,
        ("100.005", "52000", "-0.004", "-0.005", "99999999.994", "99999999.995"),
    ),
]


def write_table(path: Path, table: Table, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file, padding short rows with nulls."""
    records = [dict(zip(table.columns, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write a data directory with the given rows per table name; the other tables are empty."""
    for table in ALL_TABLES:
        write_table(data_dir / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(data_dir)


def with_all_null_columns(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with at least one ID, date, numeric and text column set to all nulls."""
    null_columns = {
        "customer_id",
        "added_date",
        "join_date",
        "stock",
        "salary",
        "category",
    }
    return {
        table.name: [
            (
                key,
                *(
                    None if name in null_columns else v
                    for name, v in zip(table.columns[1:], values)
                ),
            )
            for key, *values in tables[table.name]
        ]
        for table in ALL_TABLES
    }


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows with nulls, ties, orphaned keys, hot keys, 64-bit IDs and boundary values."""
    rng = random.Random(seed)

    def sample_keys(count: int) -> list[int]:
        return rng.sample([*range(-3, count), *range(2**33, 2**33 + 9), 2**45], count)

    def pick_or_blank(values: list[str]) -> str | None:
        return rng.choice(BLANKS if rng.random() < 0.2 else values)

    def pick_foreign_key(parent_keys: list[int], nullable: bool = True) -> int | None:
        unmatched_keys = [None, 424242] if nullable else [424242]
        return rng.choice(
            rng.choices([parent_keys[:1], parent_keys, unmatched_keys], [3, 5, 1])[0]
        )

    def make_customer() -> tuple:
        return pick_or_blank(NAMES), pick_or_blank(CITIES), pick_or_blank(DATES)

    def make_product() -> tuple:
        names = [f"{rng.choice(['Oak-Box', 'oak box', ' OAKBOX'])} {rng.randrange(30)}"]
        category = pick_or_blank(["Toys", "TOYS ", "Garden"])
        return (
            pick_or_blank(names),
            category,
            pick_or_blank(NUMBERS),
            pick_or_blank(NUMBERS),
            pick_or_blank(DATES),
        )

    def make_order() -> tuple:
        order_date = rng.choice(
            [None, *(date(2024, month, 28) for month in (1, 2, 12)), date(2025, 1, 2)]
        )
        return (
            pick_foreign_key(customer_ids),
            pick_foreign_key(product_ids),
            rng.choice([None, -2, 0, 1, 1, 1, 2, 3, 90]),
            order_date,
        )

    def make_employee(salaries: list, null_choices: list) -> tuple:
        return (
            rng.choice([*NAMES, "é" * 100, "é" * 101, *null_choices]),
            rng.choice(
                [f"{rng.choice('aA')}{rng.randrange(300)}@staff.example"] * 9
                + null_choices
            ),
            rng.choice([None, *["Male", "Female", "Others"] * 3, "male"]),
            rng.choice([None, 17, 18, 30, 30, 44, 50, 70, 71]),
            pick_foreign_key(department_ids, nullable=bool(null_choices)),
            rng.choice(salaries),
            rng.choice(TIMESTAMPS),
        )

    def make_timestamp() -> datetime:
        return datetime(2025, 1, 1) + timedelta(hours=12 * rng.randrange(6))

    def make_sheet_row() -> tuple:
        ids = (pick_or_blank(IDS) if rng.random() < 0.5 else "5" for _ in range(3))
        cells = (
            *ids,
            pick_or_blank(NUMBERS),
            pick_or_blank(DATES),
            *make_customer(),
            *make_product(),
            rng.choice(BLANKS[:6]),
        )
        return rng.choices([cells, (), ("",) * 14], [18, 1, 1])[0]

    def make_intake_row(key: int) -> tuple:
        supplied_columns = rng.choice(
            [["name", "join_date"], ["name", None, "JOIN_DATE"], []]
        )
        supplied_id = rng.choice([None, None, None, rng.randrange(400)])
        return (
            key,
            rng.randrange(70),
            make_timestamp(),
            supplied_columns,
            supplied_id,
            *make_employee(INTAKE_SALARIES, [None]),
        )

    department_ids = sample_keys(8)
    customer_ids = sample_keys(60)
    product_ids = sample_keys(80)
    order_ids = sample_keys(400)
    department_names = [
        "Sales",
        "Sales",
        "sales",
        "Sales ",
        "Büro",
        "Z",
        "😀",
        "y" * 101,
    ]
    feed_order_ids = [*order_ids[:20], *range(900, 960)]
    messages = [
        (key, make_timestamp(), pick_foreign_key(feed_order_ids), *make_order())
        for key in sample_keys(150)
    ]
    delete_targets = [
        (department_ids[1],),
        (department_ids[1], customer_ids[2], product_ids[3]),
        (424242,) * 3,
        (),
    ]
    return {
        "departments": [
            (key, name, pick_or_blank(CITIES[:4]))
            for key, name in zip(department_ids, department_names)
        ],
        "employees": [(key, *make_employee(SALARIES, [])) for key in sample_keys(70)],
        "customers": [(key, *make_customer()) for key in customer_ids],
        "products": [(key, *make_product()) for key in product_ids],
        "shop_orders": [(key, *make_order()) for key in order_ids],
        "employee_intake": [make_intake_row(key) for key in sample_keys(120)],
        "order_feed": messages + rng.choices(messages, k=40),
        "order_sheets": [(key, *make_sheet_row()) for key in sample_keys(200)],
        "delete_requests": [
            (key, make_timestamp(), *target)
            for key, target in enumerate(delete_targets)
        ],
    }
