"""Tests for the product master and order book against Python references built on cleaned values."""

import re
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import pytest

from tablewright.operators.roles import clean_columns_by_role
from tablewright.plans.order_book import consolidate_order_book
from tablewright.plans.parsing import guess_free_form_dates
from tablewright.plans.product_master import build_product_master
from tablewright.sources.catalog import (
    CUSTOMERS,
    ORDER_FEED,
    ORDER_SHEETS,
    ORDERS,
    PRODUCTS,
)
from tablewright.sources.files import read_table


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    """Return each table's cleaned rows by key, with dates parsed by ``guess_free_form_dates``."""
    tables = {
        table.name: {
            row[0]: row.asDict()
            for row in clean_columns_by_role(read_table(spark, data_dir, table))
            .sort(table.key)
            .collect()
        }
        for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_FEED, ORDER_SHEETS)
    }
    for cell in guess_free_form_dates(spark, data_dir).collect():
        tables[cell.table_name][cell.row_id][cell.column_name] = cell.parsed
    return tables


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row.get(column) is not None]


def test_product_master_matches_reference(spark, data_dir, cleaned):
    def get_candidate_dates(listing):
        dates = [listing["added_date"].date()] if listing["added_date"] else []
        text = (raw_dates[listing["product_id"]] or "").strip()
        if parts := re.fullmatch(
            r"(0?[1-9]|1[0-2])([-/.])(0?[1-9]|1[0-2])\2(\d{4})", text
        ):
            dates.append(date(int(parts[4]), int(parts[3]), int(parts[1])))
        return list(dict.fromkeys(dates))

    def get_first_mode(values):
        return max(values, key=Counter(values).get, default=None)

    raw_dates = dict(
        read_table(spark, data_dir, PRODUCTS)["product_id", "added_date"].collect()
    )
    order_counts = Counter(
        get_non_null_values(cleaned[ORDERS.name].values(), "product_id")
    )
    groups = defaultdict(list)
    for key, listing in cleaned[PRODUCTS.name].items():
        groups[re.sub(r"[\s-]", "", listing["product_name"] or "") or key].append(
            listing
        )
    expected = [
        (
            listings[0]["product_id"],
            listings[0]["product_name"],
            get_first_mode(get_non_null_values(listings, "category")),
            *(
                median(get_non_null_values(listings, column) or [None])
                for column in ("price", "stock")
            ),
            get_first_mode(sum(map(get_candidate_dates, listings), [])),
            len(listings),
            sum(order_counts[listing["product_id"]] for listing in listings),
        )
        for listings in groups.values()
    ]
    assert sorted(map(tuple, build_product_master(spark, data_dir).collect())) == [
        (*row[:3], *(amount and pytest.approx(amount) for amount in row[3:5]), *row[5:])
        for row in expected
    ]


def test_order_book_matches_reference(spark, data_dir, cleaned):
    def iter_rows_with_lineage(table):
        for key, row in cleaned[table.name].items():
            yield row | {"source_table": table.name, "source_id": key}

    def is_complete(row):
        return None not in (row["order_id"], row["customer_id"], row["product_id"])

    def compute_fill_value(column):
        values = get_non_null_values(order_book.values(), column)
        if "date" in column:
            return max(values)
        if column in ("quantity", "price", "stock"):
            return pytest.approx(median(values))
        return (
            "missing"
            if len(set(values)) < 20
            else max(sorted(values), key=Counter(values).get)
        )

    feed = read_table(spark, data_dir, ORDER_FEED)
    rejected_ids = {
        row.feed_id for row in feed.filter("order_id IS NULL OR quantity < 0").collect()
    }
    messages = [
        row
        for row in iter_rows_with_lineage(ORDER_FEED)
        if row["feed_id"] not in rejected_ids
    ]
    messages.sort(key=lambda row: row["sent_at"])
    orders = {
        row["order_id"]: row for row in [*iter_rows_with_lineage(ORDERS), *messages]
    }
    order_book = {
        key: cleaned[CUSTOMERS.name].get(row["customer_id"], {})
        | cleaned[PRODUCTS.name].get(row["product_id"], {})
        | row
        for key, row in orders.items()
        if is_complete(row)
    }
    for line in filter(is_complete, iter_rows_with_lineage(ORDER_SHEETS)):
        if line["order_id"] not in orders:
            order_book.setdefault(line["order_id"], line)

    result = consolidate_order_book(spark, data_dir)
    fill_values = {
        column: compute_fill_value(column) for column in result.columns[3:-2]
    }
    assert sorted(map(tuple, result.collect())) == [
        tuple(
            fill_values[name] if row.get(name) is None else row[name]
            for name in result.columns
        )
        for _, row in sorted(order_book.items())
    ]
