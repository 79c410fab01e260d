"""Table definitions for the staff and shop database and its raw inputs."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tablewright.sources.definitions import Field, Table

ID = LongType()
TEXT = StringType()
INTEGER = IntegerType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()

DEPARTMENTS = Table(
    "departments",
    (
        Field("dep_id", ID),
        Field("dep_name", TEXT, required=True, max_length=100),
        Field("dep_location", TEXT, max_length=100),
    ),
)

EMPLOYEES = Table(
    "employees",
    (
        Field("emp_id", ID),
        Field("name", TEXT, required=True, max_length=100),
        Field("email", TEXT, required=True, unique=True, max_length=100),
        Field("gender", TEXT, allowed=("Male", "Female", "Others")),
        Field("age", INTEGER, minimum=18, maximum=70),
        Field("dep_id", ID, required=True, parent=DEPARTMENTS),
        Field("salary", MONEY, minimum=0),
        Field("join_date", TIMESTAMP, defaults_to_load_time=True),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("name", TEXT, max_length=100),
        Field("city", TEXT, max_length=100),
        Field("signup_date", TEXT, max_length=100),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", ID),
        Field("product_name", TEXT, max_length=100),
        Field("category", TEXT, max_length=100),
        Field("price", TEXT, max_length=50),
        Field("stock", TEXT, max_length=50),
        Field("added_date", TEXT, max_length=100),
    ),
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", ID),
        Field("customer_id", ID, parent=CUSTOMERS),
        Field("product_id", ID, parent=PRODUCTS),
        Field("quantity", INTEGER, minimum=0),
        Field("order_date", DATE),
    ),
    database_name="orders",
)

# Database tables in dependency order, parents before children.
DATABASE = (DEPARTMENTS, EMPLOYEES, CUSTOMERS, PRODUCTS, ORDERS)

# Employee records submitted for insertion. Each batch supplies a subset of the columns.
EMPLOYEE_INTAKE = Table(
    "employee_intake",
    (
        Field("intake_id", ID),
        Field("batch_id", ID),
        Field("submitted_at", TIMESTAMP),
        Field("given_columns", ArrayType(TEXT)),
        Field("emp_id", ID),
        Field("name", TEXT),
        Field("email", TEXT),
        Field("gender", TEXT),
        Field("age", INTEGER),
        Field("dep_id", ID),
        Field("salary", DecimalType(15, 3)),
        Field("join_date", TIMESTAMP),
    ),
)

# Each message contains a complete new or corrected order. Delivery is at-least-once.
ORDER_FEED = Table(
    "order_feed", (Field("feed_id", ID), Field("sent_at", TIMESTAMP), *ORDERS.fields)
)

# Manually maintained, denormalized order sheets. All strings, except line_no, assigned on import.
ORDER_SHEETS = Table(
    "order_sheets",
    (
        Field("line_no", ID),
        *(Field(name, TEXT) for name in ORDERS.columns),
        *(Field(name, TEXT) for name in CUSTOMERS.columns[1:] + PRODUCTS.columns[1:]),
        Field("coupon", TEXT),
        Field("remarks", TEXT),
    ),
)

# Each request identifies a department, customer or product to delete.
DELETE_REQUESTS = Table(
    "delete_requests",
    (
        Field("request_id", ID),
        Field("requested_at", TIMESTAMP),
        Field("dep_id", ID),
        Field("customer_id", ID),
        Field("product_id", ID),
    ),
)
