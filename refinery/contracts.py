"""Table contracts: the schema, required columns, text limits and keys of every table.

The raw layer holds the sales extracts exactly as exported: every column is text, named as in
the export header.  The store layer holds typed, keyed copies; the publish layer holds the
business-ready product dimension and order-line fact.  Each contract drives the casts, the
constraint checks and the column order of its table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One column of a table: name, Spark type, whether NULL is allowed and a text limit."""

    name: str
    dtype: T.DataType
    nullable: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableContract:
    """Schema, layer and keys of one table."""

    name: str
    layer: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if not f.nullable]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {f.name: f.max_length for f in self.fields if f.max_length is not None}


def _text(*names: str) -> tuple[Field, ...]:
    return tuple(Field(n, T.StringType(), nullable=True) for n in names)


STRING = T.StringType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 4)
WEIGHT = T.DecimalType(8, 2)
DISCOUNT = T.DecimalType(5, 4)
LINE_PRICE = T.DecimalType(12, 4)
REVENUE = T.DecimalType(22, 4)

RAW_PRODUCTS = TableContract(
    "raw_products",
    "raw",
    _text(
        "ProductID", "ProductDesc", "ProductNumber", "MakeFlag", "Color", "SafetyStockLevel",
        "ReorderPoint", "StandardCost", "ListPrice", "Size", "SizeUnitMeasureCode", "Weight",
        "WeightUnitMeasureCode", "ProductCategoryName", "ProductSubCategoryName",
    ),
)

RAW_HEADERS = TableContract(
    "raw_sales_order_header",
    "raw",
    _text(
        "SalesOrderID", "OrderDate", "ShipDate", "OnlineOrderFlag", "AccountNumber",
        "CustomerID", "SalesPersonID", "Freight",
    ),
)

RAW_LINES = TableContract(
    "raw_sales_order_detail",
    "raw",
    _text("SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount"),
)

# The column that records load order (1-based line position) next to the raw text.
LOAD_ORDER = "src_order"

STORE_PRODUCTS = TableContract(
    "store_products",
    "store",
    (
        Field("product_id", INT),
        Field("product_desc", STRING, max_length=50),
        Field("product_number", STRING, max_length=15),
        Field("make_flag", BOOL),
        Field("color", STRING, nullable=True, max_length=50),
        Field("safety_stock_level", INT),
        Field("reorder_point", INT),
        Field("standard_cost", MONEY),
        Field("list_price", MONEY),
        Field("size", STRING, nullable=True, max_length=5),
        Field("size_unit_measure_code", STRING, nullable=True, max_length=5),
        Field("weight", WEIGHT, nullable=True),
        Field("weight_unit_measure_code", STRING, nullable=True, max_length=5),
        Field("product_category_name", STRING, nullable=True, max_length=50),
        Field("product_sub_category_name", STRING, max_length=50),
    ),
    key=("product_id",),
)

STORE_HEADERS = TableContract(
    "store_sales_order_header",
    "store",
    (
        Field("sales_order_id", INT),
        Field("order_date", DATE),
        Field("ship_date", DATE),
        Field("online_order_flag", BOOL),
        Field("account_number", STRING, max_length=20),
        Field("customer_id", INT),
        Field("sales_person_id", INT, nullable=True),
        Field("freight", MONEY),
    ),
    key=("sales_order_id",),
)

STORE_LINES = TableContract(
    "store_sales_order_detail",
    "store",
    (
        Field("sales_order_id", INT),
        Field("sales_order_detail_id", INT),
        Field("order_qty", INT),
        Field("product_id", INT),
        Field("unit_price", MONEY),
        Field("unit_price_discount", DISCOUNT),
    ),
    key=("sales_order_detail_id",),
)

PUBLISH_PRODUCT = TableContract(
    "publish_product",
    "publish",
    tuple(
        Field(f.name, f.dtype, nullable=f.nullable and f.name != "color", max_length=f.max_length)
        for f in STORE_PRODUCTS.fields
    ),
    key=("product_id",),
)

PUBLISH_ORDERS = TableContract(
    "publish_orders",
    "publish",
    (
        Field("sales_order_detail_id", INT),
        Field("sales_order_id", INT),
        Field("order_qty", INT),
        Field("product_id", INT),
        Field("unit_price", MONEY),
        Field("unit_price_discount", DISCOUNT),
        Field("order_date", DATE),
        Field("ship_date", DATE),
        Field("online_order_flag", BOOL),
        Field("account_number", STRING, max_length=20),
        Field("customer_id", INT),
        Field("sales_person_id", INT, nullable=True),
        Field("total_order_freight", MONEY),
        Field("lead_time_in_business_days", INT),
        Field("total_line_extended_price", LINE_PRICE),
    ),
    key=("sales_order_detail_id",),
)

RAW_TABLES = (RAW_PRODUCTS, RAW_HEADERS, RAW_LINES)
TYPED_TABLES = (STORE_PRODUCTS, STORE_HEADERS, STORE_LINES, PUBLISH_PRODUCT, PUBLISH_ORDERS)
