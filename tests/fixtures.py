"""A small hand-made sales extract (invented rows, not real data) whose expected results are
worked out by hand.  It covers a deduplication preference and a tie, the jersey correction,
blank and padded values, a month-only order date, weekend and reversed shipping spans, a
return, a five-decimal price and a revenue tie."""

from __future__ import annotations

import os

from refinery.contracts import RAW_HEADERS, RAW_LINES, RAW_PRODUCTS

NULL = None


def _product(pid, color, category, sub, weight="1.50", desc=None):
    return {
        "ProductID": pid,
        "ProductDesc": desc or f"Product {pid}",
        "ProductNumber": f"PN-{pid}",
        "MakeFlag": "True",
        "Color": color,
        "SafetyStockLevel": "100",
        "ReorderPoint": "75",
        "StandardCost": "10.5",
        "ListPrice": "20.25",
        "Size": "M",
        "SizeUnitMeasureCode": "CM ",
        "Weight": weight,
        "WeightUnitMeasureCode": "LB ",
        "ProductCategoryName": category,
        "ProductSubCategoryName": sub,
    }


# Rows in file order.
PRODUCTS = [
    _product("713", "Multi", NULL, "Jerseys", desc="Long-Sleeve Jersey, S"),
    _product("713", "Multi", "Clothing", "Shirt", desc="Long-Sleeve Jersey, S"),
    _product("1", " Red ", "Bikes", "Road Bikes"),
    _product("2", "", "  ", "Gloves"),
    _product("3", "Black", NULL, "Helmets"),
    _product("4", "Black", NULL, "Road Frames"),
    _product("5", "Blue", NULL, "Wheels"),
    _product("5", "Silver", NULL, "Saddles", weight="abc"),
    _product("6", NULL, NULL, "Caps"),
    _product("7", "Blue", "Clothing", "Shirt"),
    _product("8", "Red", NULL, " Gloves"),
    _product("9", "Red", NULL, "road frames"),
]

HEADERS = [
    # SalesOrderID, OrderDate, ShipDate, OnlineOrderFlag, AccountNumber, CustomerID, SalesPersonID, Freight
    ("1", "2023-01-02", "2023-01-09", "True", "AC-1", "11", "", "10.12345"),
    ("2", "2023-01-07", "2023-01-11", "1", "AC-2", "12", "  ", "5.5"),
    ("3", " 2024-06 ", "2024-06-08 00:00:00", "False", "AC-3", "13", "275", "1"),
    ("4", "2024-02-29", "2024-02-29", "0", "AC-4", "14", NULL, "2"),
    ("5", "2024-03-09", "2024-03-10", "True", "AC-5", "15", NULL, "3"),
    ("6", "2024-03-15", "2024-03-11", "True", "AC-6", "16", NULL, "4"),
    ("7", "2023-12-29", "2024-01-02", "yes", "AC-7", "17", NULL, "5"),
    ("8", "2024-05-06", "2024-05-07", "True", "AC-8", "18", NULL, "6"),
]

LINES = [
    # SalesOrderID, SalesOrderDetailID, OrderQty, ProductID, UnitPrice, UnitPriceDiscount
    ("1", "1", "2", "1", "100", "0.10"),
    ("1", "2", "1", "3", "99.9", "0"),
    ("2", "3", "1", "4", "99.9", "0.00"),
    ("7", "4", "1", "713", "50", "0.0000"),
    ("3", "5", "3", "2", "100.00005", "0"),
    ("4", "6", "-1", "6", "20", "0"),
    ("5", "7", "1", "5", "250", "0.05"),
    ("6", "8", "1", "7", "10", "0"),
]

EXPECTED_AUDIT = [
    (1, "store_products", 10),
    (2, "store_sales_order_header", 8),
    (3, "store_sales_order_detail", 8),
    (4, "publish_product", 10),
    (5, "publish_orders", 8),
]


def product_rows():
    return [tuple(p[c] for c in RAW_PRODUCTS.columns) for p in PRODUCTS]


def raw_frames(spark, products=None, headers=None, lines=None):
    """The fixture as raw DataFrames; products carry their load order."""
    from refinery.sources.extracts import RawTables

    prods = products if products is not None else product_rows()
    schema = ", ".join(f"{c} string" for c in RAW_PRODUCTS.columns) + ", src_order bigint"
    return RawTables(
        products=spark.createDataFrame([r + (i + 1,) for i, r in enumerate(prods)], schema),
        headers=spark.createDataFrame(headers if headers is not None else HEADERS, RAW_HEADERS.schema),
        lines=spark.createDataFrame(lines if lines is not None else LINES, RAW_LINES.schema),
    )


def _field(v):
    return "" if v is None else v


def write_csv(path, columns, rows):
    """Write rows in the export dialect: NULL unquoted and empty, '' as a quoted empty field."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(",".join(columns) + "\n")
        for r in rows:
            out = []
            for v in r:
                if v is None:
                    out.append("")
                elif v == "" or any(ch in v for ch in ',"\n') or v != v.strip():
                    out.append('"' + v.replace('"', '""') + '"')
                else:
                    out.append(v)
            f.write(",".join(out) + "\n")


def write_fixture_csv(folder, products=None, headers=None, lines=None):
    paths = {
        RAW_PRODUCTS.name: os.path.join(folder, "products", "products.csv"),
        RAW_HEADERS.name: os.path.join(folder, "headers", "headers.csv"),
        RAW_LINES.name: os.path.join(folder, "lines", "lines.csv"),
    }
    write_csv(paths[RAW_PRODUCTS.name], RAW_PRODUCTS.columns, products if products is not None else product_rows())
    write_csv(paths[RAW_HEADERS.name], RAW_HEADERS.columns, headers if headers is not None else HEADERS)
    write_csv(paths[RAW_LINES.name], RAW_LINES.columns, lines if lines is not None else LINES)
    return {k: os.path.dirname(v) for k, v in paths.items()}


