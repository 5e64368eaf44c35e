"""A load that sets invalid rows aside with a reason and loads all others."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.contracts import STORE_HEADERS, STORE_LINES, STORE_PRODUCTS, TableContract
from refinery.functions.pricing import line_extended_price
from refinery.operators.checks import is_unique
from refinery.operators.joins import broadcast_if_small
from refinery.plans import pipeline, stages
from refinery.sources.extracts import EXTRACT_NAMES, RawTables
from refinery.sources.warehouse import TableEntry, Warehouse

QUARANTINE = "set_aside"


def _judged(typed: DataFrame, contract: TableContract, *more: Column) -> DataFrame:
    """Key columns, the raw row and ``reason``: 'value', 'key' (a key that several good rows share) or NULL."""
    flags = [F.col(c) for c in typed.columns if c.startswith((stages.CAST_FLAG, stages.LENGTH_FLAG))]
    faults = [F.coalesce(f, F.lit(False)) for f in flags] + [F.col(c).isNull() for c in contract.required] + list(more)
    rows = typed.withColumn("bad_value", reduce(or_, faults))
    key = contract.key[0]
    good = rows.where(~F.col("bad_value"))
    repeated = good.groupBy(F.col(key).alias("repeated_key")).count().where("count > 1").select("repeated_key")
    if is_unique(good, key):
        repeated = repeated.limit(0)
    reason = F.when(F.col("bad_value"), "value").when(F.col("repeated_key").isNotNull(), "key")
    return rows.join(broadcast_if_small(repeated), F.col(key) == F.col("repeated_key"), "left").withColumn("reason", reason)


def load_with_quarantine(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Load every valid row through all layers; return the rows set aside, which are published as
    ``set_aside`` in the raw layer: ``table_name``, ``row_key``, ``reason`` and ``raw_row`` (the raw text as JSON).

    A row goes for the first reason that applies: 'value' (a failed cast, a NULL in a required column or
    a text too long), 'key' (another row left has the same typed key; all of them go) or 'reference' (a line whose
    order or product is unknown or set aside).  Products are judged after deduplication.  The rows left then
    pass the usual load with all its checks."""
    spark, run = warehouse.spark, warehouse.new_run()

    def checked(judged: DataFrame, contract: TableContract, *keep: str) -> DataFrame:
        location = run.location("raw", f"checked_{contract.name}")
        judged.select(*keep, "raw", "reason").write.option("compression", "zstd").parquet(location)
        return spark.read.parquet(location)

    typed = lambda stage, table: stage(table, strict=False, flags=True, keep=[F.struct(*table.columns).alias("raw")])
    products = checked(_judged(typed(stages.store_products, raw.products), STORE_PRODUCTS), STORE_PRODUCTS, "product_id")
    headers = checked(_judged(typed(stages.store_headers, raw.headers), STORE_HEADERS), STORE_HEADERS, "sales_order_id")
    price = line_extended_price(F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), strict=False)
    lines = _judged(typed(stages.store_lines, raw.lines), STORE_LINES, price.isNull())
    known_products = broadcast_if_small(products.where("reason IS NULL").select(F.col("product_id").alias("known_product")))
    known_orders = headers.where("reason IS NULL").select(F.col("sales_order_id").alias("known_order"))
    unknown = F.col("known_product").isNull() | F.col("known_order").isNull()
    lines = (
        lines.join(known_products, F.col("product_id") == F.col("known_product"), "left")
        .join(known_orders, F.col("sales_order_id") == F.col("known_order"), "left")
        .withColumn("reason", F.coalesce("reason", F.when(unknown, "reference")))
    )
    lines = checked(lines, STORE_LINES)

    tables = (("raw_products", "ProductID", products), ("raw_sales_order_header", "SalesOrderID", headers), ("raw_sales_order_detail", "SalesOrderDetailID", lines))
    aside = [
        table.where("reason IS NOT NULL").select(
            F.lit(EXTRACT_NAMES[name]).alias("table_name"), F.col("raw")[key].alias("row_key"), "reason", F.to_json("raw", {"ignoreNullFields": "false"}).alias("raw_row")
        )
        for name, key, table in tables
    ]
    location = run.location("raw", QUARANTINE)
    reduce(DataFrame.unionByName, aside).write.parquet(location)
    set_aside = spark.read.parquet(location)
    valid = RawTables(*[table.where("reason IS NULL").select("raw.*") for _, _, table in tables])
    results = pipeline.transform(spark, valid, run)
    warehouse.commit([*pipeline.table_entries(results), TableEntry("raw", QUARANTINE, location, set_aside.count())])
    return set_aside
