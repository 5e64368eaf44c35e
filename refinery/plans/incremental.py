"""Changes applied to loaded tables: changed orders, and successive product catalogs."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.contracts import PUBLISH_ORDERS, PUBLISH_PRODUCT, STORE_HEADERS, STORE_LINES, STORE_PRODUCTS, TableContract
from refinery.operators.keysets import join_key_set, key_set
from refinery.plans.pipeline import ContractViolation, LoadRun, write_checked
from refinery.sources.extracts import RawTables
from refinery.sources.warehouse import Run, TableEntry, Warehouse

HISTORY, CATALOGS = "publish_product_history", "publish_product_catalogs"


def apply_changed_orders(warehouse: Warehouse, raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Replace or add the orders of an export, each with all its lines, and return the published fact.

    The export passes the checks of a full load on its own, against the loaded products; then store
    headers, store lines and the fact change in one commit.  A violation leaves every table as it was.
    Only files with rows of these orders are written again, so an export that touches a small part of the order
    numbers costs little more than its own size.  Applying an export twice changes nothing more."""
    spark = warehouse.spark
    load = LoadRun(spark, RawTables(None, raw_headers, raw_lines), warehouse.new_run())
    headers = load.store_headers()
    written = load.write_lines()
    products = warehouse.table(STORE_PRODUCTS.layer, STORE_PRODUCTS.name)
    lines = load.finish_lines(written, products, warehouse.rows(STORE_PRODUCTS.layer, STORE_PRODUCTS.name), headers)
    fact = load.publish_orders(lines, headers, written[1])

    changed, key = key_set(headers, "sales_order_id"), STORE_LINES.key[0]
    others = join_key_set(warehouse.table(STORE_LINES.layer, STORE_LINES.name), "sales_order_id", changed, "left_anti")
    taken = join_key_set(others, key, key_set(lines, key), "left_semi").select(key).limit(10).collect()
    if taken:
        raise ContractViolation(STORE_LINES.name, [f"line {r[0]} belongs to an order that did not change" for r in taken])
    merged = warehouse.new_run()
    tables = ((STORE_HEADERS, headers), (STORE_LINES, lines), (PUBLISH_ORDERS, fact))
    warehouse.commit([_with_rows_replaced(warehouse, merged, contract, changed, new) for contract, new in tables])
    return warehouse.table(PUBLISH_ORDERS.layer, PUBLISH_ORDERS.name)


def _with_rows_replaced(warehouse: Warehouse, run: Run, contract: TableContract, changed: DataFrame, new: DataFrame) -> TableEntry:
    """The table after its rows of orders in the key set ``changed`` gave way to new ones.  Only files that hold such rows are
    written again; the table keeps all others.  File names, never rows, come to the driver."""
    spark, entry = warehouse.spark, warehouse.catalog()[contract.layer, contract.name]
    table = warehouse.table(contract.layer, contract.name)
    path = F.col("_metadata.file_path").alias("path")
    touched = {unquote(r.path) for r in join_key_set(table.select("sales_order_id", path), "sales_order_id", changed, "left_semi").select("path").distinct().collect()}
    place = lambda file: file.replace(":///", ":/")  # local files are named in either way
    places = {place(f) for f in touched}
    kept = sorted(f for f in map(unquote, table.inputFiles()) if place(f) not in places)
    rewritten, before = new, 0
    if touched:
        old = spark.read.schema(contract.schema).parquet(*sorted(touched))
        rewritten, before = join_key_set(old, "sales_order_id", changed, "left_anti").unionByName(new), old.count()
    location = run.location(contract.layer, contract.name)
    rows, problems = write_checked(rewritten, contract, location)
    if problems:
        raise ContractViolation(contract.name, problems)
    return TableEntry(contract.layer, contract.name, location, entry.rows - before + rows, tuple(kept))


def product_versions(history: DataFrame, product: DataFrame, exported_on: date) -> DataFrame:
    """The history after a catalog: a version is closed when its product is missing or any column differs
    (NULL equals NULL), and a changed or new product starts a version."""
    row = F.struct(*PUBLISH_PRODUCT.columns)
    current = history.where("valid_to IS NULL").select("product_id", row.alias("old"), F.col("valid_from").alias("since"))
    both = current.join(product.select("product_id", row.alias("new")), "product_id", "full")
    today, changed = F.lit(exported_on), ~F.col("old").eqNullSafe(F.col("new"))
    version = lambda of, start, end: F.struct(F.col(of).alias("row"), start.alias("valid_from"), end.cast("date").alias("valid_to"))
    versions = F.array(
        F.when(F.col("old").isNotNull(), version("old", F.col("since"), F.when(changed, today))),
        F.when(F.col("new").isNotNull() & changed, version("new", today, F.lit(None))),
    )
    now = both.select(F.explode(F.filter(versions, lambda v: v.isNotNull())).alias("v")).select("v.row.*", "v.valid_from", "v.valid_to")
    return history.where("valid_to IS NOT NULL").unionByName(now).select("product_id", "valid_from", "valid_to", *PUBLISH_PRODUCT.columns[1:])


def apply_catalog(warehouse: Warehouse, product: DataFrame, exported_on: date) -> DataFrame:
    """Bring the product history up to a published product dimension and return it.

    Catalogs come in order of their dates, one for each date; a table of applied dates remembers also those that
    changed nothing.  Applying the latest catalog again changes nothing, and other contents for its date fail."""
    spark, run, kept = warehouse.spark, warehouse.new_run(), warehouse.catalog()
    if ("publish", HISTORY) in kept:
        history, applied = warehouse.table("publish", HISTORY), warehouse.table("publish", CATALOGS)
        latest = applied.agg(F.max("exported_on")).collect()[0][0]
        if latest > exported_on:
            raise ValueError(f"a catalog of {latest} has been applied; {exported_on} is earlier")
        if latest == exported_on:
            current = history.where("valid_to IS NULL").select(*PUBLISH_PRODUCT.columns)
            product = product.select(*PUBLISH_PRODUCT.columns)
            if not (product.exceptAll(current).isEmpty() and current.exceptAll(product).isEmpty()):
                raise ValueError(f"another catalog of {exported_on} has been applied")
            return history
        dates = applied.union(spark.createDataFrame([(exported_on,)], applied.schema))
    else:
        history = product.limit(0).select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        dates = spark.createDataFrame([(exported_on,)], "exported_on date")
    entries = []
    for name, table in ((HISTORY, product_versions(history, product, exported_on)), (CATALOGS, dates.coalesce(1))):
        location = run.location("publish", name)
        table.write.parquet(location)
        entries.append(TableEntry("publish", name, location, spark.read.parquet(location).count()))
    warehouse.commit(entries)
    return warehouse.table("publish", HISTORY)
