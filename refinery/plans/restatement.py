"""Both business reports kept current under corrected orders.

Beside the reports, the warehouse stores the sums they are made of.  When changed orders arrive, only files of the
fact that hold such orders are written again; the rows of the files that went are subtracted from the sums and
those of the files that came are added, so the rest of the fact is never read."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.contracts import PUBLISH_ORDERS, PUBLISH_PRODUCT
from refinery.functions.dates import year_of
from refinery.operators.joins import broadcast_if_small
from refinery.operators.ranking import top_with_ties
from refinery.plans.incremental import apply_changed_orders
from refinery.sources.warehouse import TableEntry, Warehouse

SUMS, TOP_COLOR, LEAD_TIME = "report_sums", "top_color_by_year", "avg_lead_time_by_category"
_FACT = (PUBLISH_ORDERS.layer, PUBLISH_ORDERS.name)


def _sums(warehouse: Warehouse, fact: DataFrame, sign: int = 1) -> DataFrame:
    """Revenue by year and color, and lead time by category, with the lines in each: (report, year, name, total, lines)."""
    product = warehouse.table(PUBLISH_PRODUCT.layer, PUBLISH_PRODUCT.name).select("product_id", "color", "product_category_name")
    rows = fact.join(broadcast_if_small(product, rows=warehouse.rows(PUBLISH_PRODUCT.layer, PUBLISH_PRODUCT.name)), "product_id")
    parts = F.array(
        F.struct(F.lit(TOP_COLOR).alias("report"), year_of(F.col("order_date")).alias("year"), F.col("color").alias("name"), F.col("total_line_extended_price").alias("total")),
        F.struct(
            F.lit(LEAD_TIME).alias("report"), F.lit(None).cast("int").alias("year"), F.col("product_category_name").alias("name"),
            F.col("lead_time_in_business_days").cast("decimal(12,4)").alias("total"),
        ),
    )
    grouped = rows.select(F.inline(parts)).groupBy("report", "year", "name")
    return grouped.agg((F.sum("total") * sign).cast("decimal(30,4)").alias("total"), (F.count(F.lit(1)) * sign).alias("lines"))


def _publish(warehouse: Warehouse, sums: DataFrame) -> None:
    """Store the sums with the fact they stand for, and both reports made from them, in one commit."""
    run, fact, entries = warehouse.new_run(), warehouse.catalog()[_FACT].location, []

    def write(name: str, df: DataFrame) -> DataFrame:
        location = run.location("publish", name)
        df.coalesce(1).write.mode("errorifexists").parquet(location)
        written = warehouse.spark.read.parquet(location)
        entries.append(TableEntry("publish", name, location, written.count()))
        return written

    stored = write(SUMS, sums.withColumn("fact", F.lit(fact)))
    revenue = stored.where(F.col("report") == TOP_COLOR).select("year", F.col("name").alias("color"), F.col("total").cast("decimal(22,4)").alias("revenue"))
    write(TOP_COLOR, top_with_ties(revenue, ["year"], "revenue"))
    mean = (F.col("total").cast("double") / F.col("lines")).alias("avg_lead_time_in_business_days")
    write(LEAD_TIME, stored.where(F.col("report") == LEAD_TIME).select(F.col("name").alias("product_category_name"), mean))
    warehouse.commit(entries)


def store_reports(warehouse: Warehouse) -> None:
    """Build both reports and their sums from the whole published fact."""
    _publish(warehouse, _sums(warehouse, warehouse.table(*_FACT)))


def _figures(warehouse: Warehouse, name: str) -> DataFrame:
    top = warehouse.table("publish", TOP_COLOR).select(F.lit(TOP_COLOR).alias("report"), "year", F.col("color").alias("name"), F.col("revenue").cast("double").alias(name))
    mean = warehouse.table("publish", LEAD_TIME).select(
        F.lit(LEAD_TIME).alias("report"), F.lit(None).cast("int").alias("year"), F.col("product_category_name").alias("name"), F.col("avg_lead_time_in_business_days").alias(name)
    )
    return top.unionByName(mean)


def restate_reports(warehouse: Warehouse, raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Apply an export of changed orders, bring both stored reports up to date and return their figures before and
    after: (report, year, name, value_before, value_after), NULL where a report had or has no such row.

    If a run stopped between the change of the orders and that of the reports, the sums no longer belong to the
    fact, and the next run builds them anew."""
    spark, before = warehouse.spark, warehouse.catalog()[_FACT]
    figures, sums = _figures(warehouse, "value_before"), warehouse.table("publish", SUMS)
    is_current = sums.where(F.col("fact") != before.location).isEmpty()
    old_files = map(unquote, warehouse.table(*_FACT).inputFiles())
    apply_changed_orders(warehouse, raw_headers, raw_lines)
    after = warehouse.catalog()[_FACT]
    if is_current:
        gone = sorted(set(old_files) - set(after.kept))
        changes = _sums(warehouse, spark.read.parquet(after.location))
        if gone:
            changes = changes.unionByName(_sums(warehouse, spark.read.parquet(*gone), -1))
        everything = sums.drop("fact").unionByName(changes).groupBy("report", "year", "name")
        now = everything.agg(F.sum("total").cast("decimal(30,4)").alias("total"), F.sum("lines").alias("lines")).where("lines > 0")
        _publish(warehouse, now)
    else:
        store_reports(warehouse)
    same = lambda c: F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    joined = figures.alias("b").join(_figures(warehouse, "value_after").alias("a"), same("report") & same("year") & same("name"), "full")
    return joined.select(*[F.coalesce(f"b.{c}", f"a.{c}").alias(c) for c in ("report", "year", "name")], "value_before", "value_after")
