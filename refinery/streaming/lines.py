"""Streaming loads of order-line CSV files.

Files dropped into a folder are read once each: the file source records which files it has
processed in the query's checkpoint, so a restart resumes where it stopped.  Raw and fact rows
go to Parquet file sinks, whose own commit log makes every micro-batch visible exactly once
even if it is retried.  Running reports keep their sums in Spark's state store and publish each
refreshed result as a new snapshot in a ``Warehouse``, so readers always see one whole result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery.contracts import PUBLISH_ORDERS, RAW_LINES
from refinery.functions.dates import year_of
from refinery.operators.joins import broadcast_if_small
from refinery.plans import stages
from refinery.sources.csv import CSV_OPTIONS
from refinery.sources.warehouse import TableEntry, Warehouse


def read_line_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw order lines (six text columns) from CSV files arriving in ``folder``,
    with the same CSV dialect as the batch ingest.  A ragged line fails the query: every column is
    parsed, also those that the query does not use."""
    reader = spark.readStream.schema(RAW_LINES.schema).options(**CSV_OPTIONS).option("columnPruning", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_line_files(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving line file, unchanged, to the raw Parquet table at ``target``."""
    lines = read_line_files(spark, folder, max_files_per_trigger)
    writer = lines.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now, None)


def fact_stream(lines: DataFrame, headers: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Typed fact rows for streamed raw lines, joined to the static store headers, under the rules of
    the batch load: a value that does not convert, a NULL in a required column, and a line whose order
    or product is unknown fail the query."""
    # Placed by order once and kept, so that a batch shuffles only its own lines to the headers.
    partitions = int(headers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    headers = headers.repartition(partitions, "sales_order_id").persist()
    fact = stages.publish_orders(stages.store_lines(lines, strict=True), headers, strict=True, how="left")
    known = broadcast_if_small(product.select(F.col("product_id").alias("known_id")), rows=product_rows)
    checked = fact.join(known, F.col("product_id") == F.col("known_id"), "left").withColumn("product_id", F.col("known_id"))

    def required(column: str) -> Column:
        message = F.concat(F.lit(f"no {column} for order line "), F.coalesce(F.col("sales_order_detail_id").cast("string"), F.lit("NULL")))
        return F.coalesce(F.col(column), F.raise_error(message)).alias(column)

    return checked.select(*[required(c) if c in PUBLISH_ORDERS.required else F.col(c) for c in PUBLISH_ORDERS.columns])


def publish_fact_stream(
    spark: SparkSession,
    folder: str,
    headers: DataFrame,
    product: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Extend the published fact at ``target`` as line files arrive."""
    fact = fact_stream(read_line_files(spark, folder, max_files_per_trigger), headers, product)
    writer = fact.writeStream.format("parquet").option("compression", "zstd").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now, processing_time)


def _with_product(fact: DataFrame, product: DataFrame, column: str, product_rows: int | None) -> DataFrame:
    return fact.join(broadcast_if_small(product.select("product_id", column), rows=product_rows), "product_id")


def revenue_stream(fact: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Running exact revenue per order year and color."""
    return (
        _with_product(fact, product, "color", product_rows)
        .groupBy(year_of(F.col("order_date")).alias("year"), F.col("color"))
        .agg(F.sum("total_line_extended_price").alias("revenue"))
    )


def lead_time_stream(fact: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Running mean lead time per product category, each line counted once."""
    return (
        _with_product(fact, product, "product_category_name", product_rows)
        .groupBy("product_category_name")
        .agg(F.avg("lead_time_in_business_days").alias("avg_lead_time_in_business_days"))
    )


def publish_report_snapshots(
    aggregate: DataFrame,
    warehouse: Warehouse,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep report tables current from a streaming aggregate.

    After every micro-batch the whole aggregate (complete mode; one row per group, so its size
    does not grow with the lines) is turned into each report by ``reports`` and the reports are
    published together as one warehouse commit.  A retried batch simply publishes the same
    snapshot again."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # else each report would run the aggregate's last stage again
        run = warehouse.new_run()
        entries = []
        for name, build in reports.items():
            location = run.location("publish", name)
            obs = Observation(f"{name}-{batch_id}")
            build(batch).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
            entries.append(TableEntry("publish", name, location, int(obs.get["rows"])))
        warehouse.commit(entries)
        batch.unpersist()

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _start(writer, available_now, processing_time)
