"""Job entry points.  Each takes a Spark session and a source folder holding the three
extracts (``product_extract.parquet``, ``order_header_extract.parquet``,
``order_line_extract.parquet``) and returns a DataFrame.

Reports and checks are built lazily from the extracts, so Spark prunes every column they do not
need.  Loads write through a warehouse in the session's shared work folder
(``spark.checkpoint.dir``) and return the table they published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refinery.contracts import PUBLISH_ORDERS, PUBLISH_PRODUCT, STORE_HEADERS, STORE_LINES, STORE_PRODUCTS
from refinery.plans import checks, customers, exploration, pipeline, reports, stages
from refinery.sources.extracts import RawTables, read_extracts
from refinery.sources.warehouse import TableEntry, Warehouse


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return read_extracts(spark, source_dir)


def _published(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The published fact and product dimension, built lazily from the extracts."""
    raw = _raw(spark, source_dir)
    product = stages.publish_product(stages.store_products(raw.products))
    orders = stages.publish_orders(stages.store_lines(raw.lines), stages.store_headers(raw.headers))
    return orders, product


# -- reports -------------------------------------------------------------------------------------
def top_color_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_color_by_year(*_published(spark, source_dir))


def avg_lead_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_lead_time_by_category(*_published(spark, source_dir))


def revenue_by_year_and_color(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_year_and_color(*_published(spark, source_dir))


def revenue_by_year_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_year_and_category(*_published(spark, source_dir))


def order_date_quality_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.order_date_quality_by_year(_raw(spark, source_dir).headers)


def color_revenue_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.color_revenue_rank_by_year(*_published(spark, source_dir))


def orders_with_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_with_product(*_published(spark, source_dir))


def order_freight_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_freight_by_year(stages.store_headers(_raw(spark, source_dir).headers))


def order_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.order_lead_times(stages.store_headers(_raw(spark, source_dir).headers))


def negative_line_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.negative_line_prices(stages.store_lines(_raw(spark, source_dir).lines))


def others_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.others_subcategories(stages.store_products(_raw(spark, source_dir).products))


def jersey_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return stages.jersey_corrections(_raw(spark, source_dir).products)


def lead_time_by_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.lead_time_by_salesperson(stages.store_headers(_raw(spark, source_dir).headers))


def margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.margin_by_product(*_published(spark, source_dir))


def customer_retention_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_retention_by_month(stages.store_headers(_raw(spark, source_dir).headers))


def open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.open_orders_by_day(stages.store_headers(_raw(spark, source_dir).headers))


def returns_with_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return customers.returns_with_purchase(stages.store_headers(raw.headers), stages.store_lines(raw.lines))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.products_bought_together(stages.store_lines(_raw(spark, source_dir).lines))


# -- constraint checks ---------------------------------------------------------------------------
def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.not_null_violations(_raw(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.primary_key_violations(_raw(spark, source_dir))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.foreign_key_orphans(_raw(spark, source_dir))


def max_length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.max_length_violations(_raw(spark, source_dir))


def castability_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.castability_violations(_raw(spark, source_dir))


def value_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.value_rule_violations(_raw(spark, source_dir).lines)


def store_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.store_constraint_report(_raw(spark, source_dir))


# -- exploration and profiles --------------------------------------------------------------------
def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.reconcile_row_counts(_raw(spark, source_dir))


def profile_candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.profile_candidate_keys(_raw(spark, source_dir))


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.profile_raw_columns(_raw(spark, source_dir))


def approx_profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.approx_profile_raw_columns(_raw(spark, source_dir))


def max_column_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.max_column_lengths(_raw(spark, source_dir))


def distinct_column_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.distinct_column_values(_raw(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.preview_rows(_raw(spark, source_dir).products)


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.duplicate_product_ids(_raw(spark, source_dir).products)


def repeated_salesperson_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.repeated_salesperson_ids(_raw(spark, source_dir).headers)


def duplicate_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.duplicate_product_rows(_raw(spark, source_dir).products)


def partial_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.partial_order_dates(_raw(spark, source_dir).headers)


def join_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.join_cardinality_check(_raw(spark, source_dir))


def lines_left_join_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.lines_left_join_headers(_raw(spark, source_dir))


# -- loads ---------------------------------------------------------------------------------------
def load_tables(spark: SparkSession, warehouse: Warehouse, raw: RawTables, table_name: str) -> DataFrame:
    """Run the loads ``table_name`` depends on, check them, publish them together and return
    the published table."""
    results = pipeline.transform(spark, raw, warehouse.new_run(), {table_name})
    warehouse.commit(pipeline.table_entries(results))
    layer = next(r.contract.layer for r in results if r.contract.name == table_name)
    return warehouse.table(layer, table_name)


def _load(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return load_tables(spark, Warehouse.in_work_root(spark), _raw(spark, source_dir), table_name)


def load_store_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, STORE_PRODUCTS.name)


def load_store_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, STORE_HEADERS.name)


def load_store_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, STORE_LINES.name)


def load_publish_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, PUBLISH_PRODUCT.name)


def load_publish_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, PUBLISH_ORDERS.name)


def publish_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders and publish the customer dimension built from them in the same commit."""
    warehouse = Warehouse.in_work_root(spark)
    run = warehouse.new_run()
    results = pipeline.transform(spark, _raw(spark, source_dir), run, {PUBLISH_ORDERS.name})
    written = {r.contract.name: spark.read.parquet(r.location) for r in results}
    location = run.location("publish", "publish_customers")
    customers.customers(written[STORE_HEADERS.name], written[PUBLISH_ORDERS.name]).write.parquet(location)
    rows = spark.read.parquet(location).count()
    warehouse.commit([*pipeline.table_entries(results), TableEntry("publish", "publish_customers", location, rows)])
    return warehouse.table("publish", "publish_customers")


def run_transform_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five loads as one all-or-nothing run; returns rows written per load."""
    return pipeline.run_transform_load(spark, Warehouse.in_work_root(spark), _raw(spark, source_dir))


def find_composite_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return exploration.find_composite_keys(_raw(spark, source_dir))
