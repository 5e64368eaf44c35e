"""The extract and transform-load runs: write, audit, then publish all tables at once.

Each stage writes its table into the run's private folder while counting, in the same pass,
the rows, the NULLs in required columns, the cast failures and the over-long text (Spark
observations).  Key checks then read only the key columns of the written files.  Only when
every check of every stage has passed are the five tables published, with one catalog commit;
a failed check raises ``ContractViolation`` naming the violations, and readers keep seeing the
previous tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from refinery.contracts import (
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    RAW_HEADERS,
    RAW_LINES,
    RAW_PRODUCTS,
    STORE_HEADERS,
    STORE_LINES,
    STORE_PRODUCTS,
    TYPED_TABLES,
    TableContract,
)
from refinery.operators.checks import foreign_key_orphans, is_unique, primary_key_violations
from refinery.operators.keysets import join_key_set, key_set
from refinery.plans import reports, stages
from refinery.plans.checks import header_cast_violations, line_cast_violations, product_cast_violations
from refinery.sources.csv import ingest_csv
from refinery.sources.extracts import RawTables
from refinery.sources.warehouse import LAYERS, Run, TableEntry, Warehouse

# How many example violations an error message lists per check.
SAMPLE = 10


class ContractViolation(Exception):
    """A table failed its checks; nothing was published."""

    def __init__(self, table_name: str, problems: list[str]):
        self.table_name = table_name
        self.problems = problems
        super().__init__(f"{table_name}: " + "; ".join(problems))


@dataclass(frozen=True)
class StageResult:
    stage: int
    contract: TableContract
    location: str
    rows: int


def write_checked(df: DataFrame, contract: TableContract, location: str) -> tuple[int, list[str]]:
    """Write the contract's columns of ``df`` and return (rows, problems found on the way)."""
    metrics: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c in contract.required:
        metrics.append(F.count_if(F.col(c).isNull()).alias(f"null:{c}"))
    for c in df.columns:
        if c.startswith(stages.CAST_FLAG) or c.startswith(stages.LENGTH_FLAG):
            metrics.append(F.count_if(F.col(c)).alias(c))
    obs = Observation(contract.name)
    df.observe(obs, *metrics).select(*contract.columns).write.mode("errorifexists").option("compression", "zstd").parquet(location)
    found = obs.get
    problems = []
    for name, value in found.items():
        if name == "rows" or not value:
            continue
        if name.startswith("null:"):
            problems.append(f"{value} rows with NULL in required column {name[5:]}")
        elif name.startswith(stages.CAST_FLAG):
            problems.append(f"{value} values of {name[len(stages.CAST_FLAG):]} do not convert")
        else:
            problems.append(f"{value} values of {name[len(stages.LENGTH_FLAG):]} exceed the length limit")
    return int(found["rows"]), problems


def _examples(df: DataFrame) -> list[str]:
    return [", ".join(f"{k}={v!r}" for k, v in r.asDict().items()) for r in df.limit(SAMPLE).collect()]


def _check_key(spark: SparkSession, contract: TableContract, location: str) -> list[str]:
    written, key = spark.read.parquet(location), contract.key[0]
    found = [] if is_unique(written, key) else _examples(primary_key_violations(written, contract.name, key))
    return [f"repeated or NULL key: {x}" for x in found]


class LoadRun:
    """The five loads of one transform run, each writing into ``run`` and checking what it
    wrote; ``results`` collects the loads that passed."""

    def __init__(self, spark: SparkSession, raw: RawTables, run: Run):
        self.spark, self.raw, self.run = spark, raw, run
        self.results: list[StageResult] = []

    def _finish(self, stage: int, contract: TableContract, location: str, rows: int, problems: list[str]) -> DataFrame:
        if problems:
            raise ContractViolation(contract.name, problems)
        self.results.append(StageResult(stage, contract, location, rows))
        return self.spark.read.parquet(location)

    def _load(self, stage: int, contract: TableContract, df: DataFrame, raw_examples=None) -> tuple[str, int, list[str]]:
        location = self.run.location(contract.layer, contract.name)
        rows, problems = write_checked(df, contract, location)
        if problems and raw_examples is not None:
            problems += [f"example: {x}" for x in _examples(raw_examples())]
        return location, rows, problems

    def store_products(self) -> DataFrame:
        df = stages.store_products(self.raw.products, strict=False, flags=True)
        loc, rows, problems = self._load(1, STORE_PRODUCTS, df, lambda: product_cast_violations(self.raw.products))
        problems = problems or _check_key(self.spark, STORE_PRODUCTS, loc)
        return self._finish(1, STORE_PRODUCTS, loc, rows, problems)

    def store_headers(self) -> DataFrame:
        df = stages.store_headers(self.raw.headers, strict=False, flags=True)
        loc, rows, problems = self._load(2, STORE_HEADERS, df, lambda: header_cast_violations(self.raw.headers, repaired=True))
        problems = problems or _check_key(self.spark, STORE_HEADERS, loc)
        return self._finish(2, STORE_HEADERS, loc, rows, problems)

    def write_lines(self) -> tuple[str, int, list[str]]:
        """Write the typed lines and check their own key; references are checked later."""
        df = stages.store_lines(self.raw.lines, strict=False, flags=True)
        loc, rows, problems = self._load(3, STORE_LINES, df, lambda: line_cast_violations(self.raw.lines))
        return loc, rows, problems or _check_key(self.spark, STORE_LINES, loc)

    def finish_lines(
        self, written: tuple[str, int, list[str]], products: DataFrame, product_rows: int, headers: DataFrame | None
    ) -> DataFrame:
        """Check the written lines' references and record the load.  All violations are named, also
        after a failed cast.  ``headers`` is None if the fact is loaded next: its join proves the
        order references without a second shuffle of the lines."""
        loc, rows, problems = written
        # The catalog is small, so this anti join streams the lines past a broadcast of its keys.
        lines = self.spark.read.parquet(loc)
        orphans = foreign_key_orphans(
            lines, "sales_order_detail_id", "product_id", products, "product_id", "fk_detail_to_product", product_rows
        )
        problems = problems + [f"unknown product: {x}" for x in _examples(orphans)]
        if headers is not None:
            problems += self._unknown_orders(lines, headers)
        return self._finish(3, STORE_LINES, loc, rows, problems)

    def _unknown_orders(self, lines: DataFrame, headers: DataFrame) -> list[str]:
        orphans = join_key_set(lines.where("sales_order_id IS NOT NULL"), "sales_order_id", key_set(headers, "sales_order_id"), "left_anti")
        named = orphans.select("sales_order_detail_id", F.lit("fk_detail_to_header").alias("constraint_name"), F.col("sales_order_id").alias("missing_key"))
        return [f"unknown order: {x}" for x in _examples(named)]

    def rows_of(self, stage: int) -> int:
        return next(r.rows for r in self.results if r.stage == stage)

    def publish_product(self, products: DataFrame) -> DataFrame:
        loc, rows, problems = self._load(4, PUBLISH_PRODUCT, stages.publish_product(products))
        return self._finish(4, PUBLISH_PRODUCT, loc, rows, problems)

    def publish_orders(self, lines: DataFrame, headers: DataFrame, line_rows: int) -> DataFrame:
        fact = stages.publish_orders(lines, headers, strict=False)
        loc, rows, problems = self._load(5, PUBLISH_ORDERS, fact)
        if not problems and rows != line_rows:
            # Header keys are unique (stage 2), so the inner join keeps every line exactly
            # once unless its order is missing: a row count below the line count means
            # orphans.  This reuses the join instead of shuffling the lines a second time.
            problems = self._unknown_orders(lines, headers) or [f"fact has {rows} rows for {line_rows} lines"]
        return self._finish(5, PUBLISH_ORDERS, loc, rows, problems)


def _gather(futures) -> list:
    """Wait for every future; raise the first failure in the order given."""
    results, errors = [], []
    for f in futures:
        try:
            results.append(f.result())
        except BaseException as e:  # re-raised below, after all loads have stopped
            errors.append(e)
    if errors:
        raise errors[0]
    return results


# The loads each table needs, itself included.
NEEDS = {
    STORE_PRODUCTS.name: {STORE_PRODUCTS.name},
    STORE_HEADERS.name: {STORE_HEADERS.name},
    STORE_LINES.name: {STORE_PRODUCTS.name, STORE_HEADERS.name, STORE_LINES.name},
    PUBLISH_PRODUCT.name: {STORE_PRODUCTS.name, PUBLISH_PRODUCT.name},
    PUBLISH_ORDERS.name: {STORE_PRODUCTS.name, STORE_HEADERS.name, STORE_LINES.name, PUBLISH_ORDERS.name},
}


def transform(spark: SparkSession, raw: RawTables, run: Run, tables: set[str] | None = None) -> list[StageResult]:
    """Write and check the typed tables of one run (all five, or ``tables`` and the loads they
    need); publish nothing.

    Loads that do not depend on each other run as concurrent Spark jobs: products, headers and
    the lines (written and key-checked) first, then the product dimension and the fact.  Spark
    schedules their tasks side by side, so one load's last tasks overlap the next load's work.
    Raises ``ContractViolation`` naming the violations of the earliest failing stage."""
    wanted = set().union(*(NEEDS[t] for t in tables)) if tables else {c.name for c in TYPED_TABLES}
    s = LoadRun(spark, raw, run)
    # Worker threads carry the caller's Spark properties and tags (job group, scheduler pool), so
    # the caller can still cancel or schedule the whole run.
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=3) as pool:
        loads = {STORE_PRODUCTS.name: s.store_products, STORE_HEADERS.name: s.store_headers, STORE_LINES.name: s.write_lines}
        names = [name for name in loads if name in wanted]
        done = dict(zip(names, _gather([pool.submit(inherit(loads[name])) for name in names]), strict=True))
        products, headers = done.get(STORE_PRODUCTS.name), done.get(STORE_HEADERS.name)
        if STORE_LINES.name in wanted:
            proven_later = PUBLISH_ORDERS.name in wanted and not done[STORE_LINES.name][2]
            lines = s.finish_lines(done[STORE_LINES.name], products, s.rows_of(1), None if proven_later else headers)
        second = []
        if PUBLISH_PRODUCT.name in wanted:
            second.append(pool.submit(inherit(s.publish_product), products))
        if PUBLISH_ORDERS.name in wanted:
            second.append(pool.submit(inherit(s.publish_orders), lines, headers, s.rows_of(3)))
        _gather(second)
    return sorted(s.results, key=lambda r: r.stage)


def audit_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """Rows written per load: (stage, table_name, rows)."""
    return spark.createDataFrame(
        [(r.stage, r.contract.name, r.rows) for r in results], "stage int, table_name string, rows bigint"
    )


def table_entries(results: list[StageResult]) -> list[TableEntry]:
    return [TableEntry(r.contract.layer, r.contract.name, r.location, r.rows) for r in results]


def run_transform_load(spark: SparkSession, warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Run the five loads as one all-or-nothing unit and publish them together.

    A rerun, or a run after an interrupted one, starts in a fresh run folder and replaces all
    five tables in one commit, so it gives the same tables as a single clean run."""
    results = transform(spark, raw, warehouse.new_run())
    warehouse.commit(table_entries(results))
    return audit_frame(spark, results)


def raw_from_warehouse(warehouse: Warehouse) -> RawTables:
    """The raw layer's three tables (products carry their load order)."""
    return RawTables(
        products=warehouse.table("raw", RAW_PRODUCTS.name),
        headers=warehouse.table("raw", RAW_HEADERS.name),
        lines=warehouse.table("raw", RAW_LINES.name),
    )


def run_extract(spark: SparkSession, warehouse: Warehouse, csv_paths: Mapping[str, str]) -> DataFrame:
    """Reset the three layers, declare the three all-text raw tables (empty), then load each
    CSV export into its raw table.

    ``csv_paths`` maps raw table names (raw_products, raw_sales_order_header,
    raw_sales_order_detail) to CSV files or folders.  Each table is published as soon as it has
    loaded, so a ragged line in a later file leaves the earlier tables loaded.  Returns
    (table_name, rows)."""
    warehouse.reset_layers()
    warehouse.declare([RAW_PRODUCTS, RAW_HEADERS, RAW_LINES], only_absent=False)
    run = warehouse.new_run()
    loaded = []
    for contract in (RAW_PRODUCTS, RAW_HEADERS, RAW_LINES):
        loaded.append(_ingest(spark, run, contract, csv_paths))
        warehouse.commit(loaded[-1:])
    return spark.createDataFrame([(t.table_name, t.rows) for t in loaded], "table_name string, rows bigint")


def _ingest(spark: SparkSession, run: Run, contract: TableContract, csv_paths: Mapping[str, str]) -> TableEntry:
    location = run.location("raw", contract.name)
    rows = ingest_csv(spark, csv_paths[contract.name], contract, location, load_order=contract is RAW_PRODUCTS)
    return TableEntry("raw", contract.name, location, rows)


@dataclass(frozen=True)
class EndToEnd:
    tables: DataFrame
    top_color_by_year: DataFrame
    avg_lead_time_by_category: DataFrame


def run_end_to_end(spark: SparkSession, warehouse: Warehouse, csv_paths: Mapping[str, str]) -> EndToEnd:
    """Extract the three CSV exports, run the transform load, and build both reports from the
    published tables.  ``tables`` lists every table written: (layer, table_name, rows).

    All eight tables replace what the warehouse holds in one commit at the end, so a run that fails
    leaves readers every table as it was."""
    run = warehouse.new_run()
    extracted = [_ingest(spark, run, contract, csv_paths) for contract in (RAW_PRODUCTS, RAW_HEADERS, RAW_LINES)]
    entries = extracted + table_entries(transform(spark, RawTables(*[spark.read.parquet(t.location) for t in extracted]), run))
    warehouse.commit(entries, drop_layers=LAYERS)
    tables = spark.createDataFrame([(t.layer, t.table_name, t.rows) for t in entries], "layer string, table_name string, rows bigint")
    orders = warehouse.table("publish", PUBLISH_ORDERS.name)
    product = warehouse.table("publish", PUBLISH_PRODUCT.name)
    product_rows = warehouse.rows("publish", PUBLISH_PRODUCT.name)
    return EndToEnd(
        tables=tables,
        top_color_by_year=reports.top_color_by_year(orders, product, product_rows),
        avg_lead_time_by_category=reports.avg_lead_time_by_category(orders, product, product_rows),
    )
