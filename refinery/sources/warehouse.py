"""A layered table store with all-or-nothing publishing.

Every run writes its tables into a folder of its own, ``runs/<run_id>/<layer>/<table>``.
Readers never look at run folders directly: the set of current tables (the catalog) is a small
JSON record written under ``_commits/<commit_id>/``, and the newest record wins.  Publishing
any number of tables is therefore a single small write that Spark's commit protocol makes
visible at once, so readers see all new tables of a run or all old ones, never a mix.  A run
that fails before it commits changes nothing; a rerun starts in a fresh folder, so nothing is
ever appended twice.

A table may keep files of its earlier versions, so a change to a part of it need not write the rest again.

Nothing here deletes files.  Dropping a layer removes its tables from the catalog; folders of
superseded or failed runs stay until an operator's retention job removes them.

One process should publish to a warehouse at a time: two writers committing concurrently
would each base their record on the catalog they read, and the later commit would win.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_CATALOG_SCHEMA = "commit_id string, layer string, table_name string, location string, rows bigint, kept array<string>"
LAYERS = ("raw", "store", "publish")


def _new_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's ``spark.checkpoint.dir`` setting.

    It names storage every executor can reach, so tables written there survive the loss of
    any one machine."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


@dataclass(frozen=True)
class TableEntry:
    """A table: all files at ``location``, and files ``kept`` from earlier versions."""

    layer: str
    table_name: str
    location: str
    rows: int
    kept: tuple[str, ...] = ()


class Warehouse:
    """Tables of the raw, store and publish layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[tuple[str, str], TableEntry] | None = None

    @classmethod
    def in_work_root(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A warehouse under the session's shared work folder; a fresh one unless named."""
        return cls(spark, f"{work_root(spark)}/refinery/{name or _new_id()}")

    # -- catalog -----------------------------------------------------------------------------
    def catalog(self, refresh: bool = False) -> dict[tuple[str, str], TableEntry]:
        """Current tables by (layer, table_name), from the newest commit record.

        The catalog this object last read or committed is kept, since it is the only writer;
        ``refresh`` reads the records again (to see another process's commits)."""
        if self._known is None or refresh:
            self._known = self._read_catalog()
        return dict(self._known)

    def _read_catalog(self) -> dict[tuple[str, str], TableEntry]:
        try:
            records = self.spark.read.schema(_CATALOG_SCHEMA).option("recursiveFileLookup", True).json(
                f"{self.root}/_commits"
            )
            latest = records.agg(F.max("commit_id").alias("c")).collect()[0]["c"]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        if latest is None:
            return {}
        rows = records.where((F.col("commit_id") == latest) & F.col("table_name").isNotNull()).collect()
        return {(r.layer, r.table_name): TableEntry(r.layer, r.table_name, r.location, r.rows, tuple(r.kept or ())) for r in rows}

    def table(self, layer: str, table_name: str) -> DataFrame:
        entry = self.catalog().get((layer, table_name))
        if entry is None:
            raise KeyError(f"no table {layer}.{table_name} in {self.root}")
        return self.spark.read.parquet(entry.location, *entry.kept)

    def rows(self, layer: str, table_name: str) -> int | None:
        entry = self.catalog().get((layer, table_name))
        return None if entry is None else entry.rows

    # -- writing -----------------------------------------------------------------------------
    def new_run(self) -> "Run":
        return Run(self, _new_id())

    def commit(self, tables: list[TableEntry], drop_layers: tuple[str, ...] = ()) -> str:
        """Publish ``tables`` (replacing same-named ones) and drop whole layers, atomically."""
        current = self.catalog()
        for key in list(current):
            if key[0] in drop_layers:
                del current[key]
        for t in tables:
            current[(t.layer, t.table_name)] = t
        commit_id = _new_id()
        # An empty catalog is recorded as one row with no table, so a reset is visible too.
        records = [(commit_id, t.layer, t.table_name, t.location, t.rows, list(t.kept)) for t in current.values()] or [
            (commit_id, None, None, None, None, None)
        ]
        (
            self.spark.createDataFrame(records, _CATALOG_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_commits/{commit_id}")
        )
        self._known = current
        return commit_id

    def declare(self, contracts, only_absent: bool = True) -> list[TableEntry]:
        """Publish an empty table with each contract's schema, unless one of that name is
        already published (with ``only_absent``).  Returns the tables declared."""
        current = self.catalog()
        run = self.new_run()
        declared = []
        for c in contracts:
            if only_absent and (c.layer, c.name) in current:
                continue
            location = run.location(c.layer, c.name)
            self.spark.createDataFrame([], c.schema).write.mode("errorifexists").parquet(location)
            declared.append(TableEntry(c.layer, c.name, location, 0))
        if declared:
            self.commit(declared)
        return declared

    def reset_layers(self, layers: tuple[str, ...] = LAYERS) -> str:
        """Drop every table of the given layers from the catalog (files are kept)."""
        return self.commit([], drop_layers=layers)


@dataclass(frozen=True)
class Run:
    """One run's private folder; its tables become visible only when committed."""

    warehouse: Warehouse
    run_id: str

    def location(self, layer: str, table_name: str) -> str:
        return f"{self.warehouse.root}/runs/{self.run_id}/{layer}/{table_name}"
