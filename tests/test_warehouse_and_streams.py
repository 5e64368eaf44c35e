"""Publishing is all or nothing, reruns do not accumulate, and streamed lines end up exactly
once with the same results as the batch loads."""

import os
from decimal import Decimal


import pytest

from refinery.contracts import RAW_LINES
from refinery.operators.ranking import top_with_ties
from refinery.plans import pipeline, reports, stages
from refinery.sources.warehouse import TableEntry, Warehouse
from refinery.streaming import lines as streaming
from tests import fixtures


def test_commit_replaces_tables_together_and_reset_drops_them(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.catalog() == {}
    a = spark.createDataFrame([(1,)], "x int")
    run = wh.new_run()
    a.write.parquet(run.location("store", "t1"))
    a.write.parquet(run.location("store", "t2"))
    wh.commit([TableEntry("store", "t1", run.location("store", "t1"), 1), TableEntry("store", "t2", run.location("store", "t2"), 1)])
    assert set(wh.catalog(refresh=True)) == {("store", "t1"), ("store", "t2")}
    wh.reset_layers(("store",))
    assert wh.catalog(refresh=True) == {}
    assert Warehouse(spark, scratch).catalog() == {}


def test_rerun_gives_the_same_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    raw = fixtures.raw_frames(spark)
    first = pipeline.run_transform_load(spark, wh, raw).collect()
    snapshot = {k: sorted(map(tuple, wh.table(*k).collect())) for k in wh.catalog()}
    second = pipeline.run_transform_load(spark, wh, raw).collect()
    assert first == second
    assert {k: sorted(map(tuple, wh.table(*k).collect())) for k in wh.catalog()} == snapshot


def _line_files(folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(parts):
        fixtures.write_csv(os.path.join(folder, f"lines-{i}.csv"), RAW_LINES.columns, rows)


def test_streamed_lines_are_loaded_once_across_restarts(spark, scratch):
    watched, target, ckpt = f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ckpt"
    _line_files(watched, [fixtures.LINES[:3]])
    streaming.ingest_line_files(spark, watched, target, ckpt).awaitTermination()
    streaming.ingest_line_files(spark, watched, target, ckpt).awaitTermination()
    fixtures.write_csv(os.path.join(watched, "lines-1.csv"), RAW_LINES.columns, fixtures.LINES[3:])
    streaming.ingest_line_files(spark, watched, target, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(target).select(*RAW_LINES.columns).collect()))
    assert got == sorted(fixtures.LINES)


def test_streamed_fact_and_reports_equal_the_batch_results(spark, scratch):
    raw = fixtures.raw_frames(spark)
    headers = stages.store_headers(raw.headers)
    product = stages.publish_product(stages.store_products(raw.products))
    watched = f"{scratch}/in"
    _line_files(watched, [fixtures.LINES[:2], fixtures.LINES[2:5], fixtures.LINES[5:]])

    streaming.publish_fact_stream(spark, watched, headers, product, f"{scratch}/fact", f"{scratch}/c1", max_files_per_trigger=1).awaitTermination()
    batch = stages.publish_orders(stages.store_lines(raw.lines), headers)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/fact").select(*batch.columns).collect())) == sorted(map(tuple, batch.collect()))

    fact = streaming.fact_stream(streaming.read_line_files(spark, watched, 1), headers, product)
    wh = Warehouse(spark, f"{scratch}/reports")
    streaming.publish_report_snapshots(
        streaming.revenue_stream(fact, product),
        wh,
        {"revenue": lambda b: b, "top": lambda b: top_with_ties(b, ["year"], "revenue")},
        f"{scratch}/c2",
    ).awaitTermination()
    top = sorted((r.year, r.color, r.revenue) for r in wh.table("publish", "top").collect())
    assert top == [(2023, "Black", Decimal("199.8000")), (2023, "Red", Decimal("199.8000")), (2024, "N/A", Decimal("280.0003"))]
    want = reports.revenue_by_year_and_color(batch, product).collect()
    assert sorted(map(tuple, wh.table("publish", "revenue").collect())) == sorted(map(tuple, want))

    lead_wh = Warehouse(spark, f"{scratch}/lead")
    fact2 = streaming.fact_stream(streaming.read_line_files(spark, watched, 2), headers, product)
    streaming.publish_report_snapshots(
        streaming.lead_time_stream(fact2, product), lead_wh, {"lead": lambda b: b}, f"{scratch}/c3"
    ).awaitTermination()
    lead = {r[0]: r[1] for r in lead_wh.table("publish", "lead").collect()}
    assert lead["Components"] == 1.5 and lead["Others"] == 1.0


def test_a_ragged_line_stops_the_stream(spark, scratch):
    watched = f"{scratch}/in"
    _line_files(watched, [fixtures.LINES[:3]])
    with open(os.path.join(watched, "lines-0.csv"), "a", encoding="utf-8") as f:
        f.write("1,77,1,1\n")  # made up: a line with two fields missing
    query = streaming.ingest_line_files(spark, watched, f"{scratch}/raw", f"{scratch}/ckpt")
    with pytest.raises(Exception):
        query.awaitTermination()


# Lines made up for the test, each breaking one rule of the batch load.
BAD_LINES = {
    "unknown order": "99,77,1,1,1,0",
    "unknown product": "1,77,1,12345,1,0",
    "no quantity": "1,77,,1,1,0",
    "field missing": "1,77,1,1,1",
    "field too many": "1,77,1,1,1,0,9",
}


@pytest.mark.parametrize("case", sorted(BAD_LINES))
def test_a_bad_line_stops_the_report_and_publishes_nothing(spark, scratch, case):
    raw = fixtures.raw_frames(spark)
    headers, product = stages.store_headers(raw.headers), stages.publish_product(stages.store_products(raw.products))
    _line_files(f"{scratch}/in", [fixtures.LINES[:3]])
    with open(f"{scratch}/in/lines-0.csv", "a", encoding="utf-8") as f:
        f.write(BAD_LINES[case] + "\n")
    fact = streaming.fact_stream(streaming.read_line_files(spark, f"{scratch}/in"), headers, product)
    warehouse = Warehouse(spark, f"{scratch}/reports")
    query = streaming.publish_report_snapshots(streaming.revenue_stream(fact, product), warehouse, {"revenue": lambda b: b}, f"{scratch}/c")
    with pytest.raises(Exception):
        query.awaitTermination()
    assert warehouse.catalog(refresh=True) == {}


def test_headers_are_placed_once_for_all_batches(spark, scratch, capsys):
    """Each batch shuffles its own lines only."""
    headers = stages.store_headers(fixtures.raw_frames(spark).headers)
    product = stages.publish_product(stages.store_products(fixtures.raw_frames(spark).products))
    fact = streaming.fact_stream(fixtures.raw_frames(spark).lines, headers.hint("merge"), product)
    fact.explain()
    assert "InMemoryTableScan" in capsys.readouterr().out
