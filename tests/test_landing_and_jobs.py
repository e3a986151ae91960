"""Landed files, the committed-run store and the batch jobs."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import jobs, store
from orderlens.sources import csv_files, landing, tables
from tests.helpers import customers, orders

HEADER = "order_id,customer_id,product,amount,order_date,status"


def _landing(spark, files):
    """Made-up landed files: {file_id: (received day, [lines])}."""
    meta = [(fid, f"inbound/orders/f{fid}.csv", sum(len(x) for x in ls),
             datetime.datetime(2025, 1, day)) for fid, (day, ls) in files.items()]
    lines = [(fid, i + 1, line) for fid, (_, ls) in files.items() for i, line in enumerate(ls)]
    f = spark.createDataFrame(meta, "file_id bigint, file_name string, byte_size bigint, received_at timestamp_ntz")
    ln = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    return f, ln


def test_guard_resend_and_parsing(spark):
    body = [HEADER, 'o1,c1,Lamp,"1,000.00",2024-01-01,done', "", HEADER, "o2,c2,Lamp,5,2024-01-02",
            "o3,c3,Lamp,5,2024-01-02,done,extra"]
    files, lines = _landing(spark, {
        1: (1, []),
        2: (2, [HEADER, "", "\r"]),
        3: (3, body),
        4: (4, body),
        5: (2, [l + "\r" for l in body]),
    })
    guard = {r.file_id: (r.verdict, r.data_lines) for r in landing.input_guard(files, lines).collect()}
    assert guard == {1: ("zero_byte", 0), 2: ("header_only", 0), 3: ("ok", 4), 4: ("ok", 4), 5: ("ok", 4)}
    marked = {r.file_id: r.resend for r in landing.accepted_files(files, lines).collect()}
    assert marked == {1: False, 2: False, 3: False, 4: True, 5: False}
    accepted, quarantine = landing.ingest_lines(landing.accepted_files(files, lines), lines, "orders")
    rows = sorted((r.file_id, r.line_no, r.amount, r.status) for r in accepted.collect())
    assert rows == [(3, 2, "1,000.00", "done"), (3, 5, "5", None), (5, 2, "1,000.00", "done"), (5, 5, "5", None)]
    assert sorted((r.file_id, r.line_no) for r in quarantine.collect()) == [(3, 6), (5, 6)]
    quality = {r.file_id: r for r in landing.file_quality(files, lines).collect()}
    assert quality[3].blank_lines == 1 and quality[3].header_repeats == 1 and quality[3].quarantined == 1
    assert quality[3].accepted == 2 and quality[4].accepted == 0 and quality[4].resend
    assert quality[3].bad_amounts == 1


def test_store_hides_uncommitted_runs(spark):
    root = store.new_workspace(spark, "test-store")
    df = spark.range(3)
    store.write_table(df, root, "a", "t")
    assert store.latest_run(spark, root) is None
    store.commit(spark, root, "a")
    store.write_table(spark.range(5), root, "b", "t")
    assert store.read_latest(spark, root, "t").count() == 3
    store.commit(spark, root, "b")
    store.commit(spark, root, "b")
    assert store.committed_runs(spark, root) == ["a", "b"]
    assert store.read_latest(spark, root, "t").count() == 5


def test_cleaning_job_fails_on_empty_input_without_writing(spark):
    root = store.new_workspace(spark, "test-empty")
    empty = customers(spark, [])
    with pytest.raises(ValueError):
        jobs.cleaning_job(spark, empty, orders(spark, [("o1", "c1", "A", "1", None, None)]), root)
    assert store.committed_runs(spark, root) == []


def test_rerun_gives_identical_tables(spark, small_dir):
    raw_c = tables.raw_customers(spark, small_dir)
    raw_o = tables.raw_orders(spark, small_dir)
    root = store.new_workspace(spark, "test-rerun")
    first = jobs.cleaning_job(spark, raw_c, raw_o, root)
    # A run stopped before its commit leaves nothing visible.
    store.write_table(spark.range(1), root, store.new_run_id(), jobs.ORDERS)
    second = jobs.cleaning_job(spark, raw_c, raw_o, root)
    for table in (jobs.ORDERS, jobs.CUSTOMERS, "cleaning_counters"):
        a = store.read_table(spark, root, first, table)
        b = store.read_table(spark, root, second, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert store.latest_run(spark, root) == second


def test_report_lookup_errors(spark, small_dir):
    root = store.new_workspace(spark, "test-lookup")
    with pytest.raises(FileNotFoundError):
        jobs.report_lookup(spark, root, "monthly_revenue")
    with pytest.raises(KeyError):
        jobs.report_lookup(spark, root, "Monthly_revenue")
    with pytest.raises(KeyError):
        jobs.report_lookup(spark, root, "monthly_revenue ")


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up leaderboard rows with awkward text.
    df = spark.createDataFrame([
        ("C1", "  padded ", "West", 1.0 / 3, True),
        ("C2", 'quote "x", comma', None, 67576246.28000009, False),
        ("C3", "line\nbreak", "", 0.0, False),
        ("C4", "Ōsaki 東京", "North", -1e-7, True),
    ], "customer_id string, name string, region string, total_spend double, churned boolean")
    path = store.new_workspace(spark, "test-csv") + "/top"
    csv_files.write_report_csv(df, path)
    csv_files.write_report_csv(df, path)
    back = csv_files.read_report_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert len([p for p in os.listdir(path.replace("file:", "")) if p.endswith(".csv")]) == 1


def test_ingest_is_exactly_once_and_independent_of_grouping(spark):
    from orderlens.plans import ingest
    body = [HEADER, "o1,c1,Lamp,5,2024-01-01,done", "o2,c2,Desk,6,2024-01-02,pending"]
    other = [HEADER, "o3,c3,Lamp,7,2024-01-03,done"]
    files, lines = _landing(spark, {1: (1, body), 2: (2, other), 3: (3, body), 4: (4, [])})
    together = store.new_workspace(spark, "test-ingest-all")
    assert ingest.ingest_landed_files(spark, files, lines, together) is not None
    assert ingest.ingest_landed_files(spark, files, lines, together) is None
    one_by_one = store.new_workspace(spark, "test-ingest-each")
    for fid in (1, 2, 3, 4):
        ingest.ingest_landed_files(spark, files.where(F.col("file_id") == fid), lines, one_by_one)
    # A stopped run (written, never committed) changes nothing.
    store.write_table(spark.range(1), one_by_one, store.new_run_id(), ingest.ORDERS)
    a = sorted(map(tuple, ingest.read_store(spark, together, ingest.ORDERS).collect()))
    b = sorted(map(tuple, ingest.read_store(spark, one_by_one, ingest.ORDERS).collect()))
    assert a == b
    assert [r[0] for r in a] == [1, 1, 2]


def test_raw_csv_extract_is_read_as_text_with_missing_tokens_null(spark):
    # A made-up order extract with quoting, padding and missing tokens.
    folder = store.new_workspace(spark, "test-raw-csv")
    text = (
        "order_id,customer_id,product,amount,order_date,status\n"
        'O1,C1,"Desk, oak",1299.00,2022-06,  done \n'
        "O2,,NA,,02/10/2024,\n"
    )
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder + "/orders")
    df = tables.read_raw_orders_csv(spark, folder + "/orders")
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        ("O1", "C1", "Desk, oak", "1299.00", "2022-06", "  done "),
        ("O2", None, None, None, "02/10/2024", None),
    ]
