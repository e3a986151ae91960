"""Streaming jobs over a made-up inbox: restart, replay and batch equivalence."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from orderlens.plans import store
from orderlens.streaming import reports
from orderlens.streaming.landed import INBOX_SCHEMA, LandedOrdersJob, run_stream
from tests.helpers import customers, products

HEADER = "order_id,customer_id,product,amount,order_date,status"
CHEADER = "customer_id,name,email,region,signup_date"


def _file(fid, day, lines, name="orders"):
    """Inbox rows for one made-up landed file."""
    when = datetime.datetime(2025, 2, day)
    if not lines:
        return [(fid, f"inbound/{name}/f{fid}.csv", 0, when, None, None)]
    return [(fid, f"inbound/{name}/f{fid}.csv", 100, when, i + 1, line) for i, line in enumerate(lines)]


FILE_A = [HEADER, "o1,C1,Lamp,10,2024-12-30,done", "o2,C2,Lamp,20,2024-06-01,done", "o3,C1,Desk,,2024-12-31,pending"]
FILE_B = [HEADER, "o4,C2,Desk,40,2023-01-05,Complete", "o5,C3,Lamp,oops,2025-01-02,done", "x,y,z,1,2,3,4"]
FILE_C = [CHEADER, "C2,Bo New,BO@X.IO,East,2025-01-01", "C9,Nine,,West,2025-01-01"]


def _stage(spark, inbox, files):
    rows = [r for f in files for r in f]
    spark.createDataFrame(rows, INBOX_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_orders_and_reports_survive_restart_and_replay(spark):
    work = store.new_workspace(spark, "test-stream")
    inbox, ckpt = f"{work}/inbox", f"{work}/checkpoint"
    cat = products(spark, [("P1", "Lamp", "Home", 1.0), ("P2", "Desk", "Office", 2.0), ("P3", "Desk", "Office", 2.0)])
    landed = LandedOrdersJob(spark, f"{work}/orders")
    monthly = reports.MonthlyRevenueJob(spark, f"{work}/monthly", cat)
    upsert = reports.CustomerUpsertJob(spark, f"{work}/customers", customers(spark, [
        ("C2", "Bo", "bo@x.io", "North", "2020-01-01"),
    ]))

    def handle(batch, batch_id):
        landed.handle(batch, batch_id)
        monthly.handle(batch, batch_id)
        upsert.handle(batch, batch_id)

    _stage(spark, inbox, [_file(1, 1, FILE_A), _file(2, 2, [])])
    run_stream(spark, inbox, ckpt, handle)
    # The second file repeats the first exactly: a re-delivery that adds nothing.
    _stage(spark, inbox, [_file(3, 3, FILE_A), _file(4, 4, FILE_B), _file(5, 4, FILE_C, "customers")])
    run_stream(spark, inbox, ckpt, handle)

    rows = sorted((r.file_id, r.order_id, r.amount, r.status) for r in landed.orders().collect())
    assert rows == [(1, "o1", 10.0, "completed"), (1, "o2", 20.0, "completed"), (1, "o3", None, "pending"),
                    (4, "o4", 40.0, "completed"), (4, "o5", None, "completed")]
    got = {r.order_year_month: (r.total_revenue, r.num_orders) for r in monthly.result().collect()}
    assert got == {"2024-12": (10.0, 1), "2024-06": (20.0, 1), "2023-01": (80.0, 2), "2025-01": (0.0, 1)}

    # Replaying the last batch (as after a stop before the checkpoint moved on)
    # recomputes the same version instead of counting it twice.
    last = max(int(r) for r in store.committed_runs(spark, f"{work}/monthly"))
    batch = spark.read.schema(INBOX_SCHEMA).parquet(inbox).where(F.col("file_id").isin(3, 4, 5))
    monthly.handle(batch, last)
    again = {r.order_year_month: (r.total_revenue, r.num_orders) for r in monthly.result().collect()}
    assert again == got

    cust = {r.customer_id: r for r in upsert.result().collect()}
    assert cust["C2"].name == "Bo New" and cust["C2"].email == "bo@x.io" and cust["C2"].region == "East"
    assert cust["C9"].email is None and cust["C9"].is_valid_email is False


def test_a_delivery_spread_over_many_inbox_files_is_one_batch(spark):
    work = store.new_workspace(spark, "test-delivery")
    rows = [row for f in (_file(1, 1, FILE_A), _file(2, 2, FILE_B), _file(3, 3, FILE_A)) for row in f]
    spark.createDataFrame(rows, INBOX_SCHEMA).repartition(5).write.parquet(f"{work}/inbox")
    cat = products(spark, [("P1", "Lamp", "Home", 1.0), ("P2", "Desk", "Office", 2.0)])
    people = customers(spark, [("C1", "Ana", None, "East", None), ("C2", "Bo", None, "West", None)])
    kpi = reports.KpiTotalsJob(spark, f"{work}/kpi", cat)
    regional = reports.RegionalAnalysisJob(spark, f"{work}/regional", cat, people)
    for name, job in (("kpi", kpi), ("regional", regional)):
        run_stream(spark, f"{work}/inbox", f"{work}/{name}-checkpoint", job.handle, files_per_trigger=None)
        assert len(store.committed_runs(spark, f"{work}/{name}")) == 1
    assert tuple(kpi.result().first()) == (70.0, 4, 3, 2)
    assert [tuple(r)[:4] for r in regional.result().collect()] == [("East", 1, 1, 10.0), ("West", 1, 2, 60.0)]
