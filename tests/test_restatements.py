"""Day-by-day changes of monthly revenue, whatever the order and grouping of the files."""

from __future__ import annotations

import datetime

import pytest

from orderlens.plans import ingest, store
from orderlens.plans.restatements import Restatements

HEADER = "order_id,customer_id,product,amount,order_date,status"
# Files made up for these tests: file_id, hours after the start of 1 January, lines.
FILES = {
    1: (1, ["o1,c,pen,4,2024-12-30,completed", "o2,c,pen,5,2024-12-30,pending", ",c,pen,99,2024-12-30,completed"]),
    2: (5, ["o1,c,pen,6,2024-12-30,completed", "o3,c,pen,,2024-12-31,completed"]),  # the same day: only its last state counts
    3: (30, ["o1,c,pen,6,2025-01-01,completed", "o2,c,pen,5.5,2024-12-30,completed", "o3,c,pen,,2024-12-31,completed"]),
    4: (31, ["o1,c,pen,6,2025-01-01,completed", "o2,c,pen,5.5,2024-12-30,completed", "o3,c,pen,,2024-12-31,completed"]),  # file 3 again
    5: (60, ["o2,c,pen,7,2024-12-30,completed", "o1,c,pen,6,2025-01-01,refunded"]),
}
CHANGES = [
    ("2025-01-01", "2024-12", 2, 0, 6.0, 6.0),
    ("2025-01-02", "2024-12", 1, 1, -0.5, 5.5), ("2025-01-02", "2025-01", 1, 0, 6.0, 6.0),
    ("2025-01-03", "2024-12", 0, 0, 1.5, 7.0), ("2025-01-03", "2025-01", 0, 1, -6.0, 0.0),
]


@pytest.mark.parametrize("batches", [[[1, 2, 3, 4, 5]], [[5, 1], [3], [2, 4, 1]]])
def test_changes_add_up_in_any_order_and_grouping(spark, batches):
    root = store.new_workspace(spark, "test-restatements")
    history = Restatements(spark, f"{root}/table", parts=3)
    for ids in [*batches, batches[0]]:  # a file that comes again changes nothing
        start = datetime.datetime(2025, 1, 1)
        files = [(i, f"{i}.csv", 1, start + datetime.timedelta(hours=FILES[i][0])) for i in ids]
        lines = [(i, n, line) for i in ids for n, line in enumerate([HEADER, *FILES[i][1]], 1)]
        ingest.ingest_landed_files(
            spark, spark.createDataFrame(files, "file_id long, file_name string, byte_size long, received_at timestamp_ntz"),
            spark.createDataFrame(lines, "file_id long, line_no int, line string"), f"{root}/ingest")
        history.refresh(f"{root}/ingest")
    assert [(str(row[0]), *row[1:]) for row in history.read().collect()] == CHANGES
