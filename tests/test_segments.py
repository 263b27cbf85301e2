"""Customer segments that follow arriving sales, against totals of all lines."""

from __future__ import annotations

import pytest

from strata.plans import silver as S
from strata.sources.extracts import read_extract
from strata.streaming import segments


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_segments_equal_those_of_all_sales_after_a_restart(spark, odd_dir, scratch, files_per_batch):
    sales = read_extract(spark, odd_dir, "crm_sales_details")
    landing, updates, checkpoint = (f"{scratch}/{name}" for name in ("landing", "updates", "checkpoint"))
    for part in sales.randomSplit([1.0, 1.0], seed=3):
        part.repartition(2).write.mode("append").parquet(landing)
        # Each run starts anew from the checkpoint, as after a stop.
        segments.stream_customer_segments(spark, landing, updates, checkpoint, files_per_batch)
    totals = {}
    for r in S.sales_proc(sales).where("sls_cust_id IS NOT NULL").collect():
        before = totals.get(r.sls_cust_id)
        totals[r.sls_cust_id] = before if r.sls_sales is None else (before or 0) + r.sls_sales
    label = lambda t: "High Value" if (t or 0) >= 10000 else "Medium Value" if (t or 0) >= 5000 else "Low Value"
    got = {r.customer_id: tuple(r)[1:] for r in segments.read_customer_segments(spark, updates).collect()}
    assert got == {c: (t, label(t)) for c, t in totals.items()}

    told = {}
    for r in segments.read_segment_changes(spark, updates).orderBy("batch").collect():
        assert told.get(r.customer_id) != r.monetary_segment
        told[r.customer_id] = r.monetary_segment
    assert told == {c: label(t) for c, t in totals.items()}
