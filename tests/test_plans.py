"""Physical plan checks: no Python evaluation, filters and column pruning reach the Parquet
scans, and every window is partitioned except those over the small per-segment carry table."""

import datetime as dt
import os
import re
import tempfile

import pytest

from bobbin.plans import accounts, catalog, masters, production, stock, workforce

JOBS = [
    accounts.validate_purchases, accounts.price_bill_lines, accounts.bill_totals,
    accounts.assign_payment_refs, accounts.supplier_ledger_statement,
    accounts.supplier_balance_summary, accounts.supplier_statement_report, accounts.supplier_names,
    accounts.gst_slab_list, catalog.feed_row_actions, catalog.feed_amounts_clean,
    catalog.feed_variant_rows, catalog.free_group_numbers, catalog.catalog_view,
    production.lot_stage_stock, production.movable_stock, production.wip_by_lot,
    production.wip_totals, production.lot_history, production.lot_details,
    production.assign_lot_numbers, stock.fabric_stock_summary, stock.available_rolls,
    masters.item_fabric_options, masters.codes_by_item, workforce.monthly_output,
    workforce.piece_rate_payout, workforce.fold_attendance, workforce.attendance_on_day,
    workforce.staff_names, workforce.dashboard_counts,
]

WINDOW = re.compile(r"Window \[.*\], \[(.*?)\], \[(.*?)\]")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_root, job):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(job(spark, base))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for part, order in WINDOW.findall(plan):
        assert part.strip() or "_scan_part" in order, f"unpartitioned window ordered by {order}"


@pytest.mark.parametrize("job", [accounts.supplier_ledger_statement, accounts.supplier_statement_report, production.lot_history])
def test_running_sums_by_period_need_no_sampling(spark, data_root, job):
    """Rows are ordered within a key's period only, and nothing is sampled into ranges or checkpointed."""
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    found = WINDOW.findall(plan)
    assert any("_scan_part" in part for part, _ in found) and all(part.strip() for part, _ in found)
    assert "rangepartitioning" not in plan and "Scan ExistingRDD" not in plan


def test_pushdown_and_pruning(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = _plan(workforce.monthly_output(spark, base))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<seq:bigint,lot_no:string,to_stage:string,karigar:string,qty:bigint,timestamp:timestamp_ntz>" in plan
    plan = _plan(stock.fabric_stock_summary(spark, base))
    assert "EqualTo(status,Available)" in plan


@pytest.mark.parametrize("job", [production.daily_process_flow, production.movable_stock, production.lot_stage_stock])
def test_moves_are_summed_before_they_meet_the_lots(spark, scratch, job):
    """A lot with a large share of all moves then joins as a few sums, not with all its moves in one task."""
    base = tempfile.mkdtemp(prefix="moves-", dir=scratch)
    at = dt.datetime(2025, 3, 5)
    spark.createDataFrame([(1, "LOT1", "Active", {"Red_S": 10}, at)], "seq long, lot_no string, status string, "
                          "size_breakdown map<string, long>, date_created timestamp_ntz").write.parquet(base + "/lots.parquet")
    spark.createDataFrame([(1, "LOT1", "Cutting", "Packing - Asha", 4, "Red_S", at)], "seq long, lot_no string, from_stage string, "
                          "to_stage string, qty long, variant string, timestamp timestamp_ntz").write.parquet(base + "/lot_moves.parquet")
    steps = re.findall(r"(Join \w+|Aggregate.*|Relation)", job(spark, base)._jdf.queryExecution().optimizedPlan().toString())
    joins = [i for i, step in enumerate(steps) if step.startswith("Join")]
    assert joins and all("sum(" in steps[i + 1] for i in joins)
