"""Streams read tables that are stored as folders of several files, as Spark writes them."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from bobbin.plans import accounts, production, stock, workforce
from bobbin.streaming import jobs
from tests.support import rows_of

AT, HOUR = dt.datetime(2025, 3, 5, 9), dt.timedelta(hours=1)

TABLES = {
    "accessory_moves": (
        "seq long, name string, type string, qty decimal(14,3), uom string",
        [(1, "Zip", "Inward", Decimal(9), "Pcs"), (2, "Zip", "Issue", Decimal(4), None), (3, "Lace", "Inward", Decimal(2), "Mtr")]),
    "punches": (
        "seq long, staff string, action string, ts timestamp_ntz",
        [(1, "Asha", "In", AT), (2, "Asha", "Out", AT + HOUR), (3, "Ravi", "In", AT), (4, "Asha", "In", AT + HOUR)]),
    "rate_updates": (
        "seq long, item string, process string, rate decimal(14,2), updated_at timestamp_ntz",
        [(1, "Kurta", "Stitching", Decimal(8), AT), (2, "Kurta", "Stitching", Decimal(9), AT + HOUR), (3, "Shirt", "Packing", Decimal(2), AT)]),
    "lot_moves": (
        "seq long, lot_no string, from_stage string, to_stage string, qty long, variant string",
        [(1, "LOT1", "Cutting", "Packing - Asha", 4, "Red_S"), (1, "LOT1", "Cutting", "Packing - Asha", 4, "Red_S"), (2, "LOT1", "Cutting", "Packing - Ravi", 3, "Red_S")]),
    "supplier_ledger": (
        "seq long, supplier string, type string, amount decimal(18,2)",
        [(1, "Weave Co", "Bill", Decimal(90)), (2, "Weave Co", "Payment", Decimal(40)), (3, "Dye Co", "Bill", Decimal(7))]),
    "lots": ("seq long, lot_no string, size_breakdown map<string, long>", [(1, "LOT1", {"Red_S": 10}), (2, "LOT2", {"Blue_M": 5})]),
}


@pytest.mark.parametrize("stream, batch, tables", [
    (jobs.accessory_balance_stream, stock.apply_accessory_moves, ["accessory_moves"]),
    (jobs.attendance_stream, workforce.fold_attendance, ["punches"]),
    (jobs.piece_rate_stream, workforce.current_piece_rates, ["rate_updates"]),
    (jobs.stage_stock_stream, production.lot_stage_stock, ["lots", "lot_moves"]),
    (jobs.supplier_balance_stream, accounts.supplier_balance_summary, ["supplier_ledger"]),
])
def test_stream_reads_a_table_of_several_files(spark, scratch, stream, batch, tables):
    base = tempfile.mkdtemp(prefix="tables-", dir=scratch)
    for name in tables:
        schema, rows = TABLES[name]
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{base}/{name}.parquet")
    assert rows_of(stream(spark, base).collect()) == rows_of(batch(spark, base).collect()) != []
