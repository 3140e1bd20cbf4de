"""Postings that append to stored tables, batch by batch.  All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from bobbin.operators import accounts
from bobbin.plans import accounts as plans
from bobbin.plans import production
from bobbin.sources.archives import read_archive
from bobbin.sources.batches import GrowingTable

LEDGER = "seq long, supplier string, date date, type string, amount decimal(18,2), reference string, remarks string, created_at timestamp_ntz"
PAYMENTS = "seq long, supplier string, date date, amount decimal(18,2), mode string, note string, created_at timestamp_ntz"
DAY = dt.datetime(2025, 3, 5, 9)


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def entry(seq, supplier, kind, amount, day=5, at=DAY):
    return (seq, supplier, dt.date(2025, 3, day), kind, None if amount is None else Decimal(amount), None, None, at)


def test_payments_posted_in_batches_and_again(spark, scratch):
    path = scratch + "/payments/ledger"
    ledger = GrowingTable(spark, path).start(spark.createDataFrame(
        [entry(1, "A", "Bill", 100), entry(2, "A", "Payment", 10), entry(3, "B", "Debit Note", 5)], LEDGER))
    stored = files(path)

    def post(batch, *rows):
        payments = spark.createDataFrame([(seq, "A", DAY.date(), Decimal(seq), "Cash", note, DAY) for seq, note in rows], PAYMENTS)
        plans.post_payment_batch(payments, ledger, batch, f"{scratch}/payments/{batch}")

    post("2025-03-05", (1, None), (2, "x"))
    first = files(path)
    post("007", (1, "y"))
    for _ in range(2):
        post("007", (1, "y"))  # again, as after a stop
    assert stored.items() <= files(path).items() and first.items() <= files(path).items()
    rows = sorted((r.seq, r.type, r.reference, r.remarks) for r in ledger.read().collect() if r.seq > 3)
    assert rows == [(4, "Payment", "PAY-20250305-003", "Cash - "), (5, "Payment", "PAY-20250305-004", "Cash - x"),
                    (6, "Payment", "PAY-20250305-005", "Cash - y")]
    assert ledger.read().count() == 6
    ledger.start(ledger.read())  # a table that exists is left alone
    assert ledger.read().count() == 6


@pytest.mark.parametrize("name", ["sf0.001"])
def test_purchases_posted_twice_count_once(spark, data_root, scratch, name):
    base, folder = os.path.join(data_root, name), scratch + "/purchases_twice"
    purchases = spark.read.parquet(base + "/purchases.parquet")
    entries = None
    for _ in range(2):
        entries, _ = plans.post_purchase_batch(spark, base, purchases, "march", folder)
    old = spark.read.parquet(base + "/supplier_ledger.parquet").count()
    ledger = GrowingTable(spark, folder + "/supplier_ledger").read()
    assert ledger.count() == old + entries.count() == ledger.select("seq").distinct().count()


def test_moves_posted_in_batches_and_again(spark, scratch):
    lots = spark.createDataFrame([("L1", 1, {"R_S": 10})], "lot_no string, seq long, size_breakdown map<string,long>")
    folder = scratch + "/move_batches"

    def post(batch, *rows):
        moves = spark.createDataFrame([(seq, "L1", a, b, None, qty, "R_S", DAY) for seq, a, b, qty in rows],
                                      "seq long, lot_no string, from_stage string, to_stage string, karigar string, qty long, "
                                      "variant string, timestamp timestamp_ntz")
        return {r.stage: r.qty for r in production.post_move_batch(spark, lots, moves, batch, folder).collect()}

    assert post("empty") == {"Cutting": 10}
    assert post("one", (5, "Cutting", "Packing", 4), (5, "Cutting", "Packing", 4)) == {"Cutting": 6, "Packing": 4}
    before = files(folder + "/lot_moves")
    # A copy of an earlier move, a late one and a new one; then the same batch again.
    for _ in range(2):
        assert post("two", (5, "Cutting", "Packing", 4), (2, "Cutting", "Packing", 1), (9, "Packing", "Cutting", 2)) == {
            "Cutting": 7, "Packing": 3}
    assert before.items() <= files(folder + "/lot_moves").items()


def test_oldest_bills_are_settled_first(spark):
    rows = [entry(1, "A", "Bill", 1000, 1), entry(3, "A", "Bill", 500, 2), entry(2, "A", "Bill", 300, 3), entry(4, "A", "Payment", 1200, 1),
            entry(5, "B", "Bill", 50, 4), entry(6, "B", "Payment", -20, 9), entry(7, "C", "Bill", 70, 1), entry(8, "C", "Payment", 70, 2),
            entry(9, "D", "Bill", 0, 1), entry(10, "D", "Bill", None, 1), entry(11, "D", "bill", 9, 1)]
    got = accounts.unpaid_bills(spark.createDataFrame(rows, LEDGER)).collect()
    assert sorted((r.seq, r.unpaid, r.age_days) for r in got) == [(2, Decimal(300), 6), (3, Decimal(300), 7), (5, Decimal(50), 5)]


def test_accounts_before_and_after(spark):
    ledger = spark.createDataFrame([entry(1, "A", "Bill", 100), entry(2, "A", "Payment", 30), entry(3, "B", "Note", 7)], LEDGER)
    new = spark.createDataFrame([("A", "Bill", Decimal(5), "b"), ("A", "Payment", Decimal(90), "PAY-2"), ("A", "Payment", None, "PAY-10"),
                                 ("C", "Payment", Decimal(1), "PAY-1")], "supplier string, type string, amount decimal(18,2), reference string")
    got = sorted(tuple(r) for r in accounts.account_changes(ledger, new).collect())
    assert got == [("A", 70, 5, 90, -15, ["PAY-10", "PAY-2"]), ("B", 0, 0, 0, 0, []), ("C", 0, 0, 1, -1, ["PAY-1"])]


def test_attached_and_manual_payments_share_one_series(spark):
    purchase = lambda seq, at, amount: (seq, "S", "B1", [("x",)], (Decimal(amount), "Cash"), at)
    purchases = spark.createDataFrame([purchase(9, DAY, 1), purchase(4, DAY, 0), purchase(2, DAY + dt.timedelta(hours=1), 1)],
                                      "seq long, supplier string, bill_no string, lines array<struct<item:string>>, "
                                      "payment struct<amount:decimal(18,2),mode:string>, created_at timestamp_ntz")
    payments = spark.createDataFrame([(s, None, None, None, None, None, DAY) for s in (2, 1)], PAYMENTS)
    attached, manual = accounts.joint_payment_refs(purchases, payments, spark.createDataFrame([], LEDGER))
    assert {r.purchase_seq: r.reference[-3:] for r in attached.collect()} == {9: "001", 2: "004"}
    assert {r.payment_seq: r.reference[-3:] for r in manual.collect()} == {1: "002", 2: "003"}


def test_receipts_without_a_bill(spark, scratch):
    receipt = lambda seq, supplier, fabric, weights: (seq, f"R{seq}", fabric, "Red", weights and [Decimal(w) for w in weights], "Kg", supplier, None, DAY)
    receipts = spark.createDataFrame(
        [receipt(1, "S", "Silk", ["2.5", "0", "3"]), receipt(2, " ", None, ["1"]), receipt(3, "S", " ", ["1"]), receipt(4, "S", "Silk", None)],
        "seq long, receipt_id string, fabric_name string, color string, weights array<decimal(14,3)>, uom string, supplier string, "
        "bill_no string, received_at timestamp_ntz")
    rolls = GrowingTable(spark, scratch + "/receipts/rolls")
    got = {r.seq: (r.reason, r.roll_nos, r.quantity) for r in plans.take_in_rolls(receipts, rolls, "a", scratch + "/receipts").collect()}
    assert got == {1: (None, ["202503050900-1", "202503050900-2"], Decimal("5.5")), 2: ("missing supplier", [], 0),
                   3: ("missing fabric", [], 0), 4: (None, [], 0)}
    assert sorted(r.roll_id for r in rolls.read().collect()) == ["R1-1", "R1-2"]
    assert sorted(r.seq for r in spark.read.parquet(scratch + "/receipts/rejected_receipts").collect()) == [2, 3]


def test_archive_columns_that_older_files_lack(spark, scratch):
    path = scratch + "/archive"
    spark.createDataFrame([(1,)], "id long").write.parquet(path)
    spark.createDataFrame([(2, None, None), (3, "x", 7)], "id long, out string, n int").write.mode("append").parquet(path)
    got = sorted(tuple(r) for r in read_archive(spark, path, {"out": "it's -"}).select("id", "out", "n").collect())
    assert got == [(1, "it's -", None), (2, None, None), (3, "x", 7)]
