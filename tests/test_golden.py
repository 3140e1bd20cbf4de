"""Small worked cases with hand-derived results, built as in-memory rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bobbin.functions.numbers import clean_amount, clean_count
from bobbin.functions.text import present_token, trim_ws
from bobbin.operators import accounts, catalog, production, stock, workforce
from bobbin.operators import catalog_merge as merge


def test_number_cleaning(spark):
    # Dirty cells made up for the test.
    cases = [("₹1,299.50", D("1299.50"), 0), ("1,200.75", D("1200.75"), 1200), ("18%", D("18.00"), 0),
             ("-3.9", D("-3.90"), -3), (".5", D("0.50"), 0), ("1e3", D("1000.00"), 0),
             ("5f", D("0.00"), 0), ("abc", D("0.00"), 0), ("", D("0.00"), 0), (None, D("0.00"), 0),
             ("inf", D("0.00"), 0), ("nan", D("0.00"), 0), ("1_000", D("0.00"), 0),
             ("1e30", D("0.00"), 0), ("₹12", D("12.00"), 0), (" 7 ", D("7.00"), 7),
             ("1.005", D("1.01"), 1), (" 42　", D("42.00"), 42)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(clean_amount("t", 14, 2).alias("a"), clean_count("t").alias("c")).collect()
    assert [(r.a, r.c) for r in got] == [(c[1], c[2]) for c in cases]


def test_unicode_trim_and_tokens(spark):
    df = spark.createDataFrame([("  x \t",), (" NaN ",), (" ",), (None,)], "t string")
    got = df.select(trim_ws("t").alias("t"), present_token("t").alias("k")).collect()
    assert [(r.t, r.k) for r in got] == [("x", "x"), ("NaN", None), ("", None), (None, None)]


def test_ledger_statement_and_summary(spark):
    rows = [(1, "S", dt.date(2025, 1, 5), "Bill", D("1000")), (2, "S", dt.date(2025, 1, 5), "Payment", D("400")),
            (3, "S", dt.date(2025, 1, 9), "Debit Note", D("100")), (4, "S", dt.date(2025, 1, 10), "Memo", D("50")),
            (5, "S", dt.date(2025, 1, 12), "Payment", D("700")), (6, "Z", dt.date(2025, 1, 1), "Bill", None)]
    ledger = spark.createDataFrame(rows, "seq long, supplier string, date date, type string, amount decimal(18,2)") \
        .withColumn("reference", F.lit(None).cast("string")).withColumn("remarks", F.lit(None).cast("string"))
    st = {r.seq: r for r in accounts.supplier_ledger_statement(ledger).collect()}
    assert [st[i].balance for i in range(1, 6)] == [D("1000"), D("600"), D("500"), D("500"), D("-200")]
    assert st[1].reference == "-" and st[1].remarks == ""
    summ = {r.supplier: r for r in accounts.supplier_balance_summary(ledger).collect()}
    assert (summ["S"].total_credit, summ["S"].total_debit, summ["S"].closing_balance, summ["S"].side) == \
        (D("1000"), D("1200"), D("200"), "Dr")
    assert summ["Z"].side == "Cr" and summ["Z"].closing_balance == 0
    rep = {r.seq: r for r in accounts.supplier_statement_report(ledger).collect()}
    assert rep[1].date_text == "05-Jan-25" and rep[1].credit_text == "1,000.00"
    assert rep[5].balance_text == "-200.00" and rep[5].line_no == 5 and rep[1].particulars == " (-)"


PURCHASE_SCHEMA = (
    "seq long, supplier string, date date, bill_no string, stock_type string, "
    "stock_data struct<name:string, color:string, rolls:array<decimal(14,3)>, qty:decimal(14,3), uom:string>, "
    "lines array<struct<item:string, qty:decimal(14,3), rate:decimal(14,2), gst:decimal(5,2)>>, "
    "payment struct<amount:decimal(18,2), mode:string>, created_at timestamp_ntz")


def test_purchase_posting(spark):
    at = dt.datetime(2025, 3, 5, 9, 7)
    lines = [("Cloth", D("10"), D("100"), D("5")), ("Thread", D("2.5"), D("80"), D("18"))]
    rows = [(1, "Acme", dt.date(2025, 3, 5), "B-1", "Fabric", ("Cotton", "Red", [D("20"), D("0"), D("15.5")], None, "Kg"),
             lines, (D("500"), "UPI"), at),
            (2, " ", dt.date(2025, 3, 5), "B-2", "No Stock", None, lines, None, at),
            (3, "Acme", dt.date(2025, 3, 5), "B-3", "No Stock", None, [], None, at)]
    p = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    ledger = spark.createDataFrame(
        [(9, "Old", dt.date(2025, 3, 5), "Payment", D("1"), "x", "y", dt.datetime(2025, 3, 5, 0, 0, 30))],
        "seq long, supplier string, date date, type string, amount decimal(18,2), reference string, "
        "remarks string, created_at timestamp_ntz")
    v = {r.seq: r.reason for r in accounts.validate_purchases(p).collect()}
    assert v == {1: None, 2: "missing supplier", 3: "no lines"}
    tot = {r.seq: r.grand_total for r in accounts.bill_totals(p).collect()}
    assert tot[1] == D("1286.00")
    pl = {r.line_no: r for r in accounts.price_bill_lines(p).where("seq = 1").collect()}
    assert pl[1].tax == D("50") and pl[2].tax == D("36")
    rolls = sorted((r.roll_no, r.quantity) for r in accounts.received_rolls(p).collect())
    assert rolls == [("202503050907-1", D("20")), ("202503050907-2", D("15.5"))]
    entries = {(r.purchase_seq, r.type): r for r in accounts.ledger_entries(p, ledger).collect()}
    assert set(entries) == {(1, "Bill"), (1, "Payment")}
    assert entries[(1, "Payment")].reference == "PAY-20250305-002"
    assert entries[(1, "Bill")].amount == D("1286.00")
    assert entries[(1, "Payment")].remarks == "Auto-Payment for Bill B-1 (UPI)"


def test_bill_amounts_keep_nine_fraction_digits(spark):
    from bobbin.operators import accounts
    lines = [(1, "s", "b", [("x", D("1.001"), D("1.01"), D("0.25"))]),
             (2, "s", "b", [("x", D("1792.099"), D("1.01"), D("0.05"))])]
    bills = spark.createDataFrame(lines, "seq long, supplier string, bill_no string, lines array<struct<"
                                  "item:string,qty:decimal(14,3),rate:decimal(14,2),gst:decimal(5,2)>>")
    amounts = {r.seq: r.amt for r in accounts.price_bill_lines(bills).collect()}
    assert amounts == {1: D("1.013537525"), 2: D("1810.924999995")}
    # Rounded once: rounding to eight digits first would give a paisa more.
    totals = {r.seq: r.grand_total for r in accounts.bill_totals(bills).collect()}
    assert totals == {1: D("1.01"), 2: D("1810.92")}
    assert [r.rate for r in accounts.gst_slab_list(bills).collect()] == [D("0.05"), D("0.25")]


MOVE_SCHEMA = ("seq long, lot_no string, from_stage string, to_stage string, karigar string, qty long, "
               "variant string, timestamp timestamp_ntz")
LOT_SCHEMA = ("seq long, lot_no string, item_name string, item_code string, color string, total_qty long, "
              "size_breakdown map<string,bigint>, status string, created_by string, consumed_rolls array<string>, "
              "date_created timestamp_ntz")


@pytest.fixture
def lot_flow(spark):
    lots = spark.createDataFrame(
        [(1, "LOT001", "Shirt", "SH-1", "Red", 30, {"Red_S": 10, "Red_M": 20}, "Active", "C", ["R1"],
          dt.datetime(2025, 3, 1))], LOT_SCHEMA)
    t = dt.datetime
    moves = spark.createDataFrame([
        (1, "LOT001", "Cutting", "Stitching - W1", "W1", 6, "Red_S", t(2025, 3, 3, 10)),
        (2, "LOT001", "Cutting", "Stitching - W1", "W1", 5, "Red_M", t(2025, 3, 4, 10)),
        (3, "LOT999", "Cutting", "Stitching - W1", "W1", 3, "Red_S", t(2025, 3, 10, 10)),
        (4, "LOT001", "Stitching - W1", "Washing - W2", "W2", 4, "Red_S", t(2025, 3, 31, 23, 59)),
        (4, "LOT001", "Stitching - W1", "Washing - W2", "W2", 4, "Red_S", t(2025, 3, 31, 23, 59)),
        (5, "LOT001", "Washing - W2", "Finishing - W2", "W2", 1, "Red_S", t(2025, 4, 1, 0, 0)),
    ], MOVE_SCHEMA)
    rates = spark.createDataFrame([(1, "Shirt", "Stitching", D("12.50"), t(2025, 1, 1))],
                                  "seq long, item string, process string, rate decimal(14,2), updated_at timestamp_ntz")
    return lots, moves, rates


def test_lot_flow_stock_wip_and_payout(lot_flow):
    lots, moves, rates = lot_flow
    stock_rows = {(r.stage, r.variant): r.qty for r in production.lot_stage_stock(lots, moves).collect()}
    assert stock_rows == {("Cutting", "Red_S"): 4, ("Cutting", "Red_M"): 15, ("Stitching - W1", "Red_S"): 2,
                          ("Stitching - W1", "Red_M"): 5, ("Washing - W2", "Red_S"): 3,
                          ("Finishing - W2", "Red_S"): 1}
    assert sum(stock_rows.values()) == 30
    wip = production.wip_by_lot(lots, moves).collect()[0]
    assert (wip.total_qty, wip.cut, wip.stitch, wip.finish) == (30, 19, 7, 1)
    pay = {(r.staff, r.item, r.process): (r.qty, r.total_pay)
           for r in workforce.piece_rate_payout(moves, lots, rates, 2025, 3).collect()}
    assert pay == {("W1", "Shirt", "Stitching"): (11, D("137.50")), ("W1", "Unknown", "Stitching"): (3, D("0")),
                   ("W2", "Shirt", "Washing"): (4, D("0"))}
    grid = {r.variant: dict(zip(r.stages, r.quantities))
            for r in production.lot_stock_matrix(production.lot_stage_stock(lots, moves)).collect()}
    assert grid["Red_M"] == {"Cutting": 15, "Finishing - W2": 0, "Stitching - W1": 5, "Washing - W2": 0}
    hist = [r.seq for r in production.lot_history(moves).where("lot_no = 'LOT001'").orderBy("recency").collect()]
    assert hist == [5, 4, 2, 1]
    wide = production.lot_stock_grid(production.lot_stage_stock(lots, moves), "LOT001")
    assert wide.columns == ["Size", "Cutting", "Finishing - W2", "Stitching - W1", "Washing - W2"]
    assert [tuple(r) for r in wide.collect()] == [("Red_M", 15, 0, 5, 0), ("Red_S", 4, 1, 2, 3)]


def test_attendance_fold(spark):
    t = dt.datetime
    punches = spark.createDataFrame([
        (1, "W1", "In", t(2025, 3, 5, 9)), (2, "W1", "Out", t(2025, 3, 5, 13)), (3, "W1", "In", t(2025, 3, 5, 14)),
        (4, "W2", "Out", t(2025, 3, 5, 8)), (5, "W2", "In", t(2025, 3, 5, 9, 30)), (6, "W3", "Out", t(2025, 3, 5, 17)),
        (6, "W3", "Out", t(2025, 3, 5, 17)), (7, "W3", "Break", t(2025, 3, 5, 18))],
        "seq long, staff string, action string, ts timestamp_ntz")
    rows = {r.staff: (r.in_time, r.out_time) for r in workforce.fold_attendance(punches).collect()}
    assert rows == {"W1": ("14:00", "13:00"), "W2": ("09:30", None)}


def test_numbering(spark):
    cat = spark.createDataFrame([(0,), (101,), (103,), (106,), (None,)], "sort_index long")
    free = [r.group_number for r in merge.free_group_numbers(cat, 4).orderBy("rank").collect()]
    assert free == [102, 104, 105, 107]
    req = spark.createDataFrame(
        [(1, "Shirt", "SH", "Red", [("S", 5), ("M", None), ("S", 7)], [], "C", dt.datetime(2025, 1, 1))],
        "seq long, item_name string, item_code string, color string, sizes array<struct<size:string, qty:bigint>>, "
        "roll_ids array<string>, created_by string, created_at timestamp_ntz")
    for newest, want in [(None, "LOT001"), ("LOT009", "LOT010"), ("LOT999", "LOT1000"),
                         ("A7-B20", "LOT008"), ("X", "LOT001")]:
        lots = spark.createDataFrame([] if newest is None else [(newest, 1, dt.datetime(2025, 1, 1))],
                                     "lot_no string, seq long, date_created timestamp_ntz")
        assert production.assign_lot_numbers(req, lots).collect()[0].lot_no == want
    lots = spark.createDataFrame([], "lot_no string, seq long, date_created timestamp_ntz")
    new = production.launch_lots(req, lots).collect()[0]
    assert new.size_breakdown == {"Red_S": 7, "Red_M": 0} and new.total_qty == 7


def test_accessory_balances(spark):
    moves = spark.createDataFrame(
        [(1, "Button", "Inward", D("100"), "Kg"), (2, "Button", "Adj", D("30"), "Pcs"),
         (3, "Button", "Adj", D("-5"), "Pcs"), (4, "Zip", "Adj", D("4"), None), (5, "Zip", None, None, None)],
        "seq long, name string, type string, qty decimal(14,3), uom string")
    got = {r.name: (r.quantity, r.uom) for r in stock.accessory_balances(moves).collect()}
    assert got == {"Button": (D("75"), "Pcs"), "Zip": (D("-4"), None)}


def test_feed_variants(spark):
    feed = spark.createDataFrame(
        [("f", 2, None, "A", "S, M"), ("f", 3, "Delete", "B", "S"), ("f", 4, "", "nan", " , "),
         ("f", 5, "add", " C ", "L,L")],
        "feed_file string, row_no long, action string, sku_code string, variation string")
    got = sorted((r.row_no, r.size_pos, r.size, r.size_count, r.variant_sku)
                 for r in catalog.feed_variant_rows(feed).collect())
    assert got == [(2, 1, "S", 2, "A-S"), (2, 2, "M", 2, "A-M"), (4, 1, "Free", 1, None),
                   (5, 1, "L", 2, "C-L"), (5, 2, "L", 2, "C-L")]


def test_manual_payments_and_slabs(spark):
    ledger = spark.createDataFrame(
        [(9, "Old", dt.date(2025, 3, 5), "Debit Note", D("1"), "x", "y", dt.datetime(2025, 3, 5, 8, 0))],
        "seq long, supplier string, date date, type string, amount decimal(18,2), reference string, "
        "remarks string, created_at timestamp_ntz")
    pays = spark.createDataFrame(
        [(1, "Acme", dt.date(2025, 3, 5), D("250"), "Cash", "advance", dt.datetime(2025, 3, 5, 10, 0)),
         (2, "Acme", dt.date(2025, 3, 5), D("-5"), "UPI", None, dt.datetime(2025, 3, 5, 9, 0)),
         (3, "Beta", dt.date(2025, 3, 6), D("10"), "Bank", "x", dt.datetime(2025, 3, 6, 9, 0))],
        "seq long, supplier string, date date, amount decimal(18,2), mode string, note string, "
        "created_at timestamp_ntz")
    got = {r.payment_seq: (r.reference, r.remarks) for r in accounts.post_payments(pays, ledger).collect()}
    assert got == {1: ("PAY-20250305-003", "Cash - advance"), 2: ("PAY-20250305-002", "UPI - "),
                   3: ("PAY-20250306-001", "Bank - x")}
    slabs = spark.createDataFrame([(D("5"),), (D("12"),)], "rate decimal(5,2)")
    new = spark.createDataFrame([(D("12"),), (D("18"),)], "rate decimal(5,2)")
    assert sorted(r.rate for r in accounts.upsert_gst_slabs(slabs, new).collect()) == [D("5"), D("12"), D("18")]


def test_roll_receipts_and_legacy_moves(spark):
    rec = spark.createDataFrame(
        [("R9", "Cotton", "Red", [D("0"), D("12.5"), None, D("3")], "Kg", "Acme", "B1", dt.datetime(2025, 3, 5, 9, 7))],
        "receipt_id string, fabric_name string, color string, weights array<decimal(14,3)>, uom string, "
        "supplier string, bill_no string, received_at timestamp_ntz")
    rolls = sorted((r.roll_id, r.roll_no, r.quantity) for r in accounts.rolls_from_receipts(rec).collect())
    assert rolls == [("R9-1", "202503050907-1", D("12.5")), ("R9-2", "202503050907-2", D("3"))]
    legacy = spark.createDataFrame([(1, "Cutting", "Stitching - W1")], "seq long, `from` string, `to` string")
    assert production.conform_moves(legacy).columns == ["seq", "from_stage", "to_stage"]
    picked = stock.available_rolls_for(
        spark.createDataFrame([("R1", "Cotton", "Red", "Available"), ("R2", "Cotton", "Red", "Consumed"),
                               ("R3", "Silk", "Red", "Available")],
                              "roll_id string, fabric_name string, color string, status string"),
        spark.createDataFrame([("Cotton", "Red")], "fabric_name string, color string"))
    assert [r.roll_id for r in picked.collect()] == ["R1"]


def test_posted_ledger_keeps_bill_lines(spark, data_root):
    import os

    from bobbin.plans import accounts as plans
    base = os.path.join(data_root, "sf0.001")
    entries = plans.post_purchases(spark, base)
    folder = entries.inputFiles()[0].rsplit("/entries/", 1)[0]
    ledger = spark.read.parquet(folder + "/supplier_ledger")
    old = spark.read.parquet(os.path.join(base, "supplier_ledger.parquet"))
    assert ledger.count() == old.count() + entries.count()
    assert ledger.select("seq").distinct().count() == ledger.count()
    bills = ledger.join(old.select("seq"), "seq", "left_anti").where("type = 'Bill'")
    assert bills.where(F.size("items") > 0).count() == bills.count()
