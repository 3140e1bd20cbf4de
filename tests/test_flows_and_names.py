"""Process flow, fabric needs, picked rolls, roles and names, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from bobbin.operators import names, production, stock, workforce


def at(day):
    return dt.datetime(2025, 1, day, 12)


def test_daily_process_flow(spark):
    lots = spark.createDataFrame([("L1", 1, {"R_S": 10, "R_M": 5}, at(1)), ("L1", 2, {"R_S": 99}, at(1)), ("L2", 3, {}, at(2))],
                                 "lot_no string, seq long, size_breakdown map<string,long>, date_created timestamp_ntz")
    move = lambda seq, lot, a, b, qty, day: (seq, lot, a, b, "w", qty, "R_S", at(day))
    moves = [move(1, "L1", "Cutting", "Stitching - Jo", 4, 2), move(2, "L1", "Stitching - Jo", "Stitching - Al - B", 3, 2),
             move(3, "L1", "Stitching - Al - B", "Packing", -1, 4), move(4, "??", "Cutting", "Packing", 7, 2)]
    moves = spark.createDataFrame(moves + moves[:1], "seq long, lot_no string, from_stage string, to_stage string, karigar string, "
                                                     "qty long, variant string, timestamp timestamp_ntz")
    got = {(r.process, r.day.day): (r.pieces_in, r.pieces_out, r.pieces) for r in production.daily_process_flow(lots, moves).collect()}
    assert got == {("Cutting", 1): (15, 0, 15), ("Cutting", 2): (0, 4, 11), ("Stitching", 2): (7, 3, 4), ("Stitching", 4): (0, -1, 5),
                   ("Packing", 4): (-1, 0, -1)}


def test_fabric_to_buy(spark):
    requested = spark.createDataFrame([("T1", 10), ("T1", None), ("T2", 4), ("T9", 5)], "item_code string, total_qty long")
    use = spark.createDataFrame([("T1", "Silk", 0.5), ("T2", "Silk", 1.0), ("T2", "Wool", 2.0), ("T2", "Felt", None), ("T3", "Silk", 9.0)],
                                "item_code string, fabric_name string, per_piece double")
    rolls = spark.createDataFrame([("Silk", Decimal(3), "Available"), ("Silk", Decimal(50), "Consumed"), ("Wool", Decimal(100), "Available")],
                                  "fabric_name string, quantity decimal(14,3), status string")
    got = {r.fabric_name: (r.pieces, r.needed, r.available, r.to_buy) for r in stock.fabric_to_buy(requested, use, rolls).collect()}
    assert got == {"Silk": (14, 9.0, 3, 6.0), "Wool": (4, 8.0, 100, 0.0)}


def test_resolve_roll_picks(spark):
    rolls = spark.createDataFrame(
        [("a", "Silk", "Red", "B-1", Decimal("30"), "Available"), ("b", "Silk", "Red", "B-1", Decimal("30.000"), "Available"),
         ("c", "Silk", "Red", "B-2", Decimal("12.345"), "Consumed"), ("d", "Silk", "Blue", "B-3", Decimal("12.5"), "Available")],
        "roll_id string, fabric_name string, color string, roll_no string, quantity decimal(14,3), status string")
    picks = spark.createDataFrame(
        [(1, "Silk", "Red", ["B-1 (30.0kg)", "B-1 (30.0kg)", "B-2 (12.345kg)"]), (1, "Silk", "Blue", ["B-3 (12.5kg)"]),
         (2, "Silk", None, ["B-1 (30.0kg)"]), (3, "Silk", "Red", []), (4, "Silk", "Red", ["B-1 (30kg)"])],
        "form_id long, fabric_name string, color string, labels array<string>")
    assert {r.form_id: r.roll_ids for r in stock.resolve_roll_picks(rolls, picks).collect()} == {1: ["a", "b", "d"], 2: [], 3: [], 4: []}


def test_unified_names(spark):
    table = lambda column, *values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    both = spark.createDataFrame([("Silk", "red", "ACME"), ("silk ", "Red", None), (None, " ", "Acme  Co")],
                                 "fabric_name string, color string, supplier string")
    tables = {"supplier_ledger": table("supplier", "Acme", "Acme", " acme\t", "ACME"), "purchases": table("supplier", "ACME", "acme co"),
              "payments": table("supplier"), "fabric_rolls": both, "roll_picks": both.drop("supplier"), "accessory_moves": table("name", "Zip"),
              "staff": table("name", "Jo Ann"), "punches": table("staff", "jo  ann", "jo ann", "")}
    found = names.unify_names(tables)
    got = {(r.kind, r.spelling): (r.uses, r.unified) for r in found.collect()}
    assert got == {
        # Three rows each write ACME and Acme; the first in binary order counts.
        ("supplier", "Acme"): (2, "ACME"), ("supplier", " acme\t"): (1, "ACME"), ("supplier", "ACME"): (3, "ACME"),
        ("supplier", "acme co"): (1, "Acme Co"), ("supplier", "Acme  Co"): (1, "Acme Co"),
        ("fabric", "Silk"): (2, "Silk"), ("fabric", "silk "): (2, "Silk"), ("color", "red"): (2, "Red"), ("color", "Red"): (2, "Red"),
        ("accessory", "Zip"): (1, "Zip"), ("staff", "Jo Ann"): (1, "jo ann"), ("staff", "jo  ann"): (1, "jo ann"), ("staff", "jo ann"): (1, "jo ann")}
    rows = names.with_unified_names(both, "fabric_rolls", found).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("Silk", "Red", "ACME"), ("Silk", "Red", None), (None, " ", "Acme Co")], key=repr)
