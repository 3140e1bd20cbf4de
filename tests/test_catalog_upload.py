"""The set-based catalog upload against the row-at-a-time model, and the worked example."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from bobbin.operators import catalog_merge as merge
from bobbin.operators.catalog import CATALOG_COLUMNS, FEED_COLUMNS
from bobbin.streaming import jobs
from tests import catalog_model

AS_OF = dt.datetime(2025, 5, 1, 12, 0)
CATALOG_SCHEMA = (
    "sku string, group_id string, sort_index bigint, product_name string, image_link_1 string, "
    "image_link_2 string, image_link_3 string, image_link_4 string, color string, variation string, "
    "gst_rate decimal(5,2), hsn string, product_weight string, fabric string, category string, "
    "ideal_for string, kids_weight string, brand_name string, description string, length string, "
    "fit_type string, neck_type string, occasion string, pattern string, sleeve_length string, "
    "pack_of string, mrp decimal(14,2), selling_price decimal(14,2), stock bigint, "
    "country_origin string, manufacturer_name string, manufacturer_address string, "
    "manufacturer_pincode string, last_updated timestamp_ntz")
FEED_SCHEMA = "feed_file string, row_no bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
OLD = dt.datetime(2024, 1, 1)


def product(sku, sort_index=0, group=None, **kw):
    d = {c: None for c in CATALOG_COLUMNS}
    d.update(sku=sku, sort_index=sort_index, group_id=group, image_link_1="http://img/" + sku,
             variation="S", mrp=Decimal("100.00"), selling_price=Decimal("90.00"), stock=1,
             last_updated=OLD)
    d.update(kw)
    return d


def feed_row(row_no, action=None, sku=None, variation=None, image="http://img/x", group=None,
             file="f1.csv", **kw):
    d = {c: None for c in FEED_COLUMNS}
    d.update(action=action, sku_code=sku, variation=variation, image_link_1=image, group_id=group)
    d.update(kw)
    d["feed_file"], d["row_no"] = file, row_no
    return d


def _frame(spark, rows, columns, schema):
    return spark.createDataFrame([tuple(d[c] for c in columns) for d in rows], schema)


def run(spark, catalog, feed):
    cat_df = _frame(spark, catalog, CATALOG_COLUMNS, CATALOG_SCHEMA)
    feed_df = _frame(spark, feed, ["feed_file", "row_no", *FEED_COLUMNS], FEED_SCHEMA)
    res = merge.catalog_merge(cat_df, feed_df, as_of=AS_OF)
    rows = sorted((tuple(r) for r in res.catalog.collect()), key=repr)
    outs = sorted(((r.feed_file, r.row_no, r.size_pos, r.outcome, r.error, r.sku)
                   for r in res.outcomes.collect()), key=repr)
    return rows, outs, res


def test_worked_example(spark):
    catalog = [product("DRC101-S", 101, "DRC101"), product("DRC103-M", 103, "DRC103"),
               product("TEE", 0, "G0", mrp=Decimal("500.00"), color="Red"), product("OLD", 0, "G9")]
    feed = [
        feed_row(2, variation="S, M"),
        feed_row(3, sku="TEE", variation="S"),
        feed_row(4, action="Update", sku="TEE", mrp="₹1,299"),
        feed_row(5, action="Delete", sku="OLD"),
        feed_row(6, action="update", sku="OLD"),
        feed_row(7, action="delete", sku="NOPE"),
        feed_row(8, sku="CAP", variation="S", image=None),
        feed_row(9, sku="POLO", variation="L,L", group="G3"),
        feed_row(10, action="add", sku="OLD", variation="XL"),
        feed_row(11, variation=","),
    ]
    rows, outs, res = run(spark, catalog, feed)
    skus = sorted(r[0] for r in rows)
    assert skus == sorted(["DRC101-S", "DRC103-M", "TEE", "DRC102-S", "DRC102-M", "POLO-L", "OLD",
                           "DRC105-Free"])
    successes = [o for o in outs if o[3] in ("deleted", "updated", "inserted")]
    errors = [o for o in outs if o[3] == "error"]
    assert len(successes) == 7 and len(errors) == 5
    by = {r[0]: dict(zip(CATALOG_COLUMNS, r)) for r in rows}
    assert by["TEE"]["mrp"] == Decimal("1299.00") and by["TEE"]["color"] == "Red"
    assert by["TEE"]["last_updated"] == AS_OF
    assert by["OLD"]["group_id"] == "DRC104" and by["OLD"]["sort_index"] == 104
    assert by["POLO-L"]["sort_index"] == 0
    assert ("f1.csv", 8, None, "error", merge.ERR_IMAGE, "New") in outs
    assert ("f1.csv", 9, 2, "error", merge.ERR_COLLISION, "POLO-L") in outs
    summary = merge.upload_summary(res.outcomes).collect()[0]
    assert summary.success_count == 7 and summary.failed == 5
    alloc = sorted((r.row_no, r.group_number) for r in res.allocations.collect())
    assert alloc == [(2, 102), (10, 104), (11, 105)]


# Feed cells made up for the test, dirty on purpose.
SKUS = ["A", "B", "A-S", "A-M", "DRC101-S", "DRC102-Free", "DRC103-S", "G1-S", "nan", " A ", None, ""]
ACTIONS = [None, "", "update", "Delete", "add", " UPDATE ", "delete", "new"]
SIZES = ["S", "S,M", "M, S", "", None, " , ", "S,S", "Free"]
GROUPS = [None, None, "", "G1", "nan", "DRC101"]
PRICES = ["120", "₹1,299.50", "abc", "", None, "1e3", "12.345"]


def random_case(seed):
    rnd = random.Random(seed)
    catalog = []
    for k in range(rnd.randint(0, 6)):
        sku = rnd.choice(["A", "B", "A-S", "DRC101-S", "DRC103-S", "G1-S", "Z"])
        si = rnd.choice([0, 101, 103, 104, 106])
        catalog.append(product(sku, si, f"DRC{si}" if si else "G1", mrp=Decimal(k)))
    feed = []
    for i in range(rnd.randint(5, 25)):
        feed.append(feed_row(
            2 + i, file=rnd.choice(["f1.csv", "f2.csv"]), action=rnd.choice(ACTIONS),
            sku=rnd.choice(SKUS), variation=rnd.choice(SIZES),
            image=rnd.choice(["http://i", "http://i", "nan", None, " "]),
            group=rnd.choice(GROUPS), mrp=rnd.choice(PRICES), stock=rnd.choice(["5", "1,200.7", "x", None]),
            product_name=rnd.choice(["Shirt", " ", None, "Kurta"]), color=rnd.choice(["Red", None])))
    # keep (feed_file, row_no) unique
    seen, uniq = set(), []
    for r in feed:
        if (r["feed_file"], r["row_no"]) not in seen:
            seen.add((r["feed_file"], r["row_no"]))
            uniq.append(r)
    return catalog, uniq


@pytest.mark.parametrize("seed", range(8))
def test_matches_row_at_a_time_model(spark, seed):
    catalog, feed = random_case(seed)
    rows, outs, _ = run(spark, catalog, feed)
    want_rows, want_outs = catalog_model.upload(catalog, feed, AS_OF)
    assert rows == sorted(want_rows, key=repr)
    assert outs == sorted(want_outs, key=repr)


@pytest.mark.parametrize("seed", [2, 5])
def test_scans_cut_for_a_crowded_sku_match_the_model(spark, monkeypatch, seed):
    monkeypatch.setattr(merge, "EVENTS_PER_SCAN", 1)
    monkeypatch.setattr(merge, "ROWS_PER_SCAN", 4)
    catalog, feed = random_case(seed)
    rows, outs, _ = run(spark, catalog, feed)
    want_rows, want_outs = catalog_model.upload(catalog, feed, AS_OF)
    assert rows == sorted(want_rows, key=repr)
    assert outs == sorted(want_outs, key=repr)


def final_plan(df, capsys):
    """The plan that ran: Spark turns joins into broadcasts once it has seen how small a side is."""
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("result", ["outcomes", "allocations", "catalog"])
def test_no_table_of_feed_size_is_broadcast(spark, capsys, result):
    _, _, res = run(spark, [product("TEE"), product("DRC101-S", 101)], [
        feed_row(2, sku="CAP", variation="S,M"), feed_row(3, variation="S"), feed_row(4, action="update", sku="TEE", stock="7")])
    plan = final_plan(getattr(res, result), capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_dealing_numbers_broadcasts_no_inserts(spark, capsys):
    inserts = spark.createDataFrame([(5, None, None), (6, None, None)], "i long, again long, number long")
    dealt = merge.deal_numbers(inserts, spark.createDataFrame([(1, 0), (2, 0)], "number long, since long"), 2, 1)
    assert "Broadcast" not in final_plan(dealt, capsys)


def test_released_numbers_broadcast_no_variants(spark, capsys):
    ev = spark.createDataFrame([(5, 1, "DRC101-S", "I", 101, False)], "i long, sub int, key string, kind string, group_number long, exists boolean")
    deletes = spark.createDataFrame([(6, "DRC101-S")], "i long, key string")
    assert "Broadcast" not in final_plan(merge._released(ev, deletes, None), capsys)


def test_checking_inserts_broadcasts_no_rows(spark, capsys):
    rows = spark.createDataFrame([(5, "insert", None, True)], "i long, cls string, given_group string, has_image boolean")
    ev = spark.createDataFrame([(5, "C", False)], "i long, kind string, exists boolean")
    assert "Broadcast" not in final_plan(merge._acceptance(rows, ev), capsys)


def test_number_blocks_grow_with_the_numbers(spark, monkeypatch):
    # With blocks of fixed size, every insert would be looked at once for each block.
    monkeypatch.setattr(merge, "NUMBERS_PER_BLOCK", 4)
    asked = []
    monkeypatch.setattr(merge.F, "sequence", lambda first, last, f=merge.F.sequence: asked.append(last) or f(first, last))
    inserts = spark.createDataFrame([(i, None, None) for i in range(2, 22)], "i long, again long, number long")
    free = spark.createDataFrame([(n, 0) for n in range(400)], "number long, since long")
    assert sorted(tuple(r) for r in merge.deal_numbers(inserts, free, 399).collect()) == [(i, i - 2) for i in range(2, 22)]
    assert "10" in str(asked[0]) and "99" not in str(asked[0])


def test_chains_of_dependent_rows(spark):
    # Whether each row is accepted depends on the one before it.
    catalog = [product("Z", 0, "G9")]
    feed = [feed_row(2, sku="A", variation="S,M"), feed_row(3, sku="A-S", variation="X,Y"),
            feed_row(4, sku="A-S-X", variation="P,Q"), feed_row(5, sku="A-S-X-P", variation="S"),
            feed_row(6, variation="S"), feed_row(7, action="delete", sku="A-M"), feed_row(8, variation="S"),
            feed_row(9, sku="A", variation="S,L")]
    rows, outs, _ = run(spark, catalog, feed)
    want_rows, want_outs = catalog_model.upload(catalog, feed, AS_OF)
    assert rows == sorted(want_rows, key=repr)
    assert outs == sorted(want_outs, key=repr)


def test_a_delete_frees_its_number_at_once(spark):
    catalog = [product("A", 101), product("B", 102), product("C", 102), product("D", 104)]
    feed = [feed_row(2, variation="S"), feed_row(3, action="delete", sku="B"), feed_row(4, variation="S"),
            feed_row(5, action="delete", sku="C"), feed_row(6, variation="S"), feed_row(7, action="delete", sku="DRC103-S"),
            feed_row(8, variation="S"), feed_row(2, variation="S", file="f2.csv")]
    _, _, res = run(spark, catalog, feed)
    # 103 is taken by the first row and stays so until its sheet ends.
    assert sorted((r.feed_file, r.row_no, r.group_number) for r in res.allocations.collect()) == [
        ("f1.csv", 2, 103), ("f1.csv", 4, 105), ("f1.csv", 6, 102), ("f1.csv", 8, 106), ("f2.csv", 2, 103)]


@pytest.mark.parametrize("block", [1, 3, 8, 1000])
def test_numbers_are_dealt_alike_in_blocks(spark, block):
    draw = random.Random(block)
    free = [(n, 0) for n in range(40, 80)] + [(n, draw.randrange(1, 200, 2)) for n in range(40)]
    have, want, again = list(free), {}, {}
    for i in sorted(draw.sample(range(2, 200, 2), 40)):
        number = min(n for n, since in have if since < i)
        have.remove(next(x for x in have if x[0] == number and x[1] < i))
        want[i], again[i] = number, i + 11 if draw.random() < 0.5 else None
        have += [(number, again[i])] if again[i] else []
    inserts = spark.createDataFrame([(i, again[i], want[i]) for i in want], "i long, again long, number long")
    got = merge.deal_numbers(inserts, spark.createDataFrame(free, "number long, since long"), 79, block)
    assert {r.i: r.group_number for r in got.collect()} == want


def test_stream_keeps_sheet_order_over_the_files_of_a_table(spark, scratch):
    base = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    _frame(spark, [product("TEE")], CATALOG_COLUMNS, CATALOG_SCHEMA).write.parquet(base + "/catalog_products.parquet")
    # One sheet, whose later rows are in the file that was written first.
    for part in ([feed_row(4, sku="CAP", variation="S"), feed_row(5, action="delete", sku="TEE")],
                 [feed_row(2, action="update", sku="TEE", stock="7"), feed_row(3, action="delete", sku="CAP")]):
        _frame(spark, part, ["feed_file", "row_no", *FEED_COLUMNS], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            base + "/catalog_feed.parquet")
    found = jobs.catalog_feed_stream(spark, base)
    assert [r.sku for r in found.collect()] == ["CAP"]
