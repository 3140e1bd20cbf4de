"""CSV exports read back as written, and uploaded feed CSVs read into the feed shape."""

import os

from bobbin.operators import catalog
from bobbin.sources.csv import read_catalog_feed, read_csv_export, write_csv_export


def test_export_round_trip(spark, scratch):
    rows = [("", "SKU-1", 'Kurta, "printed"\nline two', None), ("", " SKU-2 ", "", "x")]
    df = spark.createDataFrame(rows, "Action string, sku string, description string, hsn string")
    path = os.path.join(scratch, "export.csv")
    write_csv_export(df, path)
    back = {r["hsn"]: r for r in read_csv_export(spark, path).collect()}
    assert back[None]["description"] == 'Kurta, "printed"\nline two'
    assert back["x"]["sku"] == " SKU-2 "
    assert back["x"]["description"] is None and back[None]["Action"] is None


def test_feed_headers_and_row_numbers(spark, scratch):
    folder = os.path.join(scratch, "feeds")
    os.makedirs(folder)
    with open(os.path.join(folder, "upload1.csv"), "w", encoding="utf-8") as f:
        f.write('Action,SKU Code,Variation,MRP,GST Rate %,Image Link 1\n')
        f.write(',A,"S, M",₹1299,5%,http://i/a\n')
        f.write('Update,B,,"1,200",,\n')
        f.write('Delete,"C\nD",,,,\n')
    feed = read_catalog_feed(spark, folder)
    got = sorted((r.row_no, r.action, r.sku_code, r.variation, r.gst_rate) for r in feed.collect())
    assert got == [(2, None, "A", "S, M", "5%"), (3, "Update", "B", None, None), (4, "Delete", "C\nD", None, None)]
    assert feed.columns == ["feed_file", "row_no", *catalog.FEED_COLUMNS]


def test_each_sheet_is_read_by_its_own_headings(spark, scratch):
    sheets = {"first/up.csv": "Action,SKU Code,Product Name,Image Link 1\n,A,Kurta,http://i/a\n",
              "second/up.csv": "image_link_1, PRODUCT name ,sku,unknown\nhttp://i/b,Top,B,x\n"}
    for name, text in sheets.items():
        path = os.path.join(scratch, "mixed", name)
        os.makedirs(os.path.dirname(path))
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    feed = read_catalog_feed(spark, [os.path.join(scratch, "mixed", d) for d in ("first", "second")])
    got = sorted((r.row_no, r.sku_code, r.product_name, r.image_link_1) for r in feed.collect())
    assert got == [(2, "A", "Kurta", "http://i/a"), (2, "B", "Top", "http://i/b")]
    assert feed.select("feed_file").distinct().count() == 2


def test_wide_sheets_are_read_to_their_last_column(spark, scratch):
    folder = os.path.join(scratch, "wide")
    os.makedirs(folder)
    with open(os.path.join(folder, "narrow.csv"), "w", encoding="utf-8") as f:
        f.write("SKU\nA\n")
    with open(os.path.join(folder, "wide.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(['"note,\nold"', *(f"extra {i}" for i in range(150)), "SKU", "Product Name"]) + "\n")
        f.write("," * 151 + "B,Kurta\n")
    got = sorted((r.row_no, r.sku_code, r.product_name) for r in read_catalog_feed(spark, folder).collect())
    assert got == [(2, "A", None), (2, "B", "Kurta")]


def test_edited_export_reimports(spark, scratch):
    from decimal import Decimal

    from bobbin.operators.catalog import CATALOG_COLUMNS
    from bobbin.plans.catalog import run_csv_upload
    from tests.test_catalog_upload import CATALOG_SCHEMA, product

    rows = [product("TEE-S", 0, "G1", mrp=Decimal("500.00")), product("TEE-M", 0, "G1"), product("OLD", 0, "G2")]
    cat = spark.createDataFrame([tuple(d[c] for c in CATALOG_COLUMNS) for d in rows], CATALOG_SCHEMA)
    exported = catalog.catalog_edit_export(cat)
    edits = os.path.join(scratch, "edit_export")
    write_csv_export(exported, edits)
    # Edit the sheet as a user would: set actions and a new price, add a new product row.
    import csv
    import glob
    sheet = []
    for part in sorted(glob.glob(os.path.join(edits, "*.csv"))):
        with open(part, encoding="utf-8") as f:
            sheet.extend(csv.DictReader(f))
    for r in sheet:
        if r["sku"] == "TEE-S":
            r["Action"], r["mrp"] = "Update", "₹1,299"
        elif r["sku"] == "OLD":
            r["Action"] = "Delete"
        else:
            r["Action"] = "Update"
    sheet.append({**{k: "" for k in sheet[0]}, "sku": "CAP", "image_link_1": "http://i/cap", "variation": "S, M"})
    feed_dir = os.path.join(scratch, "edited")
    os.makedirs(feed_dir)
    with open(os.path.join(feed_dir, "edited.csv"), "w", encoding="utf-8", newline="") as f:
        w = csv.DictWriter(f, fieldnames=list(sheet[0]))
        w.writeheader()
        w.writerows(sheet)
    out = run_csv_upload(spark, cat, feed_dir, os.path.join(scratch, "reimport"))
    new = {r.sku: r for r in out["catalog"].collect()}
    assert sorted(new) == ["CAP-M", "CAP-S", "TEE-M", "TEE-S"]
    assert new["TEE-S"].mrp == Decimal("1299.00")
    assert out["errors"].count() == 0
    assert out["summary"].collect()[0].success_count == 5
