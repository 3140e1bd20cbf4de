"""Jobs on empty tables return empty results with the same columns (or their defaults)."""

from decimal import Decimal

from pyspark.sql import functions as F

from bobbin.operators import accounts, catalog_merge as merge, production
from bobbin.operators.sequence import number_rows, previous_state
from tests.test_catalog_upload import CATALOG_SCHEMA, FEED_SCHEMA
from tests.test_golden import LOT_SCHEMA, MOVE_SCHEMA, PURCHASE_SCHEMA


def test_scans_on_empty(spark):
    df = spark.createDataFrame([], "k string, t long")
    assert number_rows(df, ["t"], "n").count() == 0
    assert previous_state(df, ["k"], ["t"], F.lit(True), "b", period=F.lit(0)).columns == ["k", "t", "b"]


def test_upload_with_empty_catalog_and_feed(spark):
    cat = spark.createDataFrame([], CATALOG_SCHEMA)
    feed = spark.createDataFrame([], FEED_SCHEMA)
    res = merge.catalog_merge(cat, feed)
    assert res.catalog.count() == 0 and res.outcomes.count() == 0
    assert [r.group_number for r in merge.free_group_numbers(cat, 3).orderBy("rank").collect()] == [101, 102, 103]


def test_accounts_on_empty(spark):
    p = spark.createDataFrame([], PURCHASE_SCHEMA)
    assert [r.rate for r in accounts.gst_slab_list(p).orderBy("rate").collect()] == [
        Decimal(x) for x in ["0", "2.5", "3", "5", "12", "18", "28"]]
    ledger = spark.createDataFrame([], "seq long, supplier string, date date, type string, amount decimal(18,2), "
                                       "reference string, remarks string, created_at timestamp_ntz")
    assert accounts.ledger_entries(p, ledger).count() == 0
    assert accounts.supplier_statement_report(ledger).count() == 0


def test_production_on_empty(spark):
    lots = spark.createDataFrame([], LOT_SCHEMA)
    moves = spark.createDataFrame([], MOVE_SCHEMA)
    totals = production.wip_totals(production.wip_by_lot(lots, moves)).collect()[0]
    assert tuple(totals) == (0, 0, 0, 0)
    assert production.lot_history(moves).count() == 0
