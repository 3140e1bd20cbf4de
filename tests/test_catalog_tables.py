"""The catalog upload and its stream on the stored tables, against the row-at-a-time model,
and the lot stock grid against the stage stock it is built from."""

import os

import pytest

from bobbin.operators import catalog_merge as merge
from bobbin.operators import production
from bobbin.operators.catalog import CATALOG_COLUMNS, FEED_COLUMNS
from bobbin.streaming import jobs
from tests import catalog_model
from tests.support import rows_of


def _folder(data_root, name):
    base = os.path.join(data_root, name)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_upload_matches_model_on_tables(spark, data_root, name):
    base = _folder(data_root, name)
    catalog = spark.read.parquet(os.path.join(base, "catalog_products.parquet"))
    feed = spark.read.parquet(os.path.join(base, "catalog_feed.parquet"))
    res = merge.catalog_merge(catalog, feed)
    cat_rows = [r.asDict() for r in catalog.collect()]
    seen, feed_rows = set(), []
    for r in feed.select("feed_file", "row_no", *FEED_COLUMNS).collect():
        if (r.feed_file, r.row_no) not in seen:
            seen.add((r.feed_file, r.row_no))
            feed_rows.append(r.asDict())
    want_rows, want_outs = catalog_model.upload(cat_rows, feed_rows, merge.DEFAULT_AS_OF)
    got_rows = [tuple(r) for r in res.catalog.select(*CATALOG_COLUMNS).collect()]
    assert rows_of(got_rows) == rows_of(want_rows)
    outs = [(r.feed_file, r.row_no, r.size_pos, r.outcome, r.error, r.sku) for r in res.outcomes.collect()]
    assert rows_of(outs) == rows_of(want_outs)


def test_feed_stream_equals_upload(spark, data_root, scratch):
    base = _folder(data_root, "sf0.001")
    catalog = spark.read.parquet(os.path.join(base, "catalog_products.parquet"))
    feed = spark.read.parquet(os.path.join(base, "catalog_feed.parquet"))
    out = os.path.join(scratch, "feed_stream")
    t = jobs.keep_catalog(spark, catalog, base, out, out + "/ckpt")
    assert rows_of(t.read().collect()) == rows_of(merge.catalog_merge(catalog, feed).catalog.collect())


def test_lot_grid_matches_stage_stock(spark, data_root):
    base = _folder(data_root, "odd")
    lots = spark.read.parquet(os.path.join(base, "lots.parquet"))
    moves = spark.read.parquet(os.path.join(base, "lot_moves.parquet"))
    stock = production.lot_stage_stock(lots, moves)
    cells = {(r.lot_no, r.stage, r.variant): r.qty for r in stock.collect()}
    stages = {}
    for lot, stage, _ in cells:
        stages.setdefault(lot, set()).add(stage)
    grid = production.lot_stock_matrix(stock).collect()
    assert len(grid) == len({(lot, v) for lot, _, v in cells})
    for r in grid:
        assert list(r.stages) == sorted(stages[r.lot_no])
        assert list(r.quantities) == [cells.get((r.lot_no, s, r.variant), 0) for s in r.stages]


def test_feed_stream_applies_each_file_as_one_upload(spark, data_root, scratch):
    base = _folder(data_root, "odd")
    catalog = spark.read.parquet(os.path.join(base, "catalog_products.parquet"))
    feed = spark.read.parquet(os.path.join(base, "catalog_feed.parquet")).dropDuplicates(["feed_file", "row_no"])
    files = sorted(r.feed_file for r in feed.select("feed_file").distinct().collect())
    incoming = os.path.join(scratch, "feeds_by_file")
    for i, name in enumerate(files):
        feed.where(feed.feed_file == name).coalesce(1).write.parquet(os.path.join(incoming, f"{i:03d}"))
    flat = os.path.join(scratch, "feeds_flat")
    os.makedirs(flat)
    for i in range(len(files)):
        part = os.path.join(incoming, f"{i:03d}")
        for f in sorted(os.listdir(part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(flat, f"{i:03d}-{f}"))
                os.utime(os.path.join(flat, f"{i:03d}-{f}"), (1_000_000 + i, 1_000_000 + i))
    out = os.path.join(scratch, "feed_stream_files")
    t = jobs.keep_catalog(spark, catalog, flat, out, out + "/ckpt", feed_name=None, max_files=1)
    rows = [r.asDict() for r in catalog.collect()]
    for name in files:
        batch = [r.asDict() for r in feed.where(feed.feed_file == name).select(
            "feed_file", "row_no", *FEED_COLUMNS).collect()]
        tuples, _ = catalog_model.upload(rows, batch, merge.DEFAULT_AS_OF)
        rows = [dict(zip(CATALOG_COLUMNS, r)) for r in tuples]
    want = [tuple(r[c] for c in CATALOG_COLUMNS) for r in rows]
    assert rows_of(t.read().select(*CATALOG_COLUMNS).collect()) == rows_of(want)


def test_feed_stream_per_sheet(spark, data_root, scratch):
    base = _folder(data_root, "odd")
    catalog = spark.read.parquet(os.path.join(base, "catalog_products.parquet"))
    feed = spark.read.parquet(os.path.join(base, "catalog_feed.parquet")).dropDuplicates(["feed_file", "row_no"])
    out = os.path.join(scratch, "feed_stream_sheets")
    t = jobs.keep_catalog(spark, catalog, base, out, out + "/ckpt")
    rows = [r.asDict() for r in catalog.collect()]
    for name in sorted(r.feed_file for r in feed.select("feed_file").distinct().collect()):
        batch = [r.asDict() for r in feed.where(feed.feed_file == name).select(
            "feed_file", "row_no", *FEED_COLUMNS).collect()]
        tuples, _ = catalog_model.upload(rows, batch, merge.DEFAULT_AS_OF)
        rows = [dict(zip(CATALOG_COLUMNS, r)) for r in tuples]
    want = [tuple(r[c] for c in CATALOG_COLUMNS) for r in rows]
    assert rows_of(t.read().select(*CATALOG_COLUMNS).collect()) == rows_of(want)
