"""Streaming jobs equal their batch jobs for any split into files, arrival order and restarts.

Rows are written as several files in shuffled order, repeated rows are placed in later files,
and the stream is stopped and restarted on the same checkpoint part way through.
"""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from bobbin.operators import accounts, production, stock, workforce
from bobbin.sources.totals import KeyedTotals
from bobbin.streaming import jobs
from tests.support import rows_of


def _split_into_files(df, folder, parts, seed, repeat_fraction=0.0):
    """Write df as ``parts`` files with rows in shuffled order, plus repeated copies."""
    rows = df.collect()
    rnd = random.Random(seed)
    rnd.shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    if repeat_fraction:
        extra = rnd.sample(rows, int(len(rows) * repeat_fraction))
        chunks[-1] = chunks[-1] + extra
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(p + ".dir")
        paths.append(p + ".dir")
    return paths


def _stage(spark, folder, paths, upto):
    """Expose the first ``upto`` files in the stream folder (as a feed would arrive)."""
    src = os.path.join(folder, "incoming")
    os.makedirs(src, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(src, f"{i:03d}-{f}")):
                os.link(os.path.join(p, f), os.path.join(src, f"{i:03d}-{f}"))
    return src


@pytest.fixture(params=["sf0.001", "odd"])
def small(request, data_root):
    base = os.path.join(data_root, request.param)
    return base if os.path.isdir(base) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def test_stage_stock_stream_with_restart_and_repeats(spark, small, scratch):
    lots = spark.read.parquet(os.path.join(small, "lots.parquet"))
    moves = spark.read.parquet(os.path.join(small, "lot_moves.parquet"))
    folder = tempfile.mkdtemp(prefix="stage-", dir=scratch)
    paths = _split_into_files(moves, folder, 4, seed=1, repeat_fraction=0.05)
    ckpt = os.path.join(folder, "ckpt")
    src = _stage(spark, folder, paths, 2)
    # Half of the lots are entered only after the first moves have arrived.
    jobs.keep_stage_stock(spark, lambda: lots.where("seq % 2 = 0"), src, folder + "/out", ckpt, moves_name=None,
                          max_files=1)
    src = _stage(spark, folder, paths, 4)
    t = jobs.keep_stage_stock(spark, lambda: lots, src, folder + "/out", ckpt, moves_name=None, max_files=1)
    assert rows_of(t.read().collect()) == rows_of(production.lot_stage_stock(lots, moves).collect())


def test_supplier_balance_stream(spark, small, scratch):
    ledger = spark.read.parquet(os.path.join(small, "supplier_ledger.parquet"))
    folder = tempfile.mkdtemp(prefix="ledger-", dir=scratch)
    paths = _split_into_files(ledger, folder, 3, seed=2)
    ckpt = os.path.join(folder, "ckpt")
    jobs.keep_supplier_balances(spark, _stage(spark, folder, paths, 1), folder + "/out", ckpt,
                                ledger_name=None, max_files=1)
    t = jobs.keep_supplier_balances(spark, _stage(spark, folder, paths, 3), folder + "/out", ckpt,
                                    ledger_name=None, max_files=1)
    got = t.read()
    assert rows_of(got.collect()) == rows_of(accounts.supplier_balance_summary(ledger).collect())


def test_attendance_stream_with_late_and_repeated_punches(spark, small, scratch):
    punches = spark.read.parquet(os.path.join(small, "punches.parquet"))
    folder = tempfile.mkdtemp(prefix="punch-", dir=scratch)
    paths = _split_into_files(punches, folder, 4, seed=3, repeat_fraction=0.1)
    ckpt = os.path.join(folder, "ckpt")
    jobs.keep_attendance(spark, _stage(spark, folder, paths, 2), folder + "/out", ckpt,
                         punches_name=None, max_files=2)
    t = jobs.keep_attendance(spark, _stage(spark, folder, paths, 4), folder + "/out", ckpt,
                             punches_name=None, max_files=2)
    got = t.read()
    assert rows_of(got.collect()) == rows_of(workforce.fold_attendance(punches).collect())


def test_accessory_balance_stream(spark, small, scratch):
    moves = spark.read.parquet(os.path.join(small, "accessory_moves.parquet"))
    folder = tempfile.mkdtemp(prefix="acc-", dir=scratch)
    paths = _split_into_files(moves, folder, 3, seed=4)
    t = jobs.keep_accessory_balances(spark, _stage(spark, folder, paths, 3), folder + "/out",
                                     folder + "/ckpt", moves_name=None, max_files=1)
    got = t.read().select("name", "quantity", "uom")
    assert rows_of(got.collect()) == rows_of(stock.accessory_balances(moves).collect())


def test_piece_rate_stream(spark, small, scratch):
    updates = spark.read.parquet(os.path.join(small, "rate_updates.parquet"))
    folder = tempfile.mkdtemp(prefix="rates-", dir=scratch)
    paths = _split_into_files(updates, folder, 3, seed=5)
    t = jobs.keep_piece_rates(spark, _stage(spark, folder, paths, 3), folder + "/out", folder + "/ckpt", updates_name=None,
                              max_files=1)
    assert rows_of(t.read().collect()) == rows_of(workforce.current_piece_rates(updates).collect())


def _files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder)
            for f in names if f.endswith(".parquet")}


def test_totals_rewrite_only_the_buckets_of_a_batch(spark, scratch):
    t = KeyedTotals(spark, os.path.join(scratch, "totals"), "k string, n bigint", {"n": F.sum("n")}, buckets=8)
    post = lambda rows, version: t.post(spark.createDataFrame(rows, "k string, n bigint"), version)
    read = lambda: {r.k: r.n for r in t.read().collect()}
    assert read() == {}
    post([], 0)
    assert read() == {}
    post([(str(i), 1) for i in range(40)] + [(None, 5), (None, 6)], 1)
    before = _files(t.path)
    for _ in range(2):  # the second time, the batch is posted again after a stop
        post([("7", 10), ("7", 1), ("new", 3)], 2)
        assert read() == {**{str(i): 1 for i in range(40)}, None: 11, "7": 12, "new": 3}
    after = _files(t.path)
    assert before.items() <= after.items() and 1 <= len(after) - len(before) <= 2
    post([], 3)
    post([("new", -3)], 4)
    assert read()["new"] == 0 and read()["7"] == 12
    assert {r.k: r.n for r in t.totals(below=2).collect()}["7"] == 1


def test_replayed_batch_rebuilds_the_same_version(spark, scratch):
    from bobbin.sources.versioned import VersionedTable
    t = VersionedTable(spark, os.path.join(scratch, "versions"))
    base = spark.createDataFrame([("a", 1)], "k string, v long")
    t.commit(base, 0)

    def step(prev):
        return prev.groupBy("k").agg(F.sum("v").alias("v")).withColumn("v", F.col("v") + 1)

    t.commit(step(t.read(below=1)), 1)
    t.commit(step(t.read(below=1)), 1)  # batch 1 replayed after a stop
    assert t.read().collect()[0]["v"] == 2


def test_stream_keeps_running_on_an_interval(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    ledger = spark.read.parquet(os.path.join(base, "supplier_ledger.parquet"))
    folder = tempfile.mkdtemp(prefix="every-", dir=scratch)
    t = jobs.keep_supplier_balances(spark, base, folder + "/out", folder + "/ckpt", every="1 second")
    for q in spark.streams.active:
        q.processAllAvailable()
        q.stop()
    got = t.read()
    assert rows_of(got.collect()) == rows_of(accounts.supplier_balance_summary(ledger).collect())
