"""Streaming jobs that keep stage stock, supplier balances, attendance, accessory balances,
piece rates and the catalog current as their logs stream in.

Each job reads its log as a stream; every micro-batch folds its rows into totals by key
(``KeyedTotals``), which rewrites only the buckets that hold the batch's keys; the catalog is
kept as whole versions (``VersionedTable``).  By default a job consumes what has
arrived and stops; with ``every`` it keeps running, one micro-batch per interval.  The
stream checkpoint keeps progress and operator state (the moves already seen), so a restart
neither loses nor repeats rows.
Arrival order and batch boundaries do not matter: every fold is a sum, min, max or
latest-by-seq, which give the same table in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.operators import accounts, production, stock, workforce
from bobbin.operators import catalog_merge as merge
from bobbin.session import run_folder
from bobbin.sources.tables import read_table
from bobbin.sources.totals import KeyedTotals
from bobbin.sources.versioned import VersionedTable
from bobbin.streaming.runner import run_until_caught_up, table_stream


# ---------------------------------------------------------------- stage stock

def keep_stage_stock(spark: SparkSession, read_lots: Callable[[], DataFrame], moves_folder: str, out_dir: str,
                     checkpoint: str, *, moves_name: str | None = "lot_moves",
                     max_files: int | None = None, every: str | None = None) -> VersionedTable:
    """Keep (lot, stage, variant) stock current as moves arrive.

    Repeated copies of a move are dropped by a stateful de-duplication on seq that lives in
    the stream checkpoint, so a copy arriving batches (or restarts) later is still dropped.
    Net moves are kept for every lot number, known or not, and meet the lots as ``read_lots``
    finds them when the stock is written: lots may be added at any time, also after their moves.
    """
    nets = KeyedTotals(spark, out_dir + "/net_moves", "lot_no string, stage string, variant string, qty bigint",
                       {"qty": F.sum("qty")})
    table = VersionedTable(spark, out_dir + "/stage_stock")
    moves = table_stream(spark, moves_folder, moves_name, max_files).dropDuplicates(["seq"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        nets.post(production.move_deltas(batch), batch_id)
        if every:
            write_stock()

    def write_stock() -> None:
        lots = production.resolved_lots(read_lots(), ["size_breakdown"])
        table.replace(production.stage_stock_from(lots, nets.read()))

    run_until_caught_up(moves, fold, checkpoint, every=every)
    if not every:
        write_stock()
    return table


def stage_stock_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stage stock kept current by streaming the move log."""
    folder = run_folder(spark, "stage_stock_stream")
    t = keep_stage_stock(spark, lambda: read_table(spark, base, "lots"), base, folder, folder + "/checkpoint")
    return t.read()


# ---------------------------------------------------------------- supplier balances

def keep_supplier_balances(spark: SparkSession, ledger_folder: str, out_dir: str, checkpoint: str,
                           *, ledger_name: str | None = "supplier_ledger",
                           max_files: int | None = None, every: str | None = None) -> KeyedTotals:
    """Keep per-supplier totals, closing balance and side current as ledger entries arrive."""
    table = KeyedTotals(
        spark, out_dir + "/supplier_totals", "supplier string, total_credit decimal(28,2), total_debit decimal(28,2)",
        {c: F.sum(c) for c in ("total_credit", "total_debit")}, view=accounts.balance_side)
    entries = table_stream(spark, ledger_folder, ledger_name, max_files)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.post(accounts.credit_debit(batch).select(
            "supplier", F.col("credit").alias("total_credit"), F.col("debit").alias("total_debit")), batch_id)

    run_until_caught_up(entries, fold, checkpoint, every=every)
    return table


def supplier_balance_stream(spark: SparkSession, base: str) -> DataFrame:
    """Supplier balances kept current by streaming the ledger."""
    folder = run_folder(spark, "supplier_balance_stream")
    t = keep_supplier_balances(spark, base, folder, folder + "/checkpoint")
    return t.read()


# ---------------------------------------------------------------- attendance

def keep_attendance(spark: SparkSession, punches_folder: str, out_dir: str, checkpoint: str,
                    *, punches_name: str | None = "punches",
                    max_files: int | None = None, every: str | None = None) -> KeyedTotals:
    """Keep the attendance table current as punches arrive, from first In, last In and last Out per (staff, day).

    min and max ignore repeated copies, so no de-duplication state is needed.
    """
    punches = table_stream(spark, punches_folder, punches_name, max_files)
    at = f"struct<ts:{punches.schema['ts'].dataType.simpleString()},seq:bigint>"
    table = KeyedTotals(
        spark, out_dir + "/attendance", f"staff string, day date, first_in {at}, last_in {at}, last_out {at}",
        {"first_in": F.min("first_in"), "last_in": F.max("last_in"), "last_out": F.max("last_out")},
        view=workforce.attendance_rows)

    def fold(batch: DataFrame, batch_id: int) -> None:
        came, left = (F.when(F.col("action") == action, F.struct("ts", "seq")) for action in ("In", "Out"))
        table.post(batch.where(F.col("action").isin("In", "Out")).select(
            "staff", F.to_date("ts").alias("day"), came.alias("first_in"), came.alias("last_in"), left.alias("last_out")), batch_id)

    run_until_caught_up(punches, fold, checkpoint, every=every)
    return table


def attendance_stream(spark: SparkSession, base: str) -> DataFrame:
    """The attendance table kept current by streaming punches."""
    folder = run_folder(spark, "attendance_stream")
    t = keep_attendance(spark, base, folder, folder + "/checkpoint")
    return t.read()


# ---------------------------------------------------------------- accessory balances

def keep_accessory_balances(spark: SparkSession, moves_folder: str, out_dir: str, checkpoint: str,
                            *, moves_name: str | None = "accessory_moves",
                            max_files: int | None = None, every: str | None = None) -> KeyedTotals:
    """Keep accessory balances and units current as stock moves arrive."""
    table = KeyedTotals(
        spark, out_dir + "/accessories", "name string, quantity decimal(28,3), uom string, uom_seq bigint",
        {"quantity": F.sum("quantity"), "uom": F.max_by("uom", "uom_seq"), "uom_seq": F.max("uom_seq")},
        view=lambda totals: totals.drop("uom_seq"))
    moves = table_stream(spark, moves_folder, moves_name, max_files)

    def fold(batch: DataFrame, batch_id: int) -> None:
        table.post(batch.select("name", stock.signed_quantity().alias("quantity"), "uom",
                                F.when(F.col("uom").isNotNull(), F.col("seq")).alias("uom_seq")), batch_id)

    run_until_caught_up(moves, fold, checkpoint, every=every)
    return table


def accessory_balance_stream(spark: SparkSession, base: str) -> DataFrame:
    """Accessory balances kept current by streaming the move log."""
    folder = run_folder(spark, "accessory_balance_stream")
    t = keep_accessory_balances(spark, base, folder, folder + "/checkpoint")
    return t.read()


# ---------------------------------------------------------------- piece rates

def keep_piece_rates(spark: SparkSession, updates_folder: str, out_dir: str, checkpoint: str,
                     *, updates_name: str | None = "rate_updates",
                     max_files: int | None = None, every: str | None = None) -> KeyedTotals:
    """Keep the rate card current as rate updates arrive, in any order; updates without a rate change nothing."""
    updates = table_stream(spark, updates_folder, updates_name, max_files)
    when = updates.schema["updated_at"].dataType.simpleString()
    latest = {c: F.max_by(c, "seq") for c in ("rate", "updated_at")}
    table = KeyedTotals(
        spark, out_dir + "/piece_rates", f"item string, process string, rate decimal(14,2), updated_at {when}, seq bigint",
        {**latest, "seq": F.max("seq")}, view=lambda totals: totals.drop("seq"))
    run_until_caught_up(updates, lambda batch, batch_id: table.post(
        batch.where("rate IS NOT NULL").select(*table.schema.names), batch_id), checkpoint, every=every)
    return table


def piece_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    """The rate card kept current by streaming rate updates."""
    folder = run_folder(spark, "piece_rate_stream")
    return keep_piece_rates(spark, base, folder, folder + "/checkpoint").read()


# ---------------------------------------------------------------- catalog feeds

def keep_catalog(spark: SparkSession, catalog: DataFrame, feed_folder: str, out_dir: str,
                 checkpoint: str, *, feed_name: str | None = "catalog_feed",
                 max_files: int | None = 1, as_of=merge.DEFAULT_AS_OF, every: str | None = None) -> VersionedTable:
    """Apply feed files to the catalog as they arrive.

    The sheets of a micro-batch are applied in name order.  The outcome of every row is kept beside the catalog.
    """
    table = VersionedTable(spark, out_dir + "/catalog_products")
    outcomes = VersionedTable(spark, out_dir + "/upload_outcomes")
    feed = table_stream(spark, feed_folder, feed_name, max_files)

    def fold(batch: DataFrame, batch_id: int) -> None:
        current = table.read(below=batch_id)
        res = merge.catalog_merge(catalog if current is None else current, batch, as_of=as_of)
        outcomes.commit(res.outcomes, batch_id)
        table.commit(res.catalog, batch_id)

    run_until_caught_up(feed, fold, checkpoint, every=every)
    return table


def catalog_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    """The catalog kept current by applying feed files as they arrive.

    The files of a stored table are no sheets: one may hold many sheets or only part of one, so what has arrived is
    applied together, in sheet order.
    """
    folder = run_folder(spark, "catalog_feed_stream")
    t = keep_catalog(spark, read_table(spark, base, "catalog_products"), base, folder,
                     folder + "/checkpoint", max_files=None)
    return t.read()
