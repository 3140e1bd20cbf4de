"""Laws that tie jobs together, checked on the stored tables."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from bobbin.operators import accounts, production


def test_last_statement_balance_is_the_summary(spark, data_root):
    ledger = spark.read.parquet(os.path.join(data_root, "sf0.001", "supplier_ledger.parquet"))
    st = accounts.supplier_ledger_statement(ledger)
    last = st.withColumn("r", F.row_number().over(
        Window.partitionBy("supplier").orderBy(F.col("date").desc(), F.col("seq").desc()))).where("r = 1")
    got = {r.supplier: r.balance for r in last.collect()}
    summ = {r.supplier: (r.closing_balance if r.side == "Cr" else -r.closing_balance)
            for r in accounts.supplier_balance_summary(ledger).collect()}
    assert got == summ


def test_stage_stock_conserves_pieces(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    lots = spark.read.parquet(os.path.join(base, "lots.parquet"))
    moves = spark.read.parquet(os.path.join(base, "lot_moves.parquet"))
    per_lot = {r.lot_no: r.q for r in production.lot_stage_stock(lots, moves)
               .groupBy("lot_no").agg(F.sum("qty").alias("q")).collect()}
    opening = {r.lot_no: sum(r.size_breakdown.values())
               for r in production.resolved_lots(lots, ["size_breakdown"]).collect()}
    assert per_lot == {k: v for k, v in opening.items() if k in per_lot}
    assert set(opening) - set(per_lot) == {k for k, v in opening.items() if not v and k not in per_lot}
