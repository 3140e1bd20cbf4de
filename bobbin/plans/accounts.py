"""Supplier account jobs: statements, balances, purchase posting and payment numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.operators import accounts as acc
from bobbin.operators import stock
from bobbin.plans.sql import blank
from bobbin.session import run_folder
from bobbin.sources.batches import GrowingTable
from bobbin.sources.tables import keep_rejected, read_table, write_and_reload


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "supplier_ledger")


def _purchases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def supplier_ledger_statement(spark: SparkSession, base: str) -> DataFrame:
    """Running balance after every ledger entry, per supplier, in (date, seq) order."""
    return acc.supplier_ledger_statement(_ledger(spark, base))


_CR_DR = """
  CAST(CASE WHEN type = 'Bill' THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(18,2)) AS credit,
  CAST(CASE WHEN type IN ('Payment', 'Debit Note') THEN coalesce(amount, 0) ELSE 0 END AS DECIMAL(18,2)) AS debit
"""

SUPPLIER_LEDGER_STATEMENT_SQL = f"""
SELECT seq, supplier, date, type, coalesce(reference, '-') AS reference, credit, debit,
  CAST(sum(credit - debit) OVER (PARTITION BY supplier ORDER BY date, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance,
  coalesce(remarks, '') AS remarks
FROM (SELECT *, {_CR_DR} FROM supplier_ledger)
"""


def supplier_balance_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total credit, total debit, absolute closing balance and Cr/Dr side per supplier."""
    return acc.supplier_balance_summary(_ledger(spark, base))


SUPPLIER_BALANCE_SUMMARY_SQL = f"""
SELECT supplier, CAST(sum(credit) AS DECIMAL(28,2)) AS total_credit,
  CAST(sum(debit) AS DECIMAL(28,2)) AS total_debit,
  CAST(abs(sum(credit) - sum(debit)) AS DECIMAL(28,2)) AS closing_balance,
  CASE WHEN sum(credit) - sum(debit) >= 0 THEN 'Cr' ELSE 'Dr' END AS side
FROM (SELECT supplier, {_CR_DR} FROM supplier_ledger) GROUP BY supplier
"""


def supplier_statement_report(spark: SparkSession, base: str) -> DataFrame:
    """The statement formatted for print."""
    return acc.supplier_statement_report(_ledger(spark, base))


def _money_sql(x: str) -> str:
    return (f"CASE WHEN round({x}, 2) < 0 THEN '-' ELSE '' END || "
            f"format('{{:,.2f}}', abs(round({x}, 2))::DOUBLE)")


SUPPLIER_STATEMENT_REPORT_SQL = f"""
SELECT seq, supplier,
  CAST(row_number() OVER (PARTITION BY supplier ORDER BY date, seq) AS INTEGER) AS line_no,
  strftime(date, '%d-%b-%y') AS date_text,
  coalesce(remarks, '') || ' (' || coalesce(reference, '-') || ')' AS particulars,
  {_money_sql('credit')} AS credit_text,
  {_money_sql('debit')} AS debit_text,
  {_money_sql('balance')} AS balance_text
FROM ({SUPPLIER_LEDGER_STATEMENT_SQL})
"""


def supplier_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct supplier names with account entries, numbered in binary order."""
    return acc.sorted_names(_ledger(spark, base), "supplier")


SUPPLIER_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY supplier) AS INTEGER) AS pos, supplier
FROM (SELECT DISTINCT supplier FROM supplier_ledger WHERE supplier IS NOT NULL)
"""


def validate_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Accepted or rejected per purchase bill, with the first reason for rejection.

    Rejected bills are also kept apart, whole and with their reason, under a fresh run folder.
    """
    purchases = _purchases(spark, base)
    keep_rejected(purchases, acc.purchase_reason(), run_folder(spark, "validate_purchases") + "/rejected_purchases")
    return acc.validate_purchases(purchases)


_REASON = f"""CASE WHEN {blank('supplier')} THEN 'missing supplier'
  WHEN {blank('bill_no')} THEN 'missing bill number'
  WHEN lines IS NULL OR len(lines) = 0 THEN 'no lines' END"""

VALIDATE_PURCHASES_SQL = f"""
SELECT seq, ({_REASON}) IS NULL AS accepted, {_REASON} AS reason FROM purchases
"""

_ACCEPTED = f"""(NOT {blank('supplier')} AND NOT {blank('bill_no')} AND len(lines) > 0)"""


def price_bill_lines(spark: SparkSession, base: str) -> DataFrame:
    """Taxable value, GST and amount of every purchase line, exactly."""
    return acc.price_bill_lines(_purchases(spark, base))


_LINES = """
SELECT seq, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS l FROM purchases
"""

PRICE_BILL_LINES_SQL = f"""
SELECT seq, line_no, l.item AS item, l.qty AS qty, l.rate AS rate, l.gst AS gst,
  CAST(l.qty * l.rate AS DECIMAL(38,9)) AS taxable,
  CAST(l.qty * l.rate * l.gst * 0.01 AS DECIMAL(38,9)) AS tax,
  CAST(l.qty * l.rate + l.qty * l.rate * l.gst * 0.01 AS DECIMAL(38,9)) AS amt
FROM ({_LINES})
"""


def bill_totals(spark: SparkSession, base: str) -> DataFrame:
    """Grand total of each bill, rounded once, with its line count."""
    return acc.bill_totals(_purchases(spark, base))


BILL_TOTALS_SQL = f"""
SELECT p.seq, p.supplier, p.bill_no, CAST(len(p.lines) AS INTEGER) AS line_count,
  CAST(round(t.total, 2) AS DECIMAL(18,2)) AS grand_total
FROM purchases p LEFT JOIN (SELECT seq, sum(amt) AS total FROM ({PRICE_BILL_LINES_SQL}) GROUP BY seq) t
  ON p.seq = t.seq
WHERE len(p.lines) > 0
"""


def gst_slab_list(spark: SparkSession, base: str) -> DataFrame:
    """GST slabs in use on purchase lines, or the default slabs."""
    return acc.gst_slab_list(_purchases(spark, base))


GST_SLAB_LIST_SQL = f"""
WITH found AS (SELECT DISTINCT l.gst AS rate FROM ({_LINES}) WHERE l.gst IS NOT NULL)
SELECT rate FROM found
UNION ALL
SELECT CAST(r AS DECIMAL(5,2)) FROM (VALUES ('0'), ('2.5'), ('3'), ('5'), ('12'), ('18'), ('28')) d(r)
WHERE NOT EXISTS (SELECT 1 FROM found)
ORDER BY rate
"""


def upsert_gst_slabs(spark: SparkSession, base: str) -> DataFrame:
    """The slabs in use with those keyed in added; writes and returns the slab list table."""
    used = _purchases(spark, base).select(F.explode("lines.gst").alias("rate"))
    slabs = acc.upsert_gst_slabs(used, read_table(spark, base, "gst_slab_entries"))
    return write_and_reload(slabs, run_folder(spark, "upsert_gst_slabs") + "/gst_slabs")


UPSERT_GST_SLABS_SQL = f"""
SELECT l.gst AS rate FROM ({_LINES}) WHERE l.gst IS NOT NULL
UNION SELECT rate FROM gst_slab_entries WHERE rate IS NOT NULL
"""


def purchase_tax_summary(spark: SparkSession, base: str) -> DataFrame:
    """GST paid per month and tax rate, for the tax return."""
    return acc.purchase_tax_summary(_purchases(spark, base))


PURCHASE_TAX_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, x.gst AS gst, count(DISTINCT x.seq) AS bills,
  CAST(coalesce(round(sum(taxable), 2), 0) AS DECIMAL(28,2)) AS taxable,
  CAST(coalesce(round(sum(tax), 2), 0) AS DECIMAL(28,2)) AS tax
FROM ({PRICE_BILL_LINES_SQL}) x JOIN purchases p ON x.seq = p.seq
WHERE {_ACCEPTED} GROUP BY 1, 2
"""


def assign_payment_refs(spark: SparkSession, base: str) -> DataFrame:
    """PAY-<yyyyMMdd>-<nnn> references for payments attached to accepted purchases."""
    return acc.payment_refs(_purchases(spark, base), _ledger(spark, base))


ASSIGN_PAYMENT_REFS_SQL = f"""
WITH pays AS (
  SELECT seq, created_at, CAST(created_at AS DATE) AS day FROM purchases
  WHERE {_ACCEPTED} AND payment IS NOT NULL AND payment.amount > 0),
base AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS base FROM supplier_ledger
  WHERE type IN ('Payment', 'Debit Note') GROUP BY 1)
SELECT seq AS purchase_seq,
  'PAY-' || strftime(pays.day, '%Y%m%d') || '-' ||
  printf('%03d', coalesce(base.base, 0) + row_number() OVER (PARTITION BY pays.day ORDER BY created_at, seq))
  AS reference
FROM pays LEFT JOIN base ON pays.day = base.day
"""


def _growing(spark: SparkSession, base: str, folder: str, *names: str) -> list[GrowingTable]:
    """Tables under ``folder`` that postings append to; new ones begin with the rows stored under ``base``."""
    return [GrowingTable(spark, f"{folder}/{name}").start(read_table(spark, base, name)) for name in names]


def post_payment_batch(payments: DataFrame, ledger: GrowingTable, batch: str, folder: str) -> DataFrame:
    """Append the entries of manual payments to the ledger as one batch; they are also kept in ``folder`` and returned."""
    old = ledger.read(without=batch)
    entries = write_and_reload(acc.post_payments(payments, old), folder + "/entries")
    ledger.append(_numbered(entries, old, F.col("payment_seq")), batch)
    return entries


def _numbered(entries: DataFrame, ledger: DataFrame, place: Column, *more: str) -> DataFrame:
    """Entries as ledger rows that follow the existing ones: seq = highest seq + ``place``."""
    top = ledger.agg(F.max("seq")).first()[0] or 0
    return entries.select((F.lit(top) + place).cast("bigint").alias("seq"), "supplier", "date", "type", "amount", "reference",
                          "remarks", *more, "created_at")


def post_payments(spark: SparkSession, base: str) -> DataFrame:
    """Post manual payments: the new entries are appended to the supplier ledger and returned."""
    folder = run_folder(spark, "post_payments")
    [ledger] = _growing(spark, base, folder, "supplier_ledger")
    return post_payment_batch(read_table(spark, base, "payments"), ledger, "payments", folder)


POST_PAYMENTS_SQL = """
WITH base AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS base FROM supplier_ledger
  WHERE type IN ('Payment', 'Debit Note') GROUP BY 1)
SELECT seq AS payment_seq, 'Payment' AS type, supplier, date, amount,
  'PAY-' || strftime(created_at, '%Y%m%d') || '-' || printf('%03d', coalesce(base.base, 0) + row_number() OVER (
    PARTITION BY CAST(created_at AS DATE) ORDER BY created_at, seq)) AS reference,
  coalesce(mode, '') || ' - ' || coalesce(note, '') AS remarks, created_at
FROM payments LEFT JOIN base ON CAST(created_at AS DATE) = base.day
"""


def receive_purchase_rolls(spark: SparkSession, base: str) -> DataFrame:
    """Fabric rolls received with accepted fabric purchases; also appended to the roll table."""
    folder = run_folder(spark, "receive_purchase_rolls")
    received = write_and_reload(acc.received_rolls(_purchases(spark, base)), folder + "/received")
    [rolls] = _growing(spark, base, folder, "fabric_rolls")
    rolls.append(received.select(*stock.ROLL_COLUMNS), "purchases")
    return received


RECEIVE_PURCHASE_ROLLS_SQL = f"""
WITH fab AS (
  SELECT seq, supplier, bill_no, created_at, stock_data,
    list_filter(stock_data.rolls, lambda w: w > 0) AS ws
  FROM purchases WHERE {_ACCEPTED} AND stock_type = 'Fabric' AND stock_data IS NOT NULL),
x AS (SELECT *, CAST(generate_subscripts(ws, 1) AS INTEGER) AS roll_pos, unnest(ws) AS w FROM fab)
SELECT seq AS purchase_seq, roll_pos, CAST(seq AS VARCHAR) || '-' || CAST(roll_pos AS VARCHAR) AS roll_id,
  stock_data.name AS fabric_name, stock_data.color AS color,
  strftime(created_at, '%Y%m%d%H%M') AS batch_id,
  strftime(created_at, '%Y%m%d%H%M') || '-' || CAST(roll_pos AS VARCHAR) AS roll_no,
  CAST(w AS DECIMAL(14,3)) AS quantity, 'Kg' AS uom, supplier, bill_no, 'Available' AS status,
  created_at AS date_added
FROM x
"""


def accessory_inward_from_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Inward accessory log rows from accepted accessory purchases, also appended to the accessory move log."""
    inward = acc.accessory_inward(_purchases(spark, base))
    [log] = _growing(spark, base, run_folder(spark, "accessory_inward"), "accessory_moves")
    log.append(stock.accessory_log_rows(log.read(without="purchases"), inward), "purchases")
    return inward


ACCESSORY_INWARD_FROM_PURCHASES_SQL = f"""
SELECT seq AS purchase_seq, stock_data.name AS name, 'Inward' AS type,
  CAST(coalesce(stock_data.qty, 0) AS DECIMAL(14,3)) AS qty, stock_data.uom AS uom,
  'Bill ' || bill_no AS remarks, created_at AS date
FROM purchases WHERE {_ACCEPTED} AND stock_type = 'Accessory' AND stock_data IS NOT NULL
"""


def post_purchase_batch(spark: SparkSession, base: str, purchases: DataFrame, batch: str, folder: str,
                        payments: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Append what accepted purchases bring to the tables under ``folder``, as one batch.

    Bills and payments go to the ledger, rolls to the fabric stock, accessories to their log and stock.  Rejected
    purchases write nothing.  Manual ``payments`` are posted with them, in one series of references.  Returns the ledger
    entries of the purchases and of the payments.  Posting a batch again replaces it.
    """
    ledger, rolls, log = _growing(spark, base, folder, "supplier_ledger", "fabric_rolls", "accessory_moves")
    old = ledger.read(without=batch)
    refs = manual_refs = manual = None
    if payments is not None:
        refs, manual_refs = acc.joint_payment_refs(purchases, payments, old)
    entries = write_and_reload(acc.ledger_entries(purchases, old, refs), folder + "/entries")
    # Bill entries carry their priced lines, in the number type the ledger table stores.
    amount_type = "double" if "tax:double" in dict(old.dtypes).get("items", "tax:double") else acc.EXACT
    lines = purchases.select(F.col("seq").alias("purchase_seq"), acc.priced_items(F.col("lines"), amount_type).alias("items"))
    # Each purchase has three places: its bill, its payment, and the manual payment of that seq.
    new = _numbered(entries.join(lines, "purchase_seq", "left").withColumn("items", F.when(F.col("type") == acc.BILL, F.col("items"))),
                    old, F.col("purchase_seq") * 3 + F.when(F.col("type") == acc.PAYMENT, 1).otherwise(0), "items")
    if payments is not None:
        manual = write_and_reload(acc.post_payments(payments, old, manual_refs), folder + "/payments")
        new = new.unionByName(_numbered(manual, old, F.col("payment_seq") * 3 + 2), allowMissingColumns=True)
    ledger.append(new, batch)
    rolls.append(acc.received_rolls(purchases).select(*stock.ROLL_COLUMNS), batch)
    log.append(stock.accessory_log_rows(log.read(without=batch), acc.accessory_inward(purchases)), batch)
    stock.accessory_balances(log.read()).write.mode("overwrite").parquet(folder + "/accessories")
    return entries, manual


def post_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Post accepted purchases to the ledger, the roll table and the accessory stock; returns the new ledger entries."""
    return post_purchase_batch(spark, base, _purchases(spark, base), "purchases", run_folder(spark, "post_purchases"))[0]


_BILL_AMOUNT = f"(SELECT grand_total FROM ({BILL_TOTALS_SQL}) bt WHERE bt.seq = p.seq)"

POST_PURCHASES_SQL = f"""
SELECT p.seq AS purchase_seq, 'Bill' AS type, supplier, date, {_BILL_AMOUNT} AS amount,
  bill_no AS reference, 'Smart Entry | Stock: ' || stock_type AS remarks, created_at
FROM purchases p WHERE {_ACCEPTED}
UNION ALL
SELECT p.seq, 'Payment', supplier, date, CAST(payment.amount AS DECIMAL(18,2)), r.reference,
  'Auto-Payment for Bill ' || bill_no || ' (' || coalesce(payment.mode, '') || ')', created_at
FROM purchases p JOIN ({ASSIGN_PAYMENT_REFS_SQL}) r ON r.purchase_seq = p.seq
"""


def post_supplier_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Post all waiting purchase bills and manual payments in one run; what each account owed before and after."""
    purchases, payments = _purchases(spark, base), read_table(spark, base, "payments")
    entries, manual = post_purchase_batch(spark, base, purchases, "accounts", run_folder(spark, "post_supplier_accounts"), payments)
    return acc.account_changes(_ledger(spark, base), entries.drop("purchase_seq").unionByName(manual.drop("payment_seq")))


POST_SUPPLIER_ACCOUNTS_SQL = f"""
WITH new AS (
  SELECT seq, 0 AS source, supplier, CAST(payment.amount AS DECIMAL(18,2)) AS amount, created_at FROM purchases
  WHERE {_ACCEPTED} AND payment IS NOT NULL AND payment.amount > 0
  UNION ALL SELECT seq, 1, supplier, amount, created_at FROM payments),
base AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS base FROM supplier_ledger
  WHERE type IN ('Payment', 'Debit Note') GROUP BY 1),
paid AS (
  SELECT supplier, amount, 'PAY-' || strftime(created_at, '%Y%m%d') || '-' || printf('%03d', coalesce(base.base, 0) + row_number()
    OVER (PARTITION BY CAST(created_at AS DATE) ORDER BY created_at, source, seq)) AS reference
  FROM new LEFT JOIN base ON CAST(created_at AS DATE) = base.day),
p AS (SELECT supplier, sum(coalesce(amount, 0)) AS paid, list_sort(list(reference)) AS refs FROM paid GROUP BY supplier),
b AS (SELECT supplier, sum(coalesce(amount, 0)) AS billed FROM ({POST_PURCHASES_SQL}) WHERE type = 'Bill' GROUP BY supplier),
o AS (SELECT supplier, total_credit - total_debit AS opening FROM ({SUPPLIER_BALANCE_SUMMARY_SQL})),
s AS (SELECT supplier FROM p UNION SELECT supplier FROM b UNION SELECT supplier FROM o)
SELECT s.supplier, CAST(coalesce(opening, 0) AS DECIMAL(28,2)) AS opening, CAST(coalesce(billed, 0) AS DECIMAL(28,2)) AS billed,
  CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid,
  CAST(coalesce(opening, 0) + coalesce(billed, 0) - coalesce(paid, 0) AS DECIMAL(28,2)) AS closing, coalesce(refs, []) AS payment_refs
FROM s LEFT JOIN o ON s.supplier = o.supplier LEFT JOIN b ON s.supplier = b.supplier LEFT JOIN p ON s.supplier = p.supplier
"""


def unpaid_supplier_bills(spark: SparkSession, base: str) -> DataFrame:
    """What is still owed on each supplier bill when payments settle the oldest first."""
    return acc.unpaid_bills(_ledger(spark, base))


UNPAID_SUPPLIER_BILLS_SQL = f"""
WITH s AS (SELECT supplier, greatest(total_debit, 0) AS settled FROM ({SUPPLIER_BALANCE_SUMMARY_SQL})),
b AS (SELECT *, sum(amount) OVER (PARTITION BY supplier ORDER BY date, seq) AS billed
      FROM supplier_ledger WHERE type = 'Bill' AND amount > 0)
SELECT seq, b.supplier, date, reference, amount, CAST(least(amount, billed - settled) AS DECIMAL(18,2)) AS unpaid,
  CAST((SELECT max(date) FROM supplier_ledger) - date AS INTEGER) AS age_days
FROM b JOIN s ON b.supplier = s.supplier WHERE billed > settled
"""


def take_in_rolls(receipts: DataFrame, rolls: GrowingTable, batch: str, folder: str) -> DataFrame:
    """Check fabric receipts that came without a bill, add the accepted ones' rolls to stock as one batch, and report each.

    Rejected receipts are kept apart under ``folder`` with their reason.
    """
    reason = acc.receipt_reason()
    keep_rejected(receipts, reason, folder + "/rejected_receipts")
    new = write_and_reload(acc.rolls_from_receipts(receipts.where(reason.isNull())), folder + "/received")
    rolls.append(new.select(*stock.ROLL_COLUMNS), batch)
    return acc.receipt_summary(receipts, new)
