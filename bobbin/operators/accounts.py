"""Supplier accounts: purchase bills, GST, payments and running ledgers.

A ledger entry of type ``Bill`` is a credit to the supplier's account; ``Payment`` and
``Debit Note`` are debits; any other type (opening notes, memos, lower-case variants) counts
zero.  Supplier names are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobbin.functions import dates
from bobbin.functions.formatting import money_text, serial
from bobbin.functions.text import is_blank
from bobbin.operators.sequence import number_rows, running_sums
from bobbin.operators.stock import ROLL_COLUMNS

# Ledger entry types as written by the purchase and payment forms.
BILL = "Bill"
PAYMENT = "Payment"
DEBIT_NOTE = "Debit Note"
DEBIT_TYPES = [PAYMENT, DEBIT_NOTE]

# GST slabs offered when no purchase line carries a rate yet.
DEFAULT_GST_SLABS = ["0", "2.5", "3", "5", "12", "18", "28"]

PAYMENT_PREFIX = "PAY"

AMOUNT = "decimal(18,2)"
EXACT = "decimal(38,9)"
# Adding two decimal(38,9) would give up a fraction digit; two of these give decimal(38,9).
ADDEND = "decimal(37,9)"


def credit_debit(ledger: DataFrame) -> DataFrame:
    """Add ``credit`` and ``debit``; null amounts and other types count 0."""
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(AMOUNT))
    zero = F.lit(0).cast(AMOUNT)
    return ledger.withColumns({
        "credit": F.when(F.col("type") == BILL, amount).otherwise(zero).cast(AMOUNT),
        "debit": F.when(F.col("type").isin(DEBIT_TYPES), amount).otherwise(zero).cast(AMOUNT),
    })


def ledger_statement(ledger: DataFrame) -> DataFrame:
    """Running balance per supplier in (date, seq) order, plus the line number in the statement.

    Months are summed apart and carried on, since one supplier may own a large share of all entries.
    """
    x = credit_debit(ledger.select("seq", "supplier", "date", "type", "amount", "reference", "remarks"))
    x = running_sums(
        x, ["supplier"], ["date", "seq"],
        {"balance": F.col("credit") - F.col("debit"), "line_no": F.lit(1)}, period=F.trunc("date", "month"))
    return x.select(
        "seq", "supplier", "date", "type",
        F.coalesce("reference", F.lit("-")).alias("reference"),
        "credit", "debit",
        F.col("balance").cast("decimal(28,2)").alias("balance"),
        F.coalesce("remarks", F.lit("")).alias("remarks"),
        F.col("line_no").cast("int").alias("line_no"),
    )


def supplier_ledger_statement(ledger: DataFrame) -> DataFrame:
    return ledger_statement(ledger).drop("line_no")


def supplier_balance_summary(ledger: DataFrame) -> DataFrame:
    """Totals per supplier: partial aggregation before the shuffle keeps a hot supplier cheap."""
    x = credit_debit(ledger.select("supplier", "type", "amount"))
    sums = x.groupBy("supplier").agg(
        F.sum("credit").alias("total_credit"), F.sum("debit").alias("total_debit"))
    return balance_side(sums)


def balance_side(totals: DataFrame) -> DataFrame:
    """From (supplier, total_credit, total_debit): absolute closing balance and Cr/Dr side."""
    bal = F.col("total_credit") - F.col("total_debit")
    return totals.select(
        "supplier",
        F.col("total_credit").cast("decimal(28,2)").alias("total_credit"),
        F.col("total_debit").cast("decimal(28,2)").alias("total_debit"),
        F.abs(bal).cast("decimal(28,2)").alias("closing_balance"),
        F.when(bal >= 0, "Cr").otherwise("Dr").alias("side"),
    )


def supplier_statement_report(ledger: DataFrame) -> DataFrame:
    """The statement as print text: '05-Mar-25' dates, '<remarks> (<ref>)', '1,234.50' amounts."""
    st = ledger_statement(ledger)
    return st.select(
        "seq", "supplier", "line_no",
        F.date_format("date", dates.STATEMENT_DATE).alias("date_text"),
        F.concat("remarks", F.lit(" ("), "reference", F.lit(")")).alias("particulars"),
        money_text("credit").alias("credit_text"),
        money_text("debit").alias("debit_text"),
        money_text("balance").alias("balance_text"),
    )


def sorted_names(df: DataFrame, column: str, pos: str = "pos") -> DataFrame:
    """Distinct non-null values of ``column`` numbered 1, 2, ... in binary string order."""
    names = df.select(column).where(F.col(column).isNotNull()).distinct()
    return number_rows(names, [column], pos).select(pos, column)


# ---------------------------------------------------------------- purchases

def purchase_reason() -> Column:
    """First reason a purchase bill is rejected, or null when it is accepted."""
    return (F.when(is_blank("supplier"), "missing supplier")
            .when(is_blank("bill_no"), "missing bill number")
            .when(F.coalesce(F.size("lines"), F.lit(-1)) <= 0, "no lines"))


def validate_purchases(purchases: DataFrame) -> DataFrame:
    r = purchase_reason()
    return purchases.select("seq", r.isNull().alias("accepted"), r.alias("reason"))


def accepted_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.where(purchase_reason().isNull())


def _line_taxable(line: Column) -> Column:
    return (line["qty"] * line["rate"]).cast(EXACT)


def _line_tax(line: Column) -> Column:
    # qty x rate x gst / 100, multiplied by 0.01 so that the decimal scale stays exact.
    return (line["qty"] * line["rate"] * line["gst"] * F.lit(0.01).cast("decimal(2,2)")).cast(EXACT)


def _line_amount(line: Column) -> Column:
    return _line_taxable(line).cast(ADDEND) + _line_tax(line).cast(ADDEND)


def price_bill_lines(purchases: DataFrame) -> DataFrame:
    """One row per bill line: taxable = qty x rate, tax = taxable x gst / 100, amt = sum."""
    lines = purchases.select("seq", F.posexplode("lines").alias("pos", "line"))
    line = F.col("line")
    return lines.select(
        "seq",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        line["item"].alias("item"), line["qty"].alias("qty"),
        line["rate"].alias("rate"), line["gst"].alias("gst"),
        _line_taxable(line).alias("taxable"),
        _line_tax(line).alias("tax"),
        _line_amount(line).alias("amt"),
    )


def _bill_total(lines: Column) -> Column:
    """Exact sum of line amounts inside the row (no shuffle), rounded once half-up."""
    amts = F.transform(lines, _line_amount)
    known = F.filter(amts, lambda a: a.isNotNull())
    total = F.aggregate(known, F.lit(0).cast(EXACT), lambda acc, a: acc.cast(ADDEND) + a.cast(ADDEND))
    return F.when(F.size(known) > 0, F.round(total, 2).cast(AMOUNT))


def priced_items(lines: Column, amount_type: str = EXACT) -> Column:
    """A bill's lines with their tax and amount, nested as the ledger stores them on a Bill."""
    return F.transform(lines, lambda ln: F.struct(
        ln["item"].alias("item"), ln["qty"].alias("qty"), ln["rate"].alias("rate"),
        ln["gst"].alias("gst"), _line_tax(ln).cast(amount_type).alias("tax"),
        _line_amount(ln).cast(amount_type).alias("amt")))


def bill_totals(purchases: DataFrame) -> DataFrame:
    """Grand total per bill with at least one line, computed row-locally."""
    return purchases.where(F.size("lines") > 0).select(
        "seq", "supplier", "bill_no",
        F.size("lines").cast("int").alias("line_count"),
        _bill_total(F.col("lines")).alias("grand_total"),
    )


def gst_slab_list(purchases: DataFrame) -> DataFrame:
    """Distinct GST rates used on purchase lines, or the default slabs when there are none, ascending."""
    spark = purchases.sparkSession
    found = (purchases.select(F.explode("lines").alias("line"))
             .select(F.col("line.gst").alias("rate")).where(F.col("rate").isNotNull()).distinct())
    defaults = spark.createDataFrame([(r,) for r in DEFAULT_GST_SLABS], "rate string").select(
        F.col("rate").cast("decimal(5,2)").alias("rate"))
    any_found = found.select(F.lit(1).alias("_k")).limit(1)
    fallback = defaults.withColumn("_k", F.lit(1)).join(any_found, "_k", "left_anti").drop("_k")
    return found.unionByName(fallback).orderBy("rate")


def number_payments(new: DataFrame, ledger: DataFrame, *ids: str, prefix: str = PAYMENT_PREFIX) -> DataFrame:
    """References '<prefix>-<yyyyMMdd>-<nnn>' for new payments (``ids``, created_at).

    Per calendar day of creation, the count continues after the ledger's existing payments and
    debit notes of that day (all suppliers), and new payments are ranked by created_at, then ``ids``.
    """
    pays = new.select(*ids, "created_at", dates.day_of("created_at").alias("day"))
    base = (ledger.where(F.col("type").isin(DEBIT_TYPES))
            .groupBy(dates.day_of("created_at").alias("day")).agg(F.count(F.lit(1)).alias("base")))
    ranked = number_rows(pays, ["created_at", *ids], "rank", keys=["day"], period=F.hour("created_at"))
    out = ranked.join(base, "day", "left")
    n = F.coalesce(F.col("base"), F.lit(0)) + F.col("rank")
    return out.select(*ids, serial(prefix, F.date_format("day", dates.DAY_STAMP), n).alias("reference"))


def attached_payments(purchases: DataFrame) -> DataFrame:
    """Accepted purchases that come with a payment above 0."""
    return accepted_purchases(purchases).where(F.col("payment").isNotNull() & (F.col("payment.amount") > 0))


def payment_refs(purchases: DataFrame, ledger: DataFrame, prefix: str = PAYMENT_PREFIX) -> DataFrame:
    """Numbers the payments attached to accepted purchases (amount > 0)."""
    pays = attached_payments(purchases).select(F.col("seq").alias("purchase_seq"), "created_at")
    return number_payments(pays, ledger, "purchase_seq", prefix=prefix)


def joint_payment_refs(purchases: DataFrame, payments: DataFrame, ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """References of attached payments (purchase_seq) and manual ones (payment_seq) out of one series.

    Of payments entered at the same moment, those attached to purchases come first.
    """
    new = attached_payments(purchases).select(F.lit(0).alias("source"), "seq", "created_at").unionByName(
        payments.select(F.lit(1).alias("source"), "seq", "created_at"))
    refs = number_payments(new, ledger, "source", "seq")
    return tuple(refs.where(F.col("source") == source).select(F.col("seq").alias(name), "reference")
                 for source, name in enumerate(("purchase_seq", "payment_seq")))


def post_payments(payments: DataFrame, ledger: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """Ledger entries for a batch of manual payments (seq, supplier, date, amount, mode, note,
    created_at): type Payment, a continuing daily reference, remarks '<mode> - <note>'.

    The amount is not checked, as on the payment form.  ``refs`` (payment_seq, reference) replaces the numbering.
    """
    if refs is None:
        refs = number_payments(payments.select(F.col("seq").alias("payment_seq"), "created_at"), ledger, "payment_seq")
    x = payments.join(refs, payments["seq"] == refs["payment_seq"])
    return x.select(
        "payment_seq", F.lit(PAYMENT).alias("type"), "supplier", "date",
        F.col("amount").cast(AMOUNT).alias("amount"), "reference",
        F.concat_ws(" - ", F.coalesce("mode", F.lit("")), F.coalesce("note", F.lit(""))).alias("remarks"),
        "created_at")


def upsert_gst_slabs(slabs: DataFrame, new_rates: DataFrame) -> DataFrame:
    """The slab list with new rates added; a rate already present is kept once, null rates are ignored."""
    return slabs.select("rate").unionByName(new_rates.select("rate")).where("rate is not null").distinct()


def purchase_tax_summary(purchases: DataFrame) -> DataFrame:
    """GST paid on accepted purchases per month and rate; sums are exact and rounded once."""
    lines = accepted_purchases(purchases).select(
        "seq", F.trunc("date", "month").alias("month"), F.explode("lines").alias("line"))
    line = F.col("line")
    total = lambda value: F.coalesce(F.round(F.sum(value), 2), F.lit(0)).cast("decimal(28,2)")
    # One row per bill first, so that bills are counted without gathering their lines.
    bills = lines.groupBy("month", line["gst"].alias("gst"), "seq").agg(
        F.sum(_line_taxable(line)).alias("taxable"), F.sum(_line_tax(line)).alias("tax"))
    return bills.groupBy("month", "gst").agg(
        F.count("*").alias("bills"), total("taxable").alias("taxable"), total("tax").alias("tax"))


def received_rolls(purchases: DataFrame) -> DataFrame:
    """One Available roll per positive weight of accepted fabric purchases (unit Kg)."""
    fab = accepted_purchases(purchases).where(
        (F.col("stock_type") == "Fabric") & F.col("stock_data").isNotNull())
    receipts = fab.select(
        F.col("seq").cast("string").alias("receipt_id"),
        F.col("stock_data.name").alias("fabric_name"), F.col("stock_data.color").alias("color"),
        F.col("stock_data.rolls").alias("weights"), F.lit("Kg").alias("uom"),
        "supplier", "bill_no", F.col("created_at").alias("received_at"), F.col("seq").alias("purchase_seq"))
    return rolls_from_receipts(receipts).select(
        "purchase_seq", "roll_pos", *ROLL_COLUMNS)


def rolls_from_receipts(receipts: DataFrame) -> DataFrame:
    """Fabric receipts (receipt_id, fabric_name, color, weights, uom, supplier, bill_no,
    received_at) -> one Available roll per positive weight, numbered from 1 after dropping the
    others.  Batch is the receipt minute; two receipts in one minute share roll numbers, so the
    key is roll_id = receipt_id + position.  Other columns of ``receipts`` are kept.
    """
    weights = F.filter("weights", lambda w: w > 0)
    x = receipts.select("*", F.posexplode(weights).alias("_pos", "_weight"))
    batch = F.date_format("received_at", dates.RECEIPT_MINUTE)
    roll_pos = (F.col("_pos") + 1).cast("int")
    extra = [c for c in receipts.columns if c not in (
        "receipt_id", "fabric_name", "color", "weights", "uom", "supplier", "bill_no", "received_at")]
    return x.select(
        *extra,
        roll_pos.alias("roll_pos"),
        F.concat_ws("-", F.col("receipt_id"), roll_pos.cast("string")).alias("roll_id"),
        "fabric_name", "color",
        batch.alias("batch_id"),
        F.concat_ws("-", batch, roll_pos.cast("string")).alias("roll_no"),
        F.col("_weight").cast("decimal(14,3)").alias("quantity"),
        "uom", "supplier", "bill_no",
        F.lit("Available").alias("status"),
        F.col("received_at").alias("date_added"),
    )


def accessory_inward(purchases: DataFrame) -> DataFrame:
    """Inward log rows for accepted accessory purchases."""
    acc = accepted_purchases(purchases).where(
        (F.col("stock_type") == "Accessory") & F.col("stock_data").isNotNull())
    return acc.select(
        F.col("seq").alias("purchase_seq"),
        F.col("stock_data.name").alias("name"),
        F.lit("Inward").alias("type"),
        F.coalesce(F.col("stock_data.qty"), F.lit(0).cast("decimal(14,3)")).cast("decimal(14,3)").alias("qty"),
        F.col("stock_data.uom").alias("uom"),
        F.concat(F.lit("Bill "), F.col("bill_no")).alias("remarks"),
        F.col("created_at").alias("date"),
    )


def ledger_entries(purchases: DataFrame, ledger: DataFrame, refs: DataFrame | None = None) -> DataFrame:
    """New ledger entries: a Bill per accepted purchase, a Payment per attached payment.

    ``refs`` (purchase_seq, reference) replaces the numbering of the payments.
    """
    acc = accepted_purchases(purchases)
    bills = acc.select(
        F.col("seq").alias("purchase_seq"), F.lit(BILL).alias("type"), "supplier", "date",
        _bill_total(F.col("lines")).alias("amount"),
        F.col("bill_no").alias("reference"),
        F.concat(F.lit("Smart Entry | Stock: "), F.col("stock_type")).alias("remarks"),
        "created_at",
    )
    refs = payment_refs(purchases, ledger) if refs is None else refs
    pays = (attached_payments(purchases).join(refs, F.col("seq") == F.col("purchase_seq"))
            .select(
                "purchase_seq", F.lit(PAYMENT).alias("type"), "supplier", "date",
                F.col("payment.amount").cast(AMOUNT).alias("amount"),
                "reference",
                F.concat(F.lit("Auto-Payment for Bill "), F.col("bill_no"), F.lit(" ("),
                         F.coalesce(F.col("payment.mode"), F.lit("")), F.lit(")")).alias("remarks"),
                "created_at",
            ))
    return bills.unionByName(pays)


def account_changes(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """What each account owed before new entries (supplier, type, amount, reference), their sums, and what it owes after.

    Every supplier of the ledger or the entries gets a row.  Both sides are summed before they meet.
    """
    signed = lambda df: credit_debit(df.select("supplier", "type", "amount", "reference"))
    before = signed(ledger).groupBy("supplier").agg(F.sum(F.col("credit") - F.col("debit")).alias("opening"))
    new = signed(entries).groupBy("supplier").agg(
        F.sum("credit").alias("billed"), F.sum("debit").alias("paid"),
        F.sort_array(F.collect_list(F.when(F.col("type") == PAYMENT, F.col("reference")))).alias("payment_refs"))
    sums = {c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)") for c in ("opening", "billed", "paid")}
    return before.join(new, "supplier", "full").select(
        "supplier", *(v.alias(c) for c, v in sums.items()),
        (sums["opening"] + sums["billed"] - sums["paid"]).cast("decimal(28,2)").alias("closing"),
        F.coalesce("payment_refs", F.array().cast("array<string>")).alias("payment_refs"))


def unpaid_bills(ledger: DataFrame) -> DataFrame:
    """Bills above 0 that payments have not settled, when the oldest are settled first.

    A supplier's payments and debit notes, whatever their dates, settle the bills in order of date and seq.  ``unpaid`` is
    what is left of a bill, ``age_days`` its age on the latest date of the ledger.
    """
    bills = ledger.where((F.col("type") == BILL) & (F.col("amount") > 0)).select("seq", "supplier", "date", "reference", "amount")
    billed = running_sums(bills, ["supplier"], ["date", "seq"], {"billed": F.col("amount")}, period=F.trunc("date", "month"))
    settled = credit_debit(ledger.select("supplier", "type", "amount")).groupBy("supplier").agg(
        F.greatest(F.sum("debit"), F.lit(0)).alias("settled"))
    today = F.broadcast(ledger.agg(F.max("date").alias("today")))  # one row
    left = F.least(F.col("amount"), F.col("billed") - F.col("settled"))
    return billed.join(settled, "supplier").join(today).where(left > 0).select(
        "seq", "supplier", "date", "reference", "amount", left.cast(AMOUNT).alias("unpaid"),
        F.datediff("today", "date").alias("age_days"))


# ---------------------------------------------------------------- fabric without a bill

def receipt_reason() -> Column:
    """First reason a fabric receipt (supplier, fabric_name) is rejected, or null when it is accepted."""
    return F.when(is_blank("supplier"), "missing supplier").when(is_blank("fabric_name"), "missing fabric")


def receipt_summary(receipts: DataFrame, rolls: DataFrame) -> DataFrame:
    """Every receipt (seq and the columns of ``rolls_from_receipts``) with its reason or the numbers of its ``rolls``.

    Rolls carry the receipt's seq.
    """
    taken = rolls.groupBy("seq").agg(
        F.sort_array(F.collect_list(F.struct("roll_pos", "roll_no"))).alias("taken"), F.sum("quantity").alias("quantity"))
    return receipts.select("seq", receipt_reason().alias("reason")).join(taken, "seq", "left").select(
        "seq", "reason", F.coalesce(F.col("taken.roll_no"), F.array().cast("array<string>")).alias("roll_nos"),
        F.coalesce("quantity", F.lit(0)).cast("decimal(24,3)").alias("quantity"))
