"""Workforce jobs: monthly output, rate card, piece-rate payout and attendance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.functions.dates import in_window
from bobbin.operators import workforce as wf
from bobbin.operators.accounts import sorted_names
from bobbin.operators.production import conform_moves
from bobbin.session import run_folder
from bobbin.sources.archives import read_archive
from bobbin.sources.tables import read_table, write_and_reload

# The month paid when no month is named: December, so the window runs into January.
PAY_YEAR = 2025
PAY_MONTH = 12
# The day shown on the dashboard and attendance screen when no day is named.
REPORT_DAY = dt.date(2025, 6, 2)


def _moves(spark: SparkSession, base: str) -> DataFrame:
    return conform_moves(read_table(spark, base, "lot_moves"))


def monthly_output(spark: SparkSession, base: str, year: int = PAY_YEAR, month: int = PAY_MONTH) -> DataFrame:
    """Pieces received per worker, lot and destination stage within one month."""
    return wf.monthly_output(_moves(spark, base), year, month)


def _window_sql(year: int, month: int) -> str:
    end_y, end_m = (year + 1, 1) if month == 12 else (year, month + 1)
    return (f"timestamp >= TIMESTAMP '{year:04d}-{month:02d}-01 00:00:00' "
            f"AND timestamp < TIMESTAMP '{end_y:04d}-{end_m:02d}-01 00:00:00'")


MONTHLY_OUTPUT_SQL = f"""
SELECT karigar, lot_no, to_stage, CAST(sum(qty) AS BIGINT) AS qty
FROM (SELECT * FROM lot_moves WHERE {_window_sql(PAY_YEAR, PAY_MONTH)}
      QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)
GROUP BY ALL
"""


def current_piece_rates(spark: SparkSession, base: str) -> DataFrame:
    """The current rate card; writes and returns it."""
    rates = wf.current_piece_rates(read_table(spark, base, "rate_updates"))
    return write_and_reload(rates, run_folder(spark, "current_piece_rates") + "/rates")


CURRENT_PIECE_RATES_SQL = """
SELECT item, process, arg_max(rate, seq) AS rate, arg_max(updated_at, seq) AS updated_at
FROM rate_updates WHERE rate IS NOT NULL GROUP BY ALL
"""


def piece_rate_payout(spark: SparkSession, base: str, year: int = PAY_YEAR, month: int = PAY_MONTH) -> DataFrame:
    """Monthly piece-rate pay per worker, lot and stage; writes and returns the report."""
    pay = wf.piece_rate_payout(_moves(spark, base), read_table(spark, base, "lots"),
                               read_table(spark, base, "rate_updates"), year, month)
    return write_and_reload(pay, run_folder(spark, "piece_rate_payout") + "/payout")


PIECE_RATE_PAYOUT_SQL = f"""
WITH o AS ({MONTHLY_OUTPUT_SQL}),
r AS ({CURRENT_PIECE_RATES_SQL}),
l AS (SELECT lot_no, arg_min(item_name, seq) AS item_name FROM lots GROUP BY lot_no),
x AS (SELECT o.*, coalesce(l.item_name, 'Unknown') AS item,
        CASE WHEN strpos(to_stage, ' - ') > 0 THEN substr(to_stage, 1, strpos(to_stage, ' - ') - 1)
             ELSE to_stage END AS process
      FROM o LEFT JOIN l ON o.lot_no = l.lot_no)
SELECT karigar AS staff, x.lot_no, to_stage, x.item, x.process, qty,
  CAST(coalesce(r.rate, 0) AS DECIMAL(14,2)) AS rate,
  CAST(qty * coalesce(r.rate, 0) AS DECIMAL(24,2)) AS total_pay
FROM x LEFT JOIN r ON x.item = r.item AND x.process = r.process
"""


def payout_total(spark: SparkSession, base: str, year: int = PAY_YEAR, month: int = PAY_MONTH) -> DataFrame:
    """Total piece-rate pay of one month."""
    pay = wf.piece_rate_payout(_moves(spark, base), read_table(spark, base, "lots"),
                               read_table(spark, base, "rate_updates"), year, month)
    return wf.payout_total(pay)


PAYOUT_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum(total_pay), 0) AS DECIMAL(28,2)) AS total_pay FROM ({PIECE_RATE_PAYOUT_SQL})
"""


def _punches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "punches")


def fold_attendance(spark: SparkSession, base: str) -> DataFrame:
    """Attendance per staff and day from punches; writes and returns the table."""
    rows = wf.fold_attendance(_punches(spark, base))
    return write_and_reload(rows, run_folder(spark, "fold_attendance") + "/attendance")


FOLD_ATTENDANCE_SQL = """
WITH g AS (
  SELECT staff, CAST(ts AS DATE) AS day,
    min(CASE WHEN action = 'In' THEN (ts, seq) END) AS first_in,
    max(CASE WHEN action = 'In' THEN (ts, seq) END) AS last_in,
    max(CASE WHEN action = 'Out' THEN (ts, seq) END) AS last_out
  FROM punches WHERE action IN ('In', 'Out') GROUP BY ALL)
SELECT staff, day, strftime(last_in[1], '%H:%M') AS in_time,
  CASE WHEN last_out > first_in THEN strftime(last_out[1], '%H:%M') END AS out_time,
  'Present' AS status
FROM g WHERE first_in IS NOT NULL
"""


def attendance_on_day(spark: SparkSession, base: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Who came in on a given day, with in and out times."""
    return wf.attendance_on_day(_punches(spark, base), day)


ATTENDANCE_ON_DAY_SQL = f"""
SELECT staff, in_time, out_time FROM ({FOLD_ATTENDANCE_SQL}) WHERE day = DATE '{REPORT_DAY.isoformat()}'
"""


def staff_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct staff names seen at the punch, numbered in binary order."""
    return sorted_names(_punches(spark, base), "staff", "pos")


STAFF_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY staff) AS INTEGER) AS pos, staff
FROM (SELECT DISTINCT staff FROM punches WHERE staff IS NOT NULL)
"""


def dashboard_counts(spark: SparkSession, base: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Active lots, available rolls and staff present on ``day``, in one row.

    The three counts come from one union and a single global aggregate (partial counts per
    partition, then one tiny final step), so no join between the three sources is needed.
    """
    nxt = day + dt.timedelta(days=1)
    start, end = dt.datetime(day.year, day.month, day.day), dt.datetime(nxt.year, nxt.month, nxt.day)
    lots = read_table(spark, base, "lots").where(F.col("status") == "Active").select(
        F.lit(1).alias("a"), F.lit(0).alias("r"), F.lit(None).cast("string").alias("s"))
    rolls = read_table(spark, base, "fabric_rolls").where(F.col("status") == "Available").select(
        F.lit(0).alias("a"), F.lit(1).alias("r"), F.lit(None).cast("string").alias("s"))
    present = (_punches(spark, base).where((F.col("action") == "In") & in_window("ts", start, end))
               .select("staff").distinct()
               .select(F.lit(0).alias("a"), F.lit(0).alias("r"), F.col("staff").alias("s")))
    u = lots.unionByName(rolls).unionByName(present)
    return u.agg(F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("active_lots"),
                 F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("available_rolls"),
                 F.count("s").alias("staff_present"))


DASHBOARD_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM lots WHERE status = 'Active') AS active_lots,
  (SELECT count(*) FROM fabric_rolls WHERE status = 'Available') AS available_rolls,
  (SELECT count(DISTINCT staff) FROM punches WHERE action = 'In'
     AND CAST(ts AS DATE) = DATE '{REPORT_DAY.isoformat()}') AS staff_present
"""


def staff_by_role(spark: SparkSession, base: str, role: str = "Stitching Karigar") -> DataFrame:
    """Names of the staff holding ``role`` exactly, as entered."""
    return wf.staff_by_role(read_table(spark, base, "staff"), role)


STAFF_BY_ROLE_SQL = "SELECT name FROM staff WHERE role = 'Stitching Karigar'"


def merge_attendance_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Attendance of all files under ``archive``; days stored without a column for clocking out show '-' there."""
    return read_archive(spark, archive, {"out_time": "-"}).select("staff", "day", "in_time", "out_time")
