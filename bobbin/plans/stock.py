"""Stock jobs: fabric rolls, roll picking and accessory balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bobbin.operators import stock
from bobbin.operators.accounts import sorted_names
from bobbin.session import run_folder
from bobbin.sources.tables import read_table, write_and_reload


def _rolls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fabric_rolls")


def fabric_stock_summary(spark: SparkSession, base: str) -> DataFrame:
    """Available fabric weight and roll count per fabric and colour."""
    return stock.fabric_stock_summary(_rolls(spark, base))


FABRIC_STOCK_SUMMARY_SQL = """
SELECT fabric_name, color, CAST(sum(quantity) AS DECIMAL(24,3)) AS total_qty, count(*) AS roll_count
FROM fabric_rolls WHERE status = 'Available' GROUP BY ALL
"""


def available_rolls(spark: SparkSession, base: str) -> DataFrame:
    """Every Available roll, for picking into lots."""
    return stock.available_rolls(_rolls(spark, base))


AVAILABLE_ROLLS_SQL = """
SELECT roll_id, fabric_name, color, roll_no, quantity FROM fabric_rolls WHERE status = 'Available'
"""


def consume_rolls(spark: SparkSession, base: str) -> DataFrame:
    """Rolls listed by any lot marked Consumed; writes and returns the new roll table."""
    new = stock.consume_rolls(_rolls(spark, base), read_table(spark, base, "lots"))
    return write_and_reload(new, run_folder(spark, "consume_rolls") + "/fabric_rolls")


CONSUME_ROLLS_SQL = """
SELECT roll_id, fabric_name, color, batch_id, roll_no, quantity, uom, supplier, bill_no,
  CASE WHEN roll_id IN (SELECT unnest(consumed_rolls) FROM lots) THEN 'Consumed' ELSE status END AS status,
  date_added FROM fabric_rolls
"""


def fabric_use_by_style(spark: SparkSession, base: str) -> DataFrame:
    """Fabric used per style code and fabric, in total and per piece cut, for costing."""
    return stock.fabric_use_by_style(read_table(spark, base, "lots"), _rolls(spark, base))


FABRIC_USE_BY_STYLE_SQL = """
WITH listed AS (SELECT seq, item_code, total_qty, date_created, unnest(consumed_rolls) AS roll_id FROM lots),
owner AS (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY roll_id ORDER BY date_created, seq) = 1),
used AS (SELECT o.*, r.fabric_name, r.quantity FROM owner o JOIN fabric_rolls r USING (roll_id)),
cut AS (SELECT item_code, fabric_name, sum(total_qty) AS pieces
        FROM (SELECT DISTINCT item_code, fabric_name, seq, total_qty FROM used) GROUP BY ALL)
SELECT item_code, fabric_name, count(*) AS rolls, CAST(sum(quantity) AS DECIMAL(28,3)) AS quantity,
  CAST(any_value(pieces) AS BIGINT) AS pieces,
  CAST(sum(quantity) AS DOUBLE) / nullif(any_value(pieces), 0) AS per_piece
FROM used JOIN cut USING (item_code, fabric_name) GROUP BY ALL
"""


def _moves(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accessory_moves")


def apply_accessory_moves(spark: SparkSession, base: str) -> DataFrame:
    """Accessory balance per name after all moves; writes and returns the stock table."""
    bal = stock.accessory_balances(_moves(spark, base))
    return write_and_reload(bal, run_folder(spark, "apply_accessory_moves") + "/accessories")


APPLY_ACCESSORY_MOVES_SQL = """
SELECT name,
  CAST(sum(CASE WHEN type = 'Inward' THEN coalesce(qty, 0) ELSE -coalesce(qty, 0) END) AS DECIMAL(28,3)) AS quantity,
  arg_max(uom, CASE WHEN uom IS NOT NULL THEN seq END) AS uom
FROM accessory_moves GROUP BY name
"""


def accessory_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accessory names, numbered in binary order."""
    return sorted_names(_moves(spark, base), "name")


ACCESSORY_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS pos, name
FROM (SELECT DISTINCT name FROM accessory_moves WHERE name IS NOT NULL)
"""


def resolve_roll_picks(spark: SparkSession, base: str) -> DataFrame:
    """Roll ids per lot form for its picked labels '<roll_no> (<weight>kg)'."""
    return stock.resolve_roll_picks(_rolls(spark, base), read_table(spark, base, "roll_picks"))


RESOLVE_ROLL_PICKS_SQL = """
WITH p AS (SELECT form_id, fabric_name, color, unnest(labels) AS label FROM roll_picks),
r AS (SELECT *, roll_no || ' (' || regexp_replace(CAST(quantity AS VARCHAR), '(\\.\\d+?)0+$', '\\1') || 'kg)' AS label
  FROM fabric_rolls WHERE status = 'Available')
SELECT f.form_id, coalesce(m.ids, []) AS roll_ids FROM (SELECT DISTINCT form_id FROM roll_picks) f LEFT JOIN (
  SELECT form_id, list_sort(list(DISTINCT roll_id)) AS ids
  FROM p JOIN r USING (fabric_name, color, label) GROUP BY form_id) m ON f.form_id = m.form_id
"""
