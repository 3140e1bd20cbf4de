"""Master list jobs: styles, pick lists and appends to masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bobbin.operators import masters, names
from bobbin.operators.accounts import sorted_names
from bobbin.plans.sql import WS, blank, trim
from bobbin.session import run_folder
from bobbin.sources.batches import GrowingTable
from bobbin.sources.tables import read_table, write_and_reload


def _styles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "styles")


def style_listing(spark: SparkSession, base: str) -> DataFrame:
    """Item name, code and colour of every style master row."""
    return masters.style_listing(_styles(spark, base))


STYLE_LISTING_SQL = "SELECT seq, item_name, item_code, color FROM styles"


def style_fabric_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per fabric entry of each style, trimmed."""
    return masters.style_fabric_rows(_styles(spark, base))


STYLE_FABRIC_ROWS_SQL = f"""
SELECT seq, CAST(generate_subscripts(fabrics, 1) AS INTEGER) AS pos, {trim('unnest(fabrics)')} AS fabric
FROM styles
"""


def item_names(spark: SparkSession, base: str) -> DataFrame:
    """Distinct item names of the style master, numbered in binary order."""
    return sorted_names(_styles(spark, base), "item_name")


ITEM_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY item_name) AS INTEGER) AS pos, item_name
FROM (SELECT DISTINCT item_name FROM styles WHERE item_name IS NOT NULL)
"""


def codes_by_item(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct style codes per item name."""
    return masters.children_sorted(_styles(spark, base), "item_name", "item_code", "codes")


CODES_BY_ITEM_SQL = """
SELECT item_name, coalesce(list_sort(list_distinct(list(item_code))), []) AS codes
FROM styles WHERE item_name IS NOT NULL GROUP BY item_name
"""


def colors_by_code(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct colours per style code."""
    return masters.children_sorted(_styles(spark, base), "item_code", "color", "colors")


COLORS_BY_CODE_SQL = """
SELECT item_code, coalesce(list_sort(list_distinct(list(color))), []) AS colors
FROM styles WHERE item_code IS NOT NULL GROUP BY item_code
"""


def item_fabric_options(spark: SparkSession, base: str) -> DataFrame:
    """Per style code, each fabric it needs with the colours of that fabric in stock."""
    return masters.item_fabric_options(_styles(spark, base), read_table(spark, base, "fabric_rolls"))


ITEM_FABRIC_OPTIONS_SQL = """
WITH f AS (SELECT item_code, arg_min(fabrics, seq) AS fabrics FROM styles GROUP BY item_code),
n AS (SELECT DISTINCT item_code, unnest(fabrics) AS fabric FROM f),
c AS (SELECT fabric_name, list_sort(list_distinct(list(color))) AS colors
      FROM fabric_rolls WHERE status = 'Available' GROUP BY fabric_name)
SELECT n.item_code, n.fabric, coalesce(c.colors, []) AS colors
FROM n LEFT JOIN c ON n.fabric = c.fabric_name
"""


def append_master_rows(table: GrowingTable, new_rows: DataFrame, batch: str) -> DataFrame:
    """Append ``new_rows`` to a master table without any duplicate check; returns the whole table."""
    table.append(new_rows, batch)
    return table.read()


def append_style_rows(spark: SparkSession, base: str, new_rows: DataFrame) -> DataFrame:
    """Append a batch of style rows to the style master under a fresh run folder."""
    styles = GrowingTable(spark, run_folder(spark, "append_master_rows") + "/styles").start(_styles(spark, base))
    return append_master_rows(styles, new_rows, "styles")


def unify_names(spark: SparkSession, base: str) -> DataFrame:
    """One spelling for each name; also writes the tables with the unified names."""
    folder = run_folder(spark, "unify_names")
    tables = {name: read_table(spark, base, name) for columns in names.NAME_COLUMNS.values() for name, _ in columns}
    found = write_and_reload(names.unify_names(tables), folder + "/names")
    for name, table in tables.items():
        names.with_unified_names(table, name, found).write.parquet(f"{folder}/{name}")
    return found


def _unify_names_sql() -> str:
    spellings = " UNION ALL ".join(f"SELECT '{kind}' AS kind, {column} AS spelling FROM {table}"
                                   for kind, columns in names.NAME_COLUMNS.items() for table, column in columns)
    return f"""
WITH s AS (SELECT kind, spelling, count(*) AS uses FROM ({spellings}) WHERE NOT {blank('spelling')} GROUP BY ALL),
t AS (SELECT *, regexp_replace({trim('spelling')}, '{WS}+', ' ', 'g') AS tidied FROM s),
n AS (SELECT kind, tidied, lower(tidied) AS same, sum(uses) AS n FROM t GROUP BY ALL),
b AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY kind, same ORDER BY n DESC, tidied) = 1)
SELECT t.kind, spelling, uses, b.tidied AS unified FROM t JOIN b ON t.kind = b.kind AND lower(t.tidied) = b.same
"""


UNIFY_NAMES_SQL = _unify_names_sql()
