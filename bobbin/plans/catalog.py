"""Catalog jobs: feed preparation, upload, deletes, patches, views and marketplace exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.operators import catalog as cat
from bobbin.operators import catalog_merge as merge
from bobbin.plans.sql import token, trim
from bobbin.session import run_folder
from bobbin.sources.csv import read_catalog_feed, write_csv_export
from bobbin.sources.tables import read_table, write_and_reload

FREE_NUMBERS_WANTED = 1000


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_products")


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_feed")


_CLASS = f"""CASE WHEN lower({trim('action')}) = 'delete' THEN 'delete'
  WHEN lower({trim('action')}) = 'update' THEN 'update' ELSE 'insert' END"""


def feed_row_actions(spark: SparkSession, base: str) -> DataFrame:
    """Action class of every feed row, and whether its SKU, image and group are present."""
    return cat.feed_row_actions(_feed(spark, base))


FEED_ROW_ACTIONS_SQL = f"""
SELECT feed_file, row_no, {_CLASS} AS action_class, {token('sku_code')} AS sku,
  ({token('image_link_1')}) IS NOT NULL AS has_image, {token('group_id')} AS group_id
FROM catalog_feed
"""


def feed_amounts_clean(spark: SparkSession, base: str) -> DataFrame:
    """Feed price, tax and stock cells as numbers."""
    return cat.feed_amounts_clean(_feed(spark, base))


def _amount_sql(c: str, p: int, s: int) -> str:
    t = trim(f"regexp_replace({c}, '[%,₹]', '', 'g')")
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,10)) AS DECIMAL({p},{s})) END, 0)::DECIMAL({p},{s})")


def _count_sql(c: str) -> str:
    t = trim(f"split_part(replace({c}, ',', ''), '.', 1)")
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END, 0)"


FEED_AMOUNTS_CLEAN_SQL = f"""
SELECT feed_file, row_no, {_amount_sql('mrp', 14, 2)} AS mrp,
  {_amount_sql('selling_price', 14, 2)} AS selling_price, {_amount_sql('gst_rate', 5, 2)} AS gst_rate,
  {_count_sql('stock')} AS stock
FROM catalog_feed
"""


def feed_variant_rows(spark: SparkSession, base: str) -> DataFrame:
    """Insert rows exploded into one row per listed size, with the SKU each would get."""
    return cat.feed_variant_rows(_feed(spark, base))


FEED_VARIANT_ROWS_SQL = f"""
WITH r AS (
  SELECT feed_file, row_no, {token('sku_code')} AS sku,
    list_filter(list_transform(string_split(coalesce(variation, ''), ','), lambda p: {trim('p')}), lambda p: p <> '') AS parts
  FROM catalog_feed WHERE {_CLASS} = 'insert'),
s AS (SELECT feed_file, row_no, sku, CASE WHEN len(parts) > 0 THEN parts ELSE ['Free'] END AS sizes FROM r),
x AS (SELECT feed_file, row_no, sku, CAST(len(sizes) AS INTEGER) AS size_count,
        CAST(generate_subscripts(sizes, 1) AS INTEGER) AS size_pos, unnest(sizes) AS size FROM s)
SELECT feed_file, row_no, size_pos, size, size_count,
  CASE WHEN sku IS NULL THEN NULL WHEN size_count = 1 THEN sku ELSE sku || '-' || size END AS variant_sku
FROM x
"""


def free_group_numbers(spark: SparkSession, base: str, k: int = FREE_NUMBERS_WANTED) -> DataFrame:
    """The k smallest group numbers (>= 101) no catalog row uses, for recycling."""
    return merge.free_group_numbers(_catalog(spark, base), k).select(
        F.col("rank").cast("int").alias("rank"), "group_number")


FREE_GROUP_NUMBERS_SQL = f"""
WITH used AS (SELECT DISTINCT sort_index AS n FROM catalog_products WHERE sort_index >= 101),
cand AS (SELECT range AS n FROM range(101, 101 + (SELECT count(*) FROM used) + {FREE_NUMBERS_WANTED}))
SELECT CAST(row_number() OVER (ORDER BY n) AS INTEGER) AS rank, n AS group_number
FROM cand WHERE n NOT IN (SELECT n FROM used)
QUALIFY rank <= {FREE_NUMBERS_WANTED}
"""


def catalog_delete(spark: SparkSession, base: str) -> DataFrame:
    """Apply only the delete rows; writes and returns the new catalog."""
    new = cat.catalog_delete(_catalog(spark, base), _feed(spark, base))
    return write_and_reload(new, run_folder(spark, "catalog_delete") + "/catalog_products")


CATALOG_DELETE_SQL = f"""
SELECT * FROM catalog_products
WHERE sku NOT IN (SELECT {token('sku_code')} FROM catalog_feed
                  WHERE {_CLASS} = 'delete' AND {token('sku_code')} IS NOT NULL)
"""


def catalog_patch(spark: SparkSession, base: str, as_of=merge.DEFAULT_AS_OF) -> DataFrame:
    """Apply only the update rows; writes and returns the new catalog."""
    new = cat.catalog_patch(_catalog(spark, base), _feed(spark, base), as_of)
    return write_and_reload(new, run_folder(spark, "catalog_patch") + "/catalog_products")


def _patch_sql() -> str:
    def last(field: str, value: str) -> str:
        return (f"arg_max({value}, CASE WHEN {field} IS NOT NULL AND {trim(field)} <> '' "
                f"THEN (feed_file, row_no) END) AS p_{field}")
    fields = [last(f, f) for f in cat.PATCH_TEXT]
    fields += [last(f, _amount_sql(f, p, s)) for f, (p, s) in cat.PATCH_AMOUNTS.items()]
    fields += [last("stock", _count_sql("stock"))]
    sel = []
    for c in cat.CATALOG_COLUMNS:
        if c in cat.PATCH_TEXT or c in cat.PATCH_AMOUNTS or c == "stock":
            sel.append(f"coalesce(p.p_{c}, c.{c}) AS {c}")
        elif c == "last_updated":
            sel.append(f"CASE WHEN p.sku IS NOT NULL THEN TIMESTAMP '{merge.DEFAULT_AS_OF}' "
                       f"ELSE c.last_updated END AS last_updated")
        else:
            sel.append(f"c.{c}")
    return f"""
WITH u AS (SELECT *, {token('sku_code')} AS sku FROM catalog_feed WHERE {_CLASS} = 'update'),
p AS (SELECT sku, {', '.join(fields)} FROM u WHERE sku IS NOT NULL GROUP BY sku)
SELECT {', '.join(sel)} FROM catalog_products c LEFT JOIN p ON c.sku = p.sku
"""


CATALOG_PATCH_SQL = _patch_sql()


def catalog_view(spark: SparkSession, base: str) -> DataFrame:
    """The browse view of the catalog."""
    return cat.catalog_view(_catalog(spark, base))


CATALOG_VIEW_SQL = """
SELECT image_link_1 AS "Image", sku AS "SKU", product_name AS "Product", variation AS "Size",
  color AS "Color", mrp AS "MRP", selling_price AS "SP", group_id AS "Group" FROM catalog_products
"""


def _export(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a UTF-8 CSV under a run folder and return the frame."""
    write_csv_export(df, run_folder(spark, name) + f"/{name}.csv")
    return df


def catalog_edit_export(spark: SparkSession, base: str) -> DataFrame:
    """The whole catalog behind a blank Action column, written as CSV for re-upload."""
    return _export(spark, cat.catalog_edit_export(_catalog(spark, base)), "catalog_edit_export")


CATALOG_EDIT_EXPORT_SQL = """SELECT '' AS "Action", * FROM catalog_products"""


def export_flipkart(spark: SparkSession, base: str) -> DataFrame:
    """Six-column marketplace listing, written as CSV."""
    return _export(spark, cat.export_flipkart(_catalog(spark, base)), "export_flipkart")


EXPORT_FLIPKART_SQL = """
SELECT sku AS "Seller_SKU", group_id AS "Group_ID", mrp AS "MRP", selling_price AS "Your_Selling_Price",
  stock AS "Stock", image_link_1 AS "Main_Img_URL" FROM catalog_products
"""


def export_amazon(spark: SparkSession, base: str) -> DataFrame:
    """Five-column marketplace listing, written as CSV."""
    return _export(spark, cat.export_amazon(_catalog(spark, base)), "export_amazon")


EXPORT_AMAZON_SQL = """
SELECT sku AS item_sku, product_name AS item_name, selling_price AS standard_price, stock AS quantity,
  image_link_1 AS main_image_url FROM catalog_products
"""


def export_generic(spark: SparkSession, base: str) -> DataFrame:
    """Every stored column for any other marketplace, written as CSV."""
    return _export(spark, cat.export_generic(_catalog(spark, base)), "export_generic")


EXPORT_GENERIC_SQL = "SELECT * FROM catalog_products"


def export_meesho(spark: SparkSession, base: str) -> DataFrame:
    """The 31-column listing of the first marketplace format, written as CSV."""
    return _export(spark, cat.export_meesho(_catalog(spark, base)), "export_meesho")


def _meesho_sql() -> str:
    maker = cat.MakerProfile()
    constants = {"Country Origin": maker.country_origin, "Manufacturer Name": maker.manufacturer_name,
                 "Manufacturer Address": maker.manufacturer_address,
                 "Manufacturer Pin Code": maker.manufacturer_pincode}
    cols = [f'{src} AS "{head}"' if src else f"'{constants[head]}' AS \"{head}\""
            for head, src in cat.MEESHO_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM catalog_products"


EXPORT_MEESHO_SQL = _meesho_sql()


# ---------------------------------------------------------------- the ordered upload

def run_catalog_upload(spark: SparkSession, base: str, out_dir: str,
                       as_of=merge.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Apply every feed in order to the catalog and write the results under ``out_dir``.

    Writes the new catalog, the per-row and per-variant outcomes, the error report, the
    success summary, the group allocations and the SKU collisions; returns them as read back.
    """
    res = merge.catalog_merge(_catalog(spark, base), _feed(spark, base), as_of=as_of)
    outcomes = write_and_reload(res.outcomes, out_dir + "/outcomes")
    out = {
        "catalog": write_and_reload(res.catalog, out_dir + "/catalog_products"),
        "outcomes": outcomes,
        "errors": write_and_reload(merge.error_report(outcomes), out_dir + "/errors"),
        "summary": write_and_reload(merge.upload_summary(outcomes), out_dir + "/summary"),
        "allocations": write_and_reload(res.allocations, out_dir + "/allocations"),
        "collisions": write_and_reload(merge.sku_collisions(outcomes), out_dir + "/collisions"),
    }
    return out


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    return merge.catalog_merge(_catalog(spark, base), _feed(spark, base)).outcomes


def run_csv_upload(spark: SparkSession, catalog: DataFrame, csv_paths: str | list[str], out_dir: str,
                   as_of=merge.DEFAULT_AS_OF, maker: cat.MakerProfile = cat.MakerProfile()) -> dict[str, DataFrame]:
    """Apply uploaded feed CSV files (in path, then row order) to ``catalog``.

    Accepts the upload template and re-uploaded edit exports alike (``sku``, ``category`` and
    ``description`` headers are read as their feed columns).  Writes the new catalog, the outcome of every row and
    the failed ones with their reason under ``out_dir`` and returns them as written.
    """
    res = merge.catalog_merge(catalog, read_catalog_feed(spark, csv_paths), as_of=as_of, maker=maker)
    outcomes = write_and_reload(res.outcomes, out_dir + "/outcomes")
    return {
        "catalog": write_and_reload(res.catalog, out_dir + "/catalog_products"),
        "outcomes": outcomes,
        "errors": write_and_reload(merge.error_report(outcomes), out_dir + "/errors"),
        "summary": write_and_reload(merge.upload_summary(outcomes), out_dir + "/summary"),
    }


def catalog_upload(spark: SparkSession, base: str) -> DataFrame:
    """The new catalog after applying all feeds in order; also written, with the upload's reports."""
    return run_catalog_upload(spark, base, run_folder(spark, "catalog_upload"))["catalog"]


def upload_error_report(spark: SparkSession, base: str) -> DataFrame:
    """Each failed feed row or variant with its error."""
    return merge.error_report(_outcomes(spark, base))


def upload_summary(spark: SparkSession, base: str) -> DataFrame:
    """Successes per feed file: deletes, updates and inserted variants."""
    return merge.upload_summary(_outcomes(spark, base))


def allocate_group_ids(spark: SparkSession, base: str) -> DataFrame:
    """The recycled group number each accepted insert without a group received."""
    return merge.catalog_merge(_catalog(spark, base), _feed(spark, base)).allocations


def upload_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every feed row and attempted variant: deleted, updated, accepted,
    inserted or error, with the SKU, group and error text."""
    return _outcomes(spark, base)


def detect_sku_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Variants rejected because the generated SKU already existed."""
    return merge.sku_collisions(_outcomes(spark, base))
