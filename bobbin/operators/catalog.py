"""Product catalog: upload feed preparation, deletes, patches, views and exports.

The catalog holds one row per size variant.  Upload feeds are spreadsheets whose rows carry an
action (delete, update, or anything else for insert), a SKU, images, a comma list of sizes and
number cells written by hand.  Feed order is ascending ``feed_file`` then ``row_no``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bobbin.functions.dates import wall_clock
from bobbin.functions.numbers import clean_amount, clean_count
from bobbin.functions.text import filled, present_token, trim_ws

DELETE = "delete"
UPDATE = "update"
INSERT = "insert"

# Stored catalog columns, in table order.
CATALOG_COLUMNS = [
    "sku", "group_id", "sort_index", "product_name", "image_link_1", "image_link_2", "image_link_3",
    "image_link_4", "color", "variation", "gst_rate", "hsn", "product_weight", "fabric", "category",
    "ideal_for", "kids_weight", "brand_name", "description", "length", "fit_type", "neck_type",
    "occasion", "pattern", "sleeve_length", "pack_of", "mrp", "selling_price", "stock",
    "country_origin", "manufacturer_name", "manufacturer_address", "manufacturer_pincode",
    "last_updated",
]

# The 29 feed columns after header normalisation, in template order.
FEED_COLUMNS = [
    "action", "image_link_1", "image_link_2", "image_link_3", "image_link_4", "sku_code",
    "product_name", "color", "variation", "mrp", "selling_price", "stock", "gst_rate", "hsn",
    "product_weight", "fabric", "categories", "ideal_for", "kids_weight", "brand_name", "group_id",
    "product_description", "length", "fit_type", "neck_type", "occasion", "pattern",
    "sleeve_length", "pack_of",
]

# Fields an update row may overwrite, and how each feed cell is read.
PATCH_TEXT = ["product_name", "image_link_1", "variation", "color", "fabric", "hsn"]
PATCH_AMOUNTS = {"mrp": (14, 2), "selling_price": (14, 2), "gst_rate": (5, 2)}
PATCH_COUNTS = ["stock"]

FEED_ORDER = ["feed_file", "row_no"]


@dataclass(frozen=True)
class MakerProfile:
    """Constants stamped on every new product: brand default and the maker's details."""
    brand_name: str = "House Label"
    country_origin: str = "India"
    manufacturer_name: str = "Maker Name"
    manufacturer_address: str = "Maker Address"
    manufacturer_pincode: str = "000000"
    category: str = "Apparel"
    pack_of: str = "1"


def action_class(c: Column | str = "action") -> Column:
    a = F.lower(trim_ws(c))
    return F.when(a == DELETE, DELETE).when(a == UPDATE, UPDATE).otherwise(INSERT)


def feed_row_actions(feed: DataFrame) -> DataFrame:
    """Action class, SKU, image presence and group of every feed row."""
    return feed.select(
        "feed_file", "row_no",
        action_class().alias("action_class"),
        present_token("sku_code").alias("sku"),
        present_token("image_link_1").isNotNull().alias("has_image"),
        present_token("group_id").alias("group_id"),
    )


def feed_amounts_clean(feed: DataFrame) -> DataFrame:
    """Price, tax and stock cells as numbers; invalid text gives zero."""
    return feed.select(
        "feed_file", "row_no",
        clean_amount("mrp", 14, 2).alias("mrp"),
        clean_amount("selling_price", 14, 2).alias("selling_price"),
        clean_amount("gst_rate", 5, 2).alias("gst_rate"),
        clean_count("stock").alias("stock"),
    )


def size_list(c: Column | str = "variation") -> Column:
    """Comma list of sizes, trimmed, blanks dropped, repeats and order kept; none -> ['Free']."""
    parts = F.filter(F.transform(F.split(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")), ","),
                                 lambda p: trim_ws(p)), lambda p: p != "")
    return F.when(F.size(parts) > 0, parts).otherwise(F.array(F.lit("Free")))


def variant_sku(sku: Column, size: Column, size_count: Column) -> Column:
    return F.when(size_count == 1, sku).otherwise(F.concat(sku, F.lit("-"), size))


def feed_variant_rows(feed: DataFrame) -> DataFrame:
    """Insert-class feed rows exploded into one row per listed size."""
    ins = feed.where(action_class() == INSERT).select(
        "feed_file", "row_no", present_token("sku_code").alias("sku"), size_list().alias("sizes"))
    x = ins.select("feed_file", "row_no", "sku", F.size("sizes").cast("int").alias("size_count"),
                   F.posexplode("sizes").alias("p", "size"))
    return x.select(
        "feed_file", "row_no", (F.col("p") + 1).cast("int").alias("size_pos"), "size", "size_count",
        variant_sku(F.col("sku"), F.col("size"), F.col("size_count")).alias("variant_sku"))


def delete_skus(feed: DataFrame) -> DataFrame:
    return (feed.where(action_class() == DELETE).select(present_token("sku_code").alias("sku"))
            .where(F.col("sku").isNotNull()).distinct())


def catalog_delete(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog without every row whose SKU a delete row names exactly (no cascade)."""
    return catalog.join(delete_skus(feed), "sku", "left_anti").select(*CATALOG_COLUMNS)


def patch_values(updates: DataFrame, order: Column) -> DataFrame:
    """Per SKU, the last non-blank value of each patchable field in ``order``.

    ``updates`` holds update rows with a ``sku`` column and the raw feed cells.  Each field is a
    ``max_by`` whose ordering key is null for blank cells, so blanks never win; the partial
    aggregate runs before the shuffle, so a SKU updated very often stays cheap.
    """
    aggs = []
    for f in PATCH_TEXT:
        aggs.append(F.max_by(F.col(f), F.when(filled(f), order)).alias(f))
    for f, (p, s) in PATCH_AMOUNTS.items():
        aggs.append(F.max_by(clean_amount(f, p, s), F.when(filled(f), order)).alias(f))
    for f in PATCH_COUNTS:
        aggs.append(F.max_by(clean_count(f), F.when(filled(f), order)).alias(f))
    aggs.append(F.count(F.lit(1)).alias("_patches"))
    return updates.groupBy("sku").agg(*aggs)


def apply_patches(catalog: DataFrame, patches: DataFrame, as_of) -> DataFrame:
    """Overwrite patched fields of every row of a patched SKU; set last_updated to ``as_of``."""
    fields = PATCH_TEXT + list(PATCH_AMOUNTS) + PATCH_COUNTS
    p = patches.select(F.col("sku").alias("_psku"), *[F.col(f).alias(f"_p_{f}") for f in fields],
                       F.lit(True).alias("_hit"))
    # Patches grow with the feed: too many for a broadcast, which goes through the driver.
    x = catalog.join(p.hint("merge"), catalog["sku"] == p["_psku"], "left")
    cols = []
    for c in CATALOG_COLUMNS:
        if c in fields:
            cols.append(F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c))
        elif c == "last_updated":
            cols.append(F.when(F.col("_hit"), wall_clock(as_of))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return x.select(*cols)


def catalog_patch(catalog: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """Apply only the update rows of the feeds, last non-blank value per field winning."""
    ups = feed.where(action_class() == UPDATE).withColumn("sku", present_token("sku_code")).where(
        F.col("sku").isNotNull())
    order = F.struct("feed_file", "row_no")
    return apply_patches(catalog, patch_values(ups, order), as_of)


# ---------------------------------------------------------------- views and exports

def catalog_view(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("image_link_1").alias("Image"), F.col("sku").alias("SKU"),
        F.col("product_name").alias("Product"), F.col("variation").alias("Size"),
        F.col("color").alias("Color"), F.col("mrp").alias("MRP"),
        F.col("selling_price").alias("SP"), F.col("group_id").alias("Group"))


def catalog_edit_export(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.lit("").alias("Action"), *CATALOG_COLUMNS)


def export_flipkart(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("sku").alias("Seller_SKU"), F.col("group_id").alias("Group_ID"),
        F.col("mrp").alias("MRP"), F.col("selling_price").alias("Your_Selling_Price"),
        F.col("stock").alias("Stock"), F.col("image_link_1").alias("Main_Img_URL"))


def export_amazon(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("sku").alias("item_sku"), F.col("product_name").alias("item_name"),
        F.col("selling_price").alias("standard_price"), F.col("stock").alias("quantity"),
        F.col("image_link_1").alias("main_image_url"))


# Column headers of the first marketplace format, in its template order, with the catalog
# column each is filled from (None: a maker constant).
MEESHO_COLUMNS = [
    ("Image Link 1", "image_link_1"), ("Image Link 2", "image_link_2"),
    ("Image Link 3", "image_link_3"), ("Image Link 4", "image_link_4"),
    ("Sku Code", "sku"), ("Product Name", "product_name"), ("Color", "color"),
    ("Variation", "variation"), ("GST Rate", "gst_rate"), ("HSN", "hsn"),
    ("Product Weight", "product_weight"), ("Fabric", "fabric"), ("Categories", "category"),
    ("Ideal For", "ideal_for"), ("Kids Weight", "kids_weight"), ("Brand Name", "brand_name"),
    ("Group Id", "group_id"), ("Product Description", "description"), ("Length", "length"),
    ("Fit Type", "fit_type"), ("Neck Type", "neck_type"), ("Occasion", "occasion"),
    ("Pattern", "pattern"), ("Sleeve Length", "sleeve_length"), ("Pack Of", "pack_of"),
    ("Country Origin", None), ("Manufacturer Name", None), ("Manufacturer Address", None),
    ("Manufacturer Pin Code", None), ("MRP", "mrp"), ("Selling Price", "selling_price"),
]


def export_meesho(catalog: DataFrame, maker: MakerProfile = MakerProfile()) -> DataFrame:
    """The 31-column listing of the first marketplace format (no stock column)."""
    constants = {
        "Country Origin": maker.country_origin, "Manufacturer Name": maker.manufacturer_name,
        "Manufacturer Address": maker.manufacturer_address,
        "Manufacturer Pin Code": maker.manufacturer_pincode,
    }
    return catalog.select(*[
        (F.col(src) if src else F.lit(constants[head])).alias(head) for head, src in MEESHO_COLUMNS])


def export_generic(catalog: DataFrame) -> DataFrame:
    """Every stored column, for any other marketplace."""
    return catalog.select(*CATALOG_COLUMNS)


def conform_catalog(catalog: DataFrame) -> DataFrame:
    """A catalog stored with fewer columns in the present layout; absent columns hold empty text."""
    return catalog.select(*(F.col(c) if c in catalog.columns else F.lit("").alias(c) for c in CATALOG_COLUMNS))
