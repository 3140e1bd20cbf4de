"""Ordered catalog upload: deletes, patches, inserts with size explosion and recycled groups.

Feed rows are applied in order (``feed_file``, then ``row_no``), and each row sees the effect of all rows before it:

* a delete removes the SKU if it exists, else fails ("not found");
* an update patches the SKU's ten editable fields if it exists, else fails;
* any other action inserts: it fails if its SKU already exists (duplicate) or it has no image;
  otherwise it takes its group (the one given, or the lowest free number as ``DRC<n>``) and inserts
  one product per listed size, each failing if that generated SKU already exists.

A number is free when no product has it, so a delete frees it at once; a number that an insert took stays taken for the
rest of its sheet, even if all its sizes failed.

Doing that row by row does not scale.  Here every row becomes events keyed by SKU, ordered by
(row, size position).  After an insert attempt the SKU exists (it was inserted, or it collided
with an existing one); after a delete it does not; other events change nothing.  So whether a
SKU exists just before an event is the last insert/delete state among earlier events on that
SKU, else whether the old catalog holds it: an ordered scan per SKU.

Two things cross SKUs: a row's duplicate check reads its own SKU while its variants write ``<sku>-<size>``, and
generated SKUs depend on the group numbers taken.  Both only look backwards in feed order, so the upload is solved by
iterating: guess which insert rows pass and their numbers, derive the events, work both out again, and stop when
nothing changes.  Each round fixes at least the next row whose inputs were all settled, so the rounds end; in practice
a few suffice.
"""

from __future__ import annotations

import datetime as dt
import heapq
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bobbin.functions.dates import wall_clock
from bobbin.functions.numbers import clean_amount, clean_count
from bobbin.functions.text import filled, present_token
from bobbin.operators import catalog as cat
from bobbin.operators.sequence import number_rows, previous_state
from bobbin.session import ensure_checkpoint_dir, shuffle_partitions

FIRST_GROUP_NUMBER = 101
GROUP_PREFIX = "DRC"

# Error texts of the upload report.
ERR_DELETE = "Cannot Delete: SKU not found"
ERR_UPDATE = "Cannot Update: SKU not found"
ERR_DUPLICATE = "Duplicate Product. Use 'Update' in Action column to modify."
ERR_IMAGE = "Image Link 1 is Mandatory"
ERR_COLLISION = "Generated SKU already exists"
NEW_SKU_LABEL = "New"

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)

# Row numbers of one feed file stay below this bound; larger ones are an error.
ROWS_PER_FILE = 1 << 40
# SKU scans are cut into blocks of so many sheet rows, group numbers are dealt in blocks of at least so many.
ROWS_PER_SCAN = 1 << 12
NUMBERS_PER_BLOCK = 1 << 16
# A scan is cut only where a SKU has more events than this.
EVENTS_PER_SCAN = 1 << 20


def used_group_numbers(catalog: DataFrame) -> DataFrame:
    """Distinct group numbers (sort_index >= 101) in use by catalog rows, as ``id``."""
    return (catalog.select(F.col("sort_index").alias("id"))
            .where(F.col("id") >= FIRST_GROUP_NUMBER).distinct())


def free_group_numbers(catalog: DataFrame, k: int, used: DataFrame | None = None) -> DataFrame:
    """The ``k`` smallest integers >= 101 that no catalog row uses as sort_index, ranked.

    ``used`` (column ``id``) replaces the catalog's numbers when given.  Only numbers below
    101 + (numbers in use) + k can be among the answers, so a range of that length minus the
    used set holds all of them; ranks come from a gap-free numbering.
    """
    spark = catalog.sparkSession
    used = used_group_numbers(catalog) if used is None else used.select("id").distinct()
    n_used = used.count()
    span = spark.range(FIRST_GROUP_NUMBER, FIRST_GROUP_NUMBER + n_used + k,
                       numPartitions=max(1, shuffle_partitions(spark)))
    free = span.join(used, "id", "left_anti")
    ranked = number_rows(free, ["id"], "rank")
    return ranked.where(F.col("rank") <= k).select("rank", F.col("id").alias("group_number"))


@dataclass
class UploadResult:
    """What one upload produces."""
    catalog: DataFrame      # the new catalog
    outcomes: DataFrame     # one row per feed row and per attempted variant
    allocations: DataFrame  # feed rows that took a recycled group number
    rounds: int             # iterations the solve needed


def _feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with their parsed fields and ``i``, a bigint that sorts like (feed_file, row_no).

    Files are numbered by a window over the distinct file names (one row per uploaded file,
    a small table), and ``i`` packs the file number above the row number.
    """
    rows = feed.dropDuplicates(cat.FEED_ORDER)
    files = rows.select("feed_file").distinct()
    files = files.select("feed_file", F.row_number().over(Window.orderBy("feed_file")).alias("_file_no"))
    rows = rows.join(F.broadcast(files), "feed_file")
    return rows.select(
        "*",
        (F.col("_file_no").cast("bigint") * F.lit(ROWS_PER_FILE) + F.when(F.col("row_no") < ROWS_PER_FILE, F.col("row_no"))
         .otherwise(F.raise_error(F.lit("a sheet row number is too large")).cast("bigint"))).alias("i"),
        cat.action_class().alias("cls"),
        present_token("sku_code").alias("sku"),
        present_token("image_link_1").isNotNull().alias("has_image"),
        present_token("group_id").alias("given_group"),
        cat.size_list().alias("sizes"),
    ).withColumn("size_count", F.size("sizes")).drop("_file_no")


def _shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join by shuffles: a table that grows with the feed must not go through the driver as a broadcast."""
    return df.hint("merge")


def _group() -> Column:
    """The group of an insert: the one given, or the number it took."""
    return F.coalesce(F.col("given_group"), F.concat(F.lit(GROUP_PREFIX), F.col("group_number").cast("string")))


def _variants(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Insert attempts of accepted rows, one per size, with the SKU each would get."""
    a = rows.join(_shuffled(accepted.where("accepted").drop("accepted")), "i")
    x = a.select("i", "sku", "size_count", "group_number", _group().alias("group_id"),
                 F.posexplode("sizes").alias("p", "size"))
    vsku = F.when(F.col("sku").isNotNull(), cat.variant_sku(F.col("sku"), F.col("size"), F.col("size_count"))) \
        .otherwise(F.concat(F.col("group_id"), F.lit("-"), F.col("size")))
    return x.select("i", (F.col("p") + 1).cast("int").alias("sub"), "group_number", vsku.alias("key"))


def _existence(rows: DataFrame, variants: DataFrame, catalog_skus: DataFrame, period: Column | None) -> DataFrame:
    """All keyed events with whether their SKU exists just before them and why."""
    row_events = rows.where(F.col("sku").isNotNull()).select(
        "i", F.lit(0).alias("sub"), F.col("sku").alias("key"),
        F.when(F.col("cls") == cat.DELETE, "D").when(F.col("cls") == cat.UPDATE, "U")
        .otherwise("C").alias("kind"))
    ins = variants.select("i", "sub", "key", F.lit("I").alias("kind"), "group_number")
    # The catalog's SKUs come before all rows.
    stored = catalog_skus.select(F.lit(0).cast("long").alias("i"), F.lit(0).alias("sub"), "key", F.lit("K").alias("kind"))
    ev = row_events.unionByName(ins, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)
    setter = F.when(F.col("kind").isin("I", "D", "K"), F.col("kind"))
    ev = previous_state(ev, ["key"], ["i", "sub"], setter, "before", period=period).where("kind <> 'K'")
    return ev.select(
        "i", "sub", "key", "kind", "group_number",
        F.coalesce(F.col("before") != "D", F.lit(False)).alias("exists"),
        F.when(F.col("before") == "K", "catalog").when(F.col("before").isNotNull(), "upload").alias("found_in"))


def _scan_block(rows: DataFrame) -> Column | None:
    """The blocks of sheet rows that cut the scans, or None where no SKU has so many events that one task should not take them.

    A row's events name its own SKU and, for an insert, that SKU or its group with each size.  A group number that a row
    takes is not taken again within the sheet, so the SKUs made from it get few events beside those that name them.
    """
    sizes = F.when((F.col("cls") == cat.INSERT) & F.col("has_image"), F.size("sizes")).otherwise(0)
    named = rows.groupBy(F.coalesce("sku", "given_group").alias("name")).agg(F.sum(sizes + 1).alias("events"))
    crowded = not named.where(F.col("name").isNotNull() & (F.col("events") > EVENTS_PER_SCAN)).isEmpty()
    return F.expr(f"i div {ROWS_PER_SCAN}") if crowded else None


def _acceptance(rows: DataFrame, ev: DataFrame) -> DataFrame:
    dup = ev.where(F.col("kind") == "C").select("i", F.col("exists").alias("dup"))
    ins = rows.where(F.col("cls") == cat.INSERT).select("i", "given_group", "has_image")
    ok = F.coalesce(~F.col("dup"), F.lit(True)) & F.col("has_image")
    return ins.join(_shuffled(dup), "i", "left").select("i", "given_group", ok.alias("accepted"))


def _by_row(df: DataFrame, n: int) -> DataFrame:
    """Hash-partition on ``i`` and checkpoint, so every later join on ``i`` between checkpointed
    frames is co-partitioned and moves no data."""
    return df.repartition(n, "i").checkpoint()


# ---------------------------------------------------------------- group numbers

def _stored_numbers(catalog: DataFrame, deletes: DataFrame) -> DataFrame:
    """Group numbers of catalog rows and, once feed rows delete all of a number's rows, since when it is free."""
    first = deletes.groupBy(F.col("key").alias("sku")).agg(F.min("i").alias("gone"))
    held = catalog.where(F.col("sort_index") >= FIRST_GROUP_NUMBER).select(F.col("sort_index").alias("number"), "sku")
    return held.join(_shuffled(first), "sku", "left").groupBy("number").agg(
        F.when(F.count("gone") == F.count(F.lit(1)), F.max("gone")).alias("since"))


def _released(ev: DataFrame, deletes: DataFrame, period: Column | None) -> DataFrame:
    """Inserts whose number gets free again, and from which row on: no product has it and their sheet has ended."""
    taken = ev.where((F.col("kind") == "I") & F.col("group_number").isNotNull()).select(
        "i", "sub", "key", "group_number", (~F.col("exists")).alias("inserted"))
    may_go = taken.join(_shuffled(deletes.select("key").distinct()), "key", "left_semi")
    passes = may_go.unionByName(deletes.select("i", "key", F.lit(0).alias("sub")), allowMissingColumns=True)
    gone = previous_state(passes, ["key"], ["i", "sub"], F.when(F.col("inserted").isNull(), F.col("i")), "gone",
                          period=period, latest_first=True).where("inserted").select("i", "sub", "gone")
    sheet_end = (F.expr(f"i div {ROWS_PER_FILE}") + 1) * ROWS_PER_FILE
    return taken.join(_shuffled(gone), ["i", "sub"], "left").groupBy("i", "group_number").agg(
        F.bool_or(F.col("inserted") & F.col("gone").isNull()).alias("stays"), F.max("gone").alias("gone")).where(
        "NOT stays").select("i", F.greatest("gone", sheet_end).alias("again"), F.col("group_number").alias("number"))


def _deal(events: pa.Table) -> pa.Table:
    """Give each insert the lowest number free at its row; rows without a number are inserts."""
    free, later, dealt = [], [], []
    for i, number, again in zip(*(c.to_pylist() for c in events.select(["i", "number", "again"]).sort_by(
            [("i", "ascending"), ("number", "ascending")]).columns)):
        if number is not None:
            heapq.heappush(free, number)
            continue
        while later and later[0][0] < i:
            heapq.heappush(free, heapq.heappop(later)[1])
        if free:  # always, once the blocks are settled
            dealt.append((i, heapq.heappop(free)))
            if again is not None:
                heapq.heappush(later, (again, dealt[-1][1]))
    rows, numbers = zip(*dealt) if dealt else ((), ())
    return pa.table({"i": pa.array(rows, pa.int64()), "group_number": pa.array(numbers, pa.int64())})


def deal_numbers(inserts: DataFrame, free: DataFrame, top: int, block: int | None = None) -> DataFrame:
    """i and group_number: each insert, in order, takes the lowest number free just before it.

    ``free`` holds number (up to ``top``) and since, the row from which it is free.  ``inserts`` holds i and, where the
    number it takes gets free again, again (from which row) and number (the last one known, which tells the block).
    Numbers are dealt block by block in parallel.  Blocks up to a bound serve an insert unless there the numbers freed
    so far, less the inserts so far, fall to a new low; the first bound that serves it names its block.  As each bound
    looks at all inserts, ``block`` grows by default with the root of ``top``, and so does the number of bounds.
    """
    block = block or max(NUMBERS_PER_BLOCK, math.isqrt(NUMBERS_PER_BLOCK * top))
    last = top // block
    block_of = F.expr(f"number div {block}").alias("block")
    free = free.select(F.col("since").alias("i"), "number", block_of)
    if last:
        bounds = lambda first: F.explode(F.sequence(first, F.lit(last).cast("long"))).alias("bound")
        freed = free.select("i", "block").unionByName(inserts.where("again IS NOT NULL").select(F.col("again").alias("i"), block_of))
        steps = inserts.select("i", F.lit(-1).alias("step"), bounds(F.lit(0).cast("long"))).unionByName(
            freed.select("i", F.lit(1).alias("step"), bounds(F.col("block"))))
        order = Window.partitionBy("bound").orderBy("i", F.desc("step"))
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        steps = steps.withColumn("left", F.sum("step").over(so_far))
        steps = steps.withColumn("low", F.least(F.lit(0), F.min("left").over(before)))
        served = steps.where("step < 0 AND left >= low").groupBy("i").agg(F.min("bound").alias("block"))
        inserts = inserts.select("i", "again").join(_shuffled(served), "i")
    else:
        inserts = inserts.select("i", "again", F.lit(0).cast("long").alias("block"))
    return free.unionByName(inserts, allowMissingColumns=True).groupBy("block").applyInArrow(
        _deal, "i long, group_number long")


def _solve(rows: DataFrame, catalog_skus: DataFrame, deletes: DataFrame, free: DataFrame, top: int, n: int):
    """Which insert rows pass and the numbers they take, with the events that follow from them."""
    def numbered(accepted: DataFrame, released: DataFrame) -> DataFrame:
        wanting = accepted.where("accepted AND given_group IS NULL").select("i").join(_shuffled(released), "i", "left")
        return _by_row(accepted.join(_shuffled(deal_numbers(wanting, free, top)), "i", "left").select("i", "accepted", "group_number"), n)

    # First guess: only the old catalog matters, and no number gets free again.
    known = catalog_skus.withColumnRenamed("key", "sku")
    ins = rows.where(F.col("cls") == cat.INSERT).join(_shuffled(known), "sku", "left")
    accepted = numbered(ins.select("i", "given_group", (F.col("in_catalog").isNull() & F.col("has_image")).alias("accepted")),
                        rows.sparkSession.createDataFrame([], "i long, again long, number long"))
    period = _scan_block(rows)
    rounds = 0
    while True:
        rounds += 1
        ev = _existence(rows, _variants(rows, accepted), catalog_skus, period).checkpoint()
        found = numbered(_acceptance(rows, ev), _released(ev, deletes, period))
        was = accepted.select("i", F.struct("accepted", "group_number").alias("was"))
        if found.join(_shuffled(was), "i").where(~F.struct("accepted", "group_number").eqNullSafe(F.col("was"))).isEmpty():
            # This round started from what it found, so its events are the final ones.
            return accepted, ev, rounds
        accepted = found


def _product_rows(sheets: DataFrame, inserted: DataFrame, as_of, maker: cat.MakerProfile) -> DataFrame:
    """New products: text as it stands in the sheet, null where the cell is blank and has no default."""
    x = sheets.join(_shuffled(inserted), "i")
    sort_index = F.when(F.col("given_group").isNotNull(), F.lit(0)).otherwise(F.col("group_number"))

    def tok(c: str, default: str | None = None) -> Column:
        return F.when(filled(c), F.col(c)).otherwise(F.lit(default))

    cols = {
        "sku": F.col("key"), "group_id": _group(), "sort_index": sort_index.cast("bigint"),
        "product_name": tok("product_name"), "image_link_1": tok("image_link_1"),
        "image_link_2": tok("image_link_2"), "image_link_3": tok("image_link_3"),
        "image_link_4": tok("image_link_4"), "color": tok("color"), "variation": F.get("sizes", F.col("sub") - 1),
        "gst_rate": clean_amount("gst_rate", 5, 2), "hsn": tok("hsn"),
        "product_weight": tok("product_weight"), "fabric": tok("fabric"),
        "category": tok("categories", maker.category), "ideal_for": tok("ideal_for"),
        "kids_weight": tok("kids_weight"), "brand_name": tok("brand_name", maker.brand_name),
        "description": tok("product_description"), "length": tok("length"),
        "fit_type": tok("fit_type"), "neck_type": tok("neck_type"), "occasion": tok("occasion"),
        "pattern": tok("pattern"), "sleeve_length": tok("sleeve_length"),
        "pack_of": tok("pack_of", maker.pack_of),
        "mrp": clean_amount("mrp", 14, 2), "selling_price": clean_amount("selling_price", 14, 2),
        "stock": clean_count("stock"),
        "country_origin": F.lit(maker.country_origin),
        "manufacturer_name": F.lit(maker.manufacturer_name),
        "manufacturer_address": F.lit(maker.manufacturer_address),
        "manufacturer_pincode": F.lit(maker.manufacturer_pincode),
        "last_updated": wall_clock(as_of),
    }
    return x.select("i", *[cols[c].alias(c) for c in cat.CATALOG_COLUMNS])


# A generated SKU: DRC<n>-<size>.
GENERATED_SKU = r"^DRC([0-9]+)-(.+)$"


def _relevant_catalog_skus(catalog: DataFrame, rows: DataFrame, top: int) -> DataFrame:
    """Catalog SKUs any event of this upload can touch, with ``in_catalog`` = true.

    Events name feed SKUs, '<sku>-<size>' and '<given group>-<size>' (all known from the feed)
    or 'DRC<n>-<size>' with n up to ``top``.  Restricting the catalog's SKU set to those
    keeps every round of the solve at feed size, however large the catalog is.
    """
    ins = rows.where(F.col("cls") == cat.INSERT)
    exploded = ins.select("sku", "given_group", "size_count", F.explode("sizes").alias("size"))
    static = (rows.select(F.col("sku").alias("key"))
              .unionByName(exploded.where(F.col("sku").isNotNull()).select(
                  cat.variant_sku(F.col("sku"), F.col("size"), F.col("size_count")).alias("key")))
              .unionByName(exploded.where(F.col("given_group").isNotNull()).select(
                  F.concat("given_group", F.lit("-"), "size").alias("key")))
              .where(F.col("key").isNotNull()).distinct())
    skus = catalog.select(F.col("sku").alias("key")).where(F.col("key").isNotNull())
    by_feed = skus.join(_shuffled(static), "key", "left_semi")
    sizes = exploded.where(F.col("given_group").isNull()).select("size").distinct()
    parsed = skus.select(
        "key",
        F.regexp_extract("key", GENERATED_SKU, 1).try_cast("bigint").alias("group_number"),
        F.regexp_extract("key", GENERATED_SKU, 2).alias("size")).where(F.col("key").rlike(GENERATED_SKU))
    generated = (parsed.where(F.col("group_number").between(FIRST_GROUP_NUMBER, top))
                 .join(sizes, "size", "left_semi").select("key"))
    return by_feed.unionByName(generated).distinct().withColumn("in_catalog", F.lit(True))


def catalog_merge(catalog: DataFrame, feed: DataFrame, *, as_of=DEFAULT_AS_OF,
                  maker: cat.MakerProfile = cat.MakerProfile()) -> UploadResult:
    """Apply all rows of ``feed``, in feed order, to ``catalog``; each ``feed_file`` is one uploaded sheet."""
    spark = catalog.sparkSession
    ensure_checkpoint_dir(spark)
    n = shuffle_partitions(spark)
    sheets = _by_row(_feed_rows(feed), n)
    # What the rounds read again and again, without the cells that only new products and patches need.
    rows = sheets.select("i", "feed_file", "row_no", "cls", "sku", "has_image", "given_group", "sizes", "size_count").checkpoint()
    deletes = rows.where((F.col("cls") == cat.DELETE) & F.col("sku").isNotNull()).select("i", F.col("sku").alias("key"))
    stored = _stored_numbers(catalog, deletes).checkpoint()
    wanting = rows.where((F.col("cls") == cat.INSERT) & F.col("given_group").isNull()).count()
    # Each number below the lowest free one is in use or taken by one of the inserts.
    top = FIRST_GROUP_NUMBER + stored.count() + wanting
    span = spark.range(FIRST_GROUP_NUMBER, top + 1, numPartitions=n).withColumnRenamed("id", "number")
    free = span.join(_shuffled(stored.withColumn("stored", F.lit(True))), "number", "left").where(
        "stored IS NULL OR since IS NOT NULL").select("number", F.coalesce("since", F.lit(0)).alias("since")).checkpoint()
    catalog_skus = _relevant_catalog_skus(catalog, rows, top).checkpoint()
    accepted, ev, rounds = _solve(rows, catalog_skus, deletes, free, top, n)

    # -- outcomes
    row_ev = ev.where(F.col("sub") == 0)
    ins_ev = ev.where(F.col("kind") == "I")
    row_out = rows.join(_shuffled(row_ev.select("i", "exists")), "i", "left")
    e = F.col("exists")
    err = (F.when((F.col("cls") == cat.DELETE) & ~F.coalesce(e, F.lit(False)), ERR_DELETE)
           .when((F.col("cls") == cat.UPDATE) & ~F.coalesce(e, F.lit(False)), ERR_UPDATE)
           .when((F.col("cls") == cat.INSERT) & F.coalesce(e, F.lit(False)), ERR_DUPLICATE)
           .when((F.col("cls") == cat.INSERT) & ~F.col("has_image"), ERR_IMAGE))
    outcome = (F.when(err.isNotNull(), "error").when(F.col("cls") == cat.DELETE, "deleted")
               .when(F.col("cls") == cat.UPDATE, "updated").otherwise("accepted"))
    row_out = row_out.select(
        "feed_file", "row_no", F.lit(None).cast("int").alias("size_pos"),
        F.col("cls").alias("action_class"),
        F.when(err == ERR_IMAGE, F.lit(NEW_SKU_LABEL)).otherwise(F.col("sku")).alias("sku"),
        outcome.alias("outcome"), err.alias("error"),
        F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("string").alias("found_in"))
    var_out = rows.select("i", "feed_file", "row_no", "given_group").join(_shuffled(ins_ev), "i").select(
        "feed_file", "row_no", F.col("sub").alias("size_pos"), F.lit(cat.INSERT).alias("action_class"),
        F.col("key").alias("sku"),
        F.when(e, "error").otherwise("inserted").alias("outcome"),
        F.when(e, F.lit(ERR_COLLISION)).alias("error"),
        _group().alias("group_id"),
        F.when(e, F.col("found_in")).alias("found_in"))
    outcomes = row_out.unionByName(var_out)

    # -- new catalog
    deletes = ev.where(F.col("kind") == "D").groupBy("key").agg(F.max("i").alias("last_delete"))
    old = catalog.join(_shuffled(deletes.select(F.col("key").alias("sku"))), "sku", "left_anti")
    made = ins_ev.where(~e).select("i", "sub", "key", "group_number")
    made = (made.join(_shuffled(deletes), "key", "left")
            .where(F.col("last_delete").isNull() | (F.col("last_delete") < F.col("i")))
            .drop("last_delete"))
    created = _product_rows(sheets, made, as_of, maker)
    # Patches: successful updates after the surviving row was created (old rows: all of them).
    born = made.select(F.col("key").alias("sku"), F.col("i").alias("born"))
    ups = (row_ev.where((F.col("kind") == "U") & e).select("i", F.col("key").alias("sku"))
           .join(_shuffled(born), "sku", "left")
           .where(F.col("born").isNull() | (F.col("i") > F.col("born"))))
    ups = sheets.drop("sku").join(_shuffled(ups), "i")
    patches = cat.patch_values(ups, F.col("i"))
    new_catalog = cat.apply_patches(old.select(*cat.CATALOG_COLUMNS).unionByName(
        created.select(*cat.CATALOG_COLUMNS)), patches, as_of)
    allocations = accepted.where("group_number IS NOT NULL").join(_shuffled(rows.select("i", "feed_file", "row_no")), "i").select(
        "feed_file", "row_no", "group_number",
        F.concat(F.lit(GROUP_PREFIX), F.col("group_number").cast("string")).alias("group_id"))
    return UploadResult(catalog=new_catalog, outcomes=outcomes, allocations=allocations, rounds=rounds)


def error_report(outcomes: DataFrame) -> DataFrame:
    """(feed_file, Row, SKU, Error) for each failed row or variant; Row is the sheet row."""
    return outcomes.where(F.col("error").isNotNull()).select(
        "feed_file", F.col("row_no").alias("Row"), "size_pos", F.col("sku").alias("SKU"),
        F.col("error").alias("Error"))


def upload_summary(outcomes: DataFrame) -> DataFrame:
    """Per feed file: deletes, updates and inserted variants that succeeded, and failures."""
    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    o = F.col("outcome")
    return outcomes.groupBy("feed_file").agg(
        n(o == "deleted").alias("deleted"), n(o == "updated").alias("updated"),
        n(o == "inserted").alias("inserted"), n(o == "error").alias("failed"),
    ).withColumn("success_count", F.col("deleted") + F.col("updated") + F.col("inserted"))


def sku_collisions(outcomes: DataFrame) -> DataFrame:
    """Variants rejected because their generated SKU already existed, and where it existed."""
    return outcomes.where(F.col("error") == ERR_COLLISION).select(
        "feed_file", "row_no", "size_pos", F.col("sku").alias("variant_sku"), "found_in")
