"""Production lots and their stage-to-stage moves.

A lot starts with all pieces at ``Cutting`` (its size breakdown, variant -> pieces).  Each move
takes pieces of one variant from one stage to another; stages are ``Cutting`` or
``<Process> - <worker>``.  Stage stock is the opening stock plus the signed sum of moves, so it
is recomputed from the move log instead of being updated in place.

A lot number resolves to its lots row with the lowest seq; moves with the same seq are copies
of one move; moves naming no lot are kept in the history but change no stock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bobbin.functions import dates
from bobbin.functions.text import is_blank
from bobbin.operators.sequence import number_rows

CUTTING = "Cutting"
ACTIVE = "Active"

LOT_COLUMNS = ["lot_no", "seq", "item_name", "item_code", "color", "total_qty", "size_breakdown",
               "status", "created_by", "consumed_rolls", "date_created"]
STOCK_KEY = ["lot_no", "stage", "variant"]


def resolved_lots(lots: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per lot number: the lots row with the lowest seq (only ``columns`` of it)."""
    rest = [c for c in (columns or LOT_COLUMNS) if c not in ("lot_no", "seq")]
    best = F.min_by(F.struct("seq", *rest), F.col("seq"))
    return lots.groupBy("lot_no").agg(best.alias("_r")).select(
        "lot_no", *[F.col(f"_r.{c}").alias(c) for c in ["seq", *rest]])


MOVE_COLUMNS = ["seq", "lot_no", "from_stage", "to_stage", "karigar", "qty", "variant", "timestamp"]
DELTA_COLUMNS = ["seq", "lot_no", "from_stage", "to_stage", "qty", "variant"]


# What columns hold in rows that were stored without them.
MOVE_DEFAULTS = {"karigar": "-"}


def conform_moves(moves: DataFrame) -> DataFrame:
    """Move logs written by older versions name the stages ``from`` and ``to``; map them to
    ``from_stage`` and ``to_stage`` (taking the new name where a row has both)."""
    for old, new in (("from", "from_stage"), ("to", "to_stage")):
        if old in moves.columns:
            moves = (moves.withColumn(new, F.coalesce(F.col(new), F.col(f"`{old}`")))
                     if new in moves.columns else moves.withColumnRenamed(old, new))
            if old in moves.columns:
                moves = moves.drop(old)
    return moves


def unique_moves(moves: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Repeated rows of one move (same seq) count once.

    Rows with the same seq are whole copies, so a ``distinct`` over the needed columns drops
    them: a hash aggregate with map-side partial de-duplication, on the projected columns only.
    """
    return moves.select(*(columns or MOVE_COLUMNS)).distinct()


def opening_stock(lots_r: DataFrame) -> DataFrame:
    """Every lot's size breakdown as stock at Cutting."""
    return lots_r.select("lot_no", F.lit(CUTTING).alias("stage"),
                         F.explode("size_breakdown").alias("variant", "qty"))


def move_deltas(moves: DataFrame) -> DataFrame:
    """Net pieces per (lot, stage, variant) from moves: minus at the source, plus at the target.

    Aggregated before any join, so a lot holding a large share of all moves collapses to a
    few rows per partition in the map-side partial aggregate.
    """
    signed = moves.select(
        "lot_no", "variant",
        F.explode(F.array(
            F.struct(F.col("from_stage").alias("stage"), (-F.col("qty")).alias("qty")),
            F.struct(F.col("to_stage").alias("stage"), F.col("qty").alias("qty")),
        )).alias("d"))
    return (signed.groupBy("lot_no", F.col("d.stage").alias("stage"), "variant")
            .agg(F.sum("d.qty").alias("qty")))


def stage_stock_from(lots_r: DataFrame, deltas: DataFrame) -> DataFrame:
    """Opening stock plus move deltas of lots that resolve; cells netting to 0 remain.

    ``lots_r`` needs lot_no and size_breakdown of each resolved lot.
    """
    # An inner join, as lots are unique: a semi join may be moved before the sums, where one lot can hold a large share of the rows.
    known = deltas.join(lots_r.select("lot_no"), "lot_no")
    both = opening_stock(lots_r).unionByName(known.select(*STOCK_KEY, "qty"))
    return both.groupBy(*STOCK_KEY).agg(F.sum("qty").cast("bigint").alias("qty"))


def lot_stage_stock(lots: DataFrame, moves: DataFrame) -> DataFrame:
    return stage_stock_from(resolved_lots(lots, ["size_breakdown"]),
                            move_deltas(unique_moves(moves, DELTA_COLUMNS)))


def active_lots(lots_r: DataFrame) -> DataFrame:
    return lots_r.where(F.col("status") == ACTIVE)


def movable_stock(lots: DataFrame, moves: DataFrame) -> DataFrame:
    """Stages of active lots holding pieces, and within them the variants with pieces."""
    active = active_lots(resolved_lots(lots, ["status", "size_breakdown"]))
    stock = stage_stock_from(active, move_deltas(unique_moves(moves, DELTA_COLUMNS)))
    at_stage = F.sum("qty").over(Window.partitionBy("lot_no", "stage"))
    return (stock.withColumn("_stage_total", at_stage)
            .where((F.col("_stage_total") > 0) & (F.col("qty") > 0)).select(*STOCK_KEY, "qty"))


def _moved(pred: Callable[[Column], Column]) -> Column:
    """Pieces moved into the stages of ``pred`` less those moved out of them."""
    into, out = (F.when(pred(F.col(c)), F.col("qty")).otherwise(0) for c in ("to_stage", "from_stage"))
    return F.sum(into - out)


def wip_by_lot(lots: DataFrame, moves: DataFrame) -> DataFrame:
    """Per active lot: pieces at Cutting, at any Stitching stage and at any Finishing stage.

    All pieces start at Cutting, so each figure is a net of moves per lot, plus the cut pieces for Cutting:
    the lots are read once and no stock per variant is built.
    """
    net = unique_moves(moves, DELTA_COLUMNS).groupBy("lot_no").agg(
        _moved(lambda stage: stage == CUTTING).alias("cut"),
        _moved(lambda stage: stage.contains("Stitching")).alias("stitch"),
        _moved(lambda stage: stage.contains("Finishing")).alias("finish"))
    lots_r = active_lots(resolved_lots(lots, ["item_name", "color", "total_qty", "status", "size_breakdown"]))
    opening = F.aggregate(F.coalesce(F.map_values("size_breakdown"), F.array().cast("array<bigint>")),
                          F.lit(0).cast("bigint"), lambda total, qty: total + F.coalesce(qty, F.lit(0)))
    at = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("cut", "stitch", "finish")}
    at["cut"] += opening
    return lots_r.join(net, "lot_no", "left").select(
        "lot_no", "item_name", "color", "total_qty", *(v.cast("bigint").alias(c) for c, v in at.items()))


def wip_totals(wip: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return wip.agg(
        F.count(F.lit(1)).alias("active_lots"),
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in ("cut", "stitch", "finish")])


def daily_process_flow(lots: DataFrame, moves: DataFrame) -> DataFrame:
    """Pieces that came into each process, went out and remained, for every day with an entry or exit.

    A stage's process is its name before the worker.  Cut pieces come into Cutting on the day their lot was created.
    Moves are summed per lot, day and processes before they meet the lots, so a lot with a large share of the moves costs no
    more than others; only the sums per process and day are put in order.
    """
    lots_r = resolved_lots(lots, ["size_breakdown", "date_created"])
    cut = lots_r.select(F.lit(CUTTING).alias("process"), F.to_date("date_created").alias("day"),
                        F.explode("size_breakdown").alias("variant", "pieces_in")).drop("variant")
    process = lambda stage: F.substring_index(stage, " - ", 1)
    moved = unique_moves(moves, [*DELTA_COLUMNS, "timestamp"]).groupBy(
        "lot_no", F.to_date("timestamp").alias("day"), process("from_stage").alias("source"), process("to_stage").alias("target")).agg(
        F.sum("qty").alias("qty")).join(lots_r.select("lot_no"), "lot_no")
    passed = (moved.select(F.col("target").alias("process"), "day", F.col("qty").alias("pieces_in"))
              .unionByName(moved.select(F.col("source").alias("process"), "day", F.col("qty").alias("pieces_out")),
                           allowMissingColumns=True).unionByName(cut, allowMissingColumns=True))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    daily = passed.groupBy("process", "day").agg(total("pieces_in"), total("pieces_out"))
    so_far = Window.partitionBy("process").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("pieces", F.sum(F.col("pieces_in") - F.col("pieces_out")).over(so_far).cast("bigint"))


def lot_stock_matrix(stock: DataFrame) -> DataFrame:
    """Variant x stage grid per lot, in long-array form.

    One row per (lot, variant): ``stages`` is the lot's sorted stage list and ``quantities``
    the pieces of this variant at each of them, 0 where the variant has no cell.  Stage names
    carry the worker, so a wide pivot would have unbounded columns; the arrays keep the grid
    per lot while the table stays narrow.
    """
    lot_stages = stock.groupBy("lot_no").agg(F.sort_array(F.collect_set("stage")).alias("stages"))
    cells = stock.groupBy("lot_no", "variant").agg(
        F.map_from_entries(F.collect_list(F.struct("stage", "qty"))).alias("_cells"))
    x = cells.join(lot_stages, "lot_no")
    qty = F.transform("stages", lambda s: F.coalesce(F.col("_cells")[s], F.lit(0).cast("bigint")))
    return x.select("lot_no", "variant", "stages", qty.alias("quantities"))


def lot_stock_grid(stock: DataFrame, lot_no: str) -> DataFrame:
    """The grid of one lot as a wide table: Size, then one column per stage (sorted)."""
    one = stock.where(F.col("lot_no") == lot_no)
    stages = sorted(r[0] for r in one.select("stage").distinct().collect())
    return (one.groupBy(F.col("variant").alias("Size")).pivot("stage", stages).agg(F.sum("qty"))
            .na.fill(0).orderBy("Size"))


def lot_history(moves: DataFrame) -> DataFrame:
    """Every move, numbered newest first within its lot ('05-Mar 09:07' time text)."""
    m = unique_moves(moves, ["seq", "lot_no", "timestamp", "from_stage", "to_stage", "karigar", "qty"])
    ranked = number_rows(m, [F.col("timestamp").desc(), F.col("seq").desc()], "recency", keys=["lot_no"],
                         period=F.to_date("timestamp"), latest_first=True)
    return ranked.select(
        "lot_no", "recency", "seq",
        F.date_format("timestamp", dates.MOVE_TIME).alias("time_text"),
        "from_stage", "to_stage", "karigar", "qty")


def lot_details(lots: DataFrame, moves: DataFrame) -> DataFrame:
    """Resolved lot record of every lot number that has moves."""
    with_moves = moves.select("lot_no").distinct()
    return resolved_lots(lots).join(with_moves, "lot_no", "left_semi").select(*LOT_COLUMNS)


def list_lots(lots: DataFrame) -> DataFrame:
    return lots.select("lot_no", F.coalesce(F.col("status") == ACTIVE, F.lit(False)).alias("active"))


# ---------------------------------------------------------------- lot launch

def request_reason() -> Column:
    """First reason a lot launch request is rejected, or null."""
    return (F.when(is_blank("item_name"), "missing item")
            .when(is_blank("item_code"), "missing code")
            .when(is_blank("color"), "missing color")
            .when(is_blank("created_by"), "missing cutter")
            .when(F.coalesce(F.size("sizes"), F.lit(-1)) <= 0, "no sizes"))


def validate_lot_requests(requests: DataFrame) -> DataFrame:
    r = request_reason()
    return requests.select("seq", r.isNull().alias("accepted"), r.alias("reason"))


# The first run of digits in a lot number.
LOT_DIGITS = r"([0-9]+)"


def newest_lot_number(lots: DataFrame) -> int:
    """Digits of the most recently created lot (ties by highest seq); 0 without lots or digits."""
    top = (lots.orderBy(F.col("date_created").desc(), F.col("seq").desc()).limit(1)
           .select(F.regexp_extract("lot_no", LOT_DIGITS, 1).alias("d")).collect())
    if not top or not top[0]["d"]:
        return 0
    return int(top[0]["d"])


def assign_lot_numbers(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """LOT<n0 + k> for the k-th accepted request by (created_at, seq), at least 3 digits."""
    n0 = newest_lot_number(lots)
    acc = requests.where(request_reason().isNull()).select(F.col("seq").alias("request_seq"), "created_at")
    ranked = number_rows(acc, ["created_at", "request_seq"], "k")
    n = F.lit(n0).cast("bigint") + F.col("k")
    return ranked.select("request_seq", F.format_string("LOT%03d", n).alias("lot_no"))


def _size_breakdown(color: Column, sizes: Column) -> Column:
    """color_size -> qty; the last entry of a repeated size wins; null qty counts 0."""
    named = F.filter(sizes, lambda e: e["size"].isNotNull())
    last = F.filter(named, lambda e, i: ~F.exists(
        F.filter(named, lambda o, j: j > i), lambda o: o["size"] == e["size"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(
        F.concat(color, F.lit("_"), e["size"]).alias("key"),
        F.coalesce(e["qty"], F.lit(0).cast("bigint")).alias("value"))))


def requested_pieces(requests: DataFrame) -> DataFrame:
    """Accepted requests with their pieces per colour and size, and in total."""
    accepted = requests.where(request_reason().isNull())
    total = F.aggregate(F.map_values("size_breakdown"), F.lit(0).cast("bigint"), lambda a, v: a + v)
    return accepted.withColumn("size_breakdown", _size_breakdown(F.col("color"), F.col("sizes"))).withColumn("total_qty", total)


def launch_lots(requests: DataFrame, lots: DataFrame) -> DataFrame:
    """New Active lots for accepted requests, with all pieces at Cutting."""
    numbers = assign_lot_numbers(requests, lots)
    x = requested_pieces(requests).join(numbers, F.col("seq") == F.col("request_seq"))
    return x.select(
        "request_seq", "lot_no", "item_name", "item_code", "color", "total_qty", "size_breakdown",
        F.lit(ACTIVE).alias("status"), "created_by",
        F.col("roll_ids").alias("consumed_rolls"),
        F.col("created_at").alias("date_created"))


def _finding(df: DataFrame, kind: str | Column, **columns: str) -> DataFrame:
    """Findings of one kind; the columns not given are null."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    text = (F.col(columns[c]) if c in columns else F.lit(None).cast("string")
            for c in ("lot_no", "stage", "variant", "roll_id"))
    return df.select(kind.alias("kind"), *(v.alias(c) for v, c in zip(text, ("lot_no", "stage", "variant", "roll_id"))),
                     F.col("qty").cast("bigint").alias("qty"))


def production_audit(lots: DataFrame, moves: DataFrame, rolls: DataFrame) -> DataFrame:
    """Records of lots, moves and fabric rolls that disagree, one row per finding.

    ``qty`` is the pieces moved for an unknown lot, the number of lots rows for a repeated lot, the stock below
    zero, and for rolls the number of lots rows that list the roll.  Moves and roll lists are totalled before
    they meet another table, so a lot with a large share of the moves costs no more than others.
    """
    moved = unique_moves(moves, ["seq", "lot_no", "qty"]).groupBy("lot_no").agg(F.sum("qty").alias("qty"))
    unknown = moved.join(lots.select("lot_no"), "lot_no", "left_anti")
    repeated = lots.groupBy("lot_no").agg(F.count(F.lit(1)).alias("qty")).where("qty > 1")
    negative = lot_stage_stock(lots, moves).where("qty < 0")
    listed = (lots.select(F.explode(F.array_distinct("consumed_rolls")).alias("roll_id"))
              .where("roll_id IS NOT NULL").groupBy("roll_id").agg(F.count(F.lit(1)).alias("qty")))
    known = rolls.select("roll_id", "status", F.lit(True).alias("known"))
    wrong = F.array_compact(F.array(
        F.when(F.col("known").isNull(), "unknown roll"),
        F.when(F.col("qty") > 1, "shared roll"),
        F.when(F.col("known") & ~F.col("status").eqNullSafe("Consumed"), "unconsumed roll")))
    by_roll = listed.join(known, "roll_id", "left").select("roll_id", "qty", F.explode(wrong).alias("kind"))
    return (_finding(unknown, "unknown lot", lot_no="lot_no")
            .unionByName(_finding(repeated, "repeated lot", lot_no="lot_no"))
            .unionByName(_finding(negative, "negative stock", lot_no="lot_no", stage="stage", variant="variant"))
            .unionByName(_finding(by_roll, F.col("kind"), roll_id="roll_id")))
