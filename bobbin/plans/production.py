"""Production jobs: stage stock, work in progress, lot history and lot launch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bobbin.operators import production as prod
from bobbin.operators import stock
from bobbin.operators.sequence import number_rows
from bobbin.plans.sql import blank
from bobbin.plans.stock import FABRIC_USE_BY_STYLE_SQL
from bobbin.session import ensure_checkpoint_dir, run_folder
from bobbin.sources.archives import read_archive
from bobbin.sources.batches import GrowingTable
from bobbin.sources.tables import keep_rejected, read_table, write_and_reload


def _lots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lots")


def _moves(spark: SparkSession, base: str) -> DataFrame:
    return prod.conform_moves(read_table(spark, base, "lot_moves"))


# Lots resolved to their lowest-seq row, and moves with repeated copies removed.
_RESOLVED = "(SELECT * FROM lots QUALIFY row_number() OVER (PARTITION BY lot_no ORDER BY seq) = 1)"
_MOVES = "(SELECT * FROM lot_moves QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)"


def lot_stage_stock(spark: SparkSession, base: str) -> DataFrame:
    """Pieces per (lot, stage, variant): cut stock, less moves out, plus moves in."""
    return prod.lot_stage_stock(_lots(spark, base), _moves(spark, base))


LOT_STAGE_STOCK_SQL = f"""
WITH r AS {_RESOLVED}, m AS (SELECT * FROM {_MOVES} WHERE lot_no IN (SELECT lot_no FROM r)),
cells AS (
  SELECT lot_no, 'Cutting' AS stage, unnest(map_keys(size_breakdown)) AS variant,
         unnest(map_values(size_breakdown)) AS qty FROM r
  UNION ALL SELECT lot_no, from_stage, variant, -qty FROM m
  UNION ALL SELECT lot_no, to_stage, variant, qty FROM m)
SELECT lot_no, stage, variant, CAST(sum(qty) AS BIGINT) AS qty FROM cells GROUP BY ALL
"""


def post_move_batch(spark: SparkSession, lots: DataFrame, moves: DataFrame, batch: str, folder: str) -> DataFrame:
    """Add a batch of moves to the move history under ``folder`` and return the stage stock after it.

    The history and its net pieces per lot, stage and variant grow by one batch each.  Stage stock is made from the net
    pieces, so older moves are not read again but for the seqs among which a copy of a new move could be.  Moves that another
    batch has are left out, and posting a batch again replaces it.
    """
    moves = prod.unique_moves(moves)
    history = GrowingTable(spark, folder + "/lot_moves").start(moves.limit(0))
    net_pieces = GrowingTable(spark, folder + "/net_moves").start(prod.move_deltas(moves.limit(0)))
    first, last = moves.agg(F.min("seq"), F.max("seq")).first()
    posted = history.read(without=batch, schema=moves.schema).where(F.col("seq").between(first, last)).select("seq")
    new = write_and_reload(moves.join(posted, "seq", "left_anti").select(moves.columns), f"{folder}/posted/{batch}")
    history.append(new, batch)
    deltas = prod.move_deltas(new)
    net_pieces.append(deltas, batch)
    total = net_pieces.read(schema=deltas.schema).groupBy(*prod.STOCK_KEY).agg(F.sum("qty").alias("qty"))
    stage_stock = prod.stage_stock_from(prod.resolved_lots(lots, ["size_breakdown"]), total)
    return write_and_reload(stage_stock, folder + "/stage_stock")


def post_lot_moves(spark: SparkSession, base: str) -> DataFrame:
    """Apply the move log to stage stock: writes the move history and the stage stock table, and returns the stock."""
    return post_move_batch(spark, _lots(spark, base), _moves(spark, base), "moves", run_folder(spark, "post_lot_moves"))


POST_LOT_MOVES_SQL = LOT_STAGE_STOCK_SQL


def movable_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stages of active lots holding pieces, and their variants with pieces."""
    return prod.movable_stock(_lots(spark, base), _moves(spark, base))


MOVABLE_STOCK_SQL = f"""
WITH s AS ({LOT_STAGE_STOCK_SQL}),
a AS (SELECT s.* FROM s JOIN {_RESOLVED} r ON s.lot_no = r.lot_no WHERE r.status = 'Active'),
t AS (SELECT lot_no, stage FROM a GROUP BY ALL HAVING sum(qty) > 0)
SELECT a.lot_no, a.stage, a.variant, a.qty FROM a JOIN t USING (lot_no, stage) WHERE a.qty > 0
"""


def wip_by_lot(spark: SparkSession, base: str) -> DataFrame:
    """Work in progress per active lot."""
    return prod.wip_by_lot(_lots(spark, base), _moves(spark, base))


WIP_BY_LOT_SQL = f"""
WITH s AS ({LOT_STAGE_STOCK_SQL}),
b AS (SELECT lot_no,
  sum(CASE WHEN stage = 'Cutting' THEN qty ELSE 0 END) AS cut,
  sum(CASE WHEN contains(stage, 'Stitching') THEN qty ELSE 0 END) AS stitch,
  sum(CASE WHEN contains(stage, 'Finishing') THEN qty ELSE 0 END) AS finish FROM s GROUP BY lot_no)
SELECT r.lot_no, r.item_name, r.color, r.total_qty, CAST(coalesce(cut, 0) AS BIGINT) AS cut,
  CAST(coalesce(stitch, 0) AS BIGINT) AS stitch, CAST(coalesce(finish, 0) AS BIGINT) AS finish
FROM {_RESOLVED} r LEFT JOIN b ON r.lot_no = b.lot_no WHERE r.status = 'Active'
"""


def wip_totals(spark: SparkSession, base: str) -> DataFrame:
    """Factory-wide work in progress."""
    return prod.wip_totals(prod.wip_by_lot(_lots(spark, base), _moves(spark, base)))


WIP_TOTALS_SQL = f"""
SELECT count(*) AS active_lots, CAST(coalesce(sum(cut), 0) AS BIGINT) AS cut,
  CAST(coalesce(sum(stitch), 0) AS BIGINT) AS stitch, CAST(coalesce(sum(finish), 0) AS BIGINT) AS finish
FROM ({WIP_BY_LOT_SQL})
"""


def lot_stock_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Variant x stage grid of each lot's current pieces (sorted stage list and quantities).

    The stage stock feeds two aggregations, so it is checkpointed once rather than computed
    from the move log twice.
    """
    ensure_checkpoint_dir(spark)
    stock_now = prod.lot_stage_stock(_lots(spark, base), _moves(spark, base)).checkpoint()
    return prod.lot_stock_matrix(stock_now)


LOT_STOCK_MATRIX_SQL = f"""
WITH s AS ({LOT_STAGE_STOCK_SQL}),
st AS (SELECT lot_no, list_sort(list_distinct(list(stage))) AS stages FROM s GROUP BY lot_no),
c AS (SELECT lot_no, variant, map_from_entries(list({{'key': stage, 'value': qty}})) AS cells
      FROM s GROUP BY lot_no, variant)
SELECT c.lot_no, c.variant, st.stages,
  list_transform(st.stages, lambda x: CAST(coalesce(c.cells[x], 0) AS BIGINT)) AS quantities
FROM c JOIN st ON c.lot_no = st.lot_no
"""


def lot_history(spark: SparkSession, base: str) -> DataFrame:
    """Every move, newest first per lot, with short time text."""
    return prod.lot_history(_moves(spark, base))


LOT_HISTORY_SQL = f"""
SELECT lot_no, CAST(row_number() OVER (PARTITION BY lot_no ORDER BY timestamp DESC, seq DESC) AS INTEGER) AS recency,
  seq, strftime(timestamp, '%d-%b %H:%M') AS time_text, from_stage, to_stage, karigar, qty
FROM {_MOVES}
"""


def lot_details(spark: SparkSession, base: str) -> DataFrame:
    """Full lot record of every lot number that has moves."""
    return prod.lot_details(_lots(spark, base), _moves(spark, base))


LOT_DETAILS_SQL = f"""
SELECT lot_no, seq, item_name, item_code, color, total_qty, size_breakdown, status, created_by,
  consumed_rolls, date_created FROM {_RESOLVED} WHERE lot_no IN (SELECT lot_no FROM lot_moves)
"""


def list_lots(spark: SparkSession, base: str) -> DataFrame:
    """All lot numbers with an active flag."""
    return prod.list_lots(_lots(spark, base))


LIST_LOTS_SQL = "SELECT lot_no, coalesce(status = 'Active', false) AS active FROM lots"


def lot_stock_grid(spark: SparkSession, base: str, lot_no: str | None = None) -> DataFrame:
    """Current pieces of one lot, a row per variant and a column per stage; by default the newest lot with moves."""
    lots, moves = _lots(spark, base), _moves(spark, base)
    if lot_no is None:
        newest = lots.join(moves, "lot_no", "left_semi").agg(F.max_by("lot_no", F.struct("date_created", "seq"))).first()
        lot_no = newest[0]
    own = F.col("lot_no") == lot_no
    return prod.lot_stock_grid(prod.lot_stage_stock(lots.where(own), moves.where(own)), lot_no)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lot_requests")


def validate_lot_requests(spark: SparkSession, base: str) -> DataFrame:
    """Accepted or rejected per lot launch request, with the first reason.

    Rejected requests are also kept apart, whole and with their reason, under a fresh run folder.
    """
    requests = _requests(spark, base)
    keep_rejected(requests, prod.request_reason(), run_folder(spark, "validate_lot_requests") + "/rejected_requests")
    return prod.validate_lot_requests(requests)


_REQ_REASON = f"""CASE WHEN {blank('item_name')} THEN 'missing item' WHEN {blank('item_code')} THEN 'missing code'
  WHEN {blank('color')} THEN 'missing color' WHEN {blank('created_by')} THEN 'missing cutter'
  WHEN sizes IS NULL OR len(sizes) = 0 THEN 'no sizes' END"""

VALIDATE_LOT_REQUESTS_SQL = f"""
SELECT seq, ({_REQ_REASON}) IS NULL AS accepted, {_REQ_REASON} AS reason FROM lot_requests
"""


def assign_lot_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Lot numbers for accepted requests, following the newest lot's digits."""
    return prod.assign_lot_numbers(_requests(spark, base), _lots(spark, base))


ASSIGN_LOT_NUMBERS_SQL = f"""
WITH n0 AS (SELECT coalesce((SELECT TRY_CAST(regexp_extract(lot_no, '[0-9]+') AS BIGINT) FROM lots
                             ORDER BY date_created DESC, seq DESC LIMIT 1), 0) AS n)
SELECT seq AS request_seq,
  'LOT' || printf('%03d', (SELECT n FROM n0) + row_number() OVER (ORDER BY created_at, seq)) AS lot_no
FROM lot_requests WHERE ({_REQ_REASON}) IS NULL
"""


def launch_lots(spark: SparkSession, base: str) -> DataFrame:
    """Create lots from accepted requests.

    Writes the lots table with the new lots appended, their opening stage stock at Cutting,
    and the fabric roll table with the listed rolls consumed; returns the new lots.
    """
    lots = _lots(spark, base)
    folder = run_folder(spark, "launch_lots")
    new = write_and_reload(prod.launch_lots(_requests(spark, base), lots), folder + "/new_lots")
    top = lots.agg(F.max("seq")).first()[0] or 0
    appended = number_rows(new, ["request_seq"], "_n").select(
        "lot_no", (F.lit(top) + F.col("_n")).cast("bigint").alias("seq"),
        *[c for c in prod.LOT_COLUMNS if c not in ("lot_no", "seq")])
    GrowingTable(spark, folder + "/lots").start(lots.select(*prod.LOT_COLUMNS)).append(
        appended.select(*prod.LOT_COLUMNS), "requests")
    prod.opening_stock(new).write.mode("overwrite").parquet(folder + "/stage_stock_opening")
    rolls = read_table(spark, base, "fabric_rolls")
    stock.consume_rolls(rolls, new).write.mode("overwrite").parquet(folder + "/fabric_rolls")
    return new


LAUNCH_LOTS_SQL = f"""
WITH acc AS (SELECT * FROM lot_requests WHERE ({_REQ_REASON}) IS NULL),
n AS ({ASSIGN_LOT_NUMBERS_SQL}),
e AS (SELECT seq, color, unnest(sizes) AS s, generate_subscripts(sizes, 1) AS i FROM acc),
last AS (SELECT seq, color || '_' || s.size AS k, arg_max(coalesce(s.qty, 0), i) AS v
         FROM e WHERE s.size IS NOT NULL GROUP BY seq, color, s.size),
m AS (SELECT seq, map_from_entries(list({{'key': k, 'value': v}})) AS brk, sum(v) AS total
      FROM last GROUP BY seq)
SELECT acc.seq AS request_seq, n.lot_no, item_name, item_code, acc.color,
  CAST(coalesce(m.total, 0) AS BIGINT) AS total_qty, coalesce(m.brk, MAP {{}}) AS size_breakdown,
  'Active' AS status, created_by, roll_ids AS consumed_rolls, created_at AS date_created
FROM acc JOIN n ON n.request_seq = acc.seq LEFT JOIN m ON m.seq = acc.seq
"""


def production_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lots, moves and fabric rolls whose records disagree, so that stock can be put right."""
    return prod.production_audit(_lots(spark, base), _moves(spark, base), read_table(spark, base, "fabric_rolls"))


PRODUCTION_AUDIT_SQL = f"""
WITH listed AS (SELECT roll_id, count(DISTINCT seq) AS qty
                FROM (SELECT seq, unnest(consumed_rolls) AS roll_id FROM lots) WHERE roll_id IS NOT NULL GROUP BY ALL)
SELECT 'unknown lot' AS kind, lot_no, NULL AS stage, NULL AS variant, NULL AS roll_id, CAST(sum(qty) AS BIGINT) AS qty
FROM {_MOVES} WHERE lot_no NOT IN (SELECT lot_no FROM lots) GROUP BY lot_no
UNION ALL SELECT 'repeated lot', lot_no, NULL, NULL, NULL, count(*) FROM lots GROUP BY lot_no HAVING count(*) > 1
UNION ALL SELECT 'negative stock', lot_no, stage, variant, NULL, qty FROM ({LOT_STAGE_STOCK_SQL}) WHERE qty < 0
UNION ALL SELECT 'unknown roll', NULL, NULL, NULL, roll_id, qty FROM listed
  WHERE roll_id NOT IN (SELECT roll_id FROM fabric_rolls)
UNION ALL SELECT 'shared roll', NULL, NULL, NULL, roll_id, qty FROM listed WHERE qty > 1
UNION ALL SELECT 'unconsumed roll', NULL, NULL, NULL, roll_id, qty FROM listed
  WHERE roll_id IN (SELECT roll_id FROM fabric_rolls WHERE status IS DISTINCT FROM 'Consumed')
"""


def daily_process_flow(spark: SparkSession, base: str) -> DataFrame:
    """Pieces that came into each process, went out and remained, day by day."""
    return prod.daily_process_flow(_lots(spark, base), _moves(spark, base))


DAILY_PROCESS_FLOW_SQL = f"""
WITH r AS {_RESOLVED}, m AS (SELECT * FROM {_MOVES} WHERE lot_no IN (SELECT lot_no FROM r)),
e AS (
  SELECT 'Cutting' AS stage, CAST(date_created AS DATE) AS day, unnest(map_values(size_breakdown)) AS i, 0 AS o FROM r
  UNION ALL SELECT to_stage, CAST(timestamp AS DATE), qty, 0 FROM m
  UNION ALL SELECT from_stage, CAST(timestamp AS DATE), 0, qty FROM m),
d AS (SELECT split_part(stage, ' - ', 1) AS process, day, sum(i) AS i, sum(o) AS o FROM e GROUP BY ALL)
SELECT process, day, CAST(coalesce(i, 0) AS BIGINT) AS pieces_in, CAST(o AS BIGINT) AS pieces_out,
  CAST(sum(coalesce(i, 0) - o) OVER (PARTITION BY process ORDER BY day) AS BIGINT) AS pieces FROM d
"""


def fabric_to_buy(spark: SparkSession, base: str) -> DataFrame:
    """Fabric the waiting lot requests will need, and how much of it stock lacks."""
    rolls = read_table(spark, base, "fabric_rolls")
    return stock.fabric_to_buy(prod.requested_pieces(_requests(spark, base)),
                               stock.fabric_use_by_style(_lots(spark, base), rolls), rolls)


FABRIC_TO_BUY_SQL = f"""
WITH r AS (SELECT item_code, coalesce(sum(total_qty), 0) AS pieces FROM ({LAUNCH_LOTS_SQL}) GROUP BY item_code),
n AS (SELECT u.fabric_name, CAST(sum(r.pieces) AS BIGINT) AS pieces, sum(r.pieces * u.per_piece) AS needed
      FROM ({FABRIC_USE_BY_STYLE_SQL}) u JOIN r ON u.item_code = r.item_code WHERE u.per_piece IS NOT NULL GROUP BY u.fabric_name),
a AS (SELECT fabric_name, sum(quantity) AS available FROM fabric_rolls WHERE status = 'Available' GROUP BY fabric_name)
SELECT n.fabric_name, pieces, needed, CAST(coalesce(available, 0) AS DECIMAL(28,3)) AS available,
  greatest(needed - CAST(coalesce(available, 0) AS DOUBLE), 0) AS to_buy
FROM n LEFT JOIN a ON n.fabric_name = a.fabric_name
"""


def merge_move_archive(spark: SparkSession, archive: str, out_path: str) -> DataFrame:
    """Lot moves of all files under ``archive``, in the old and the new layout, as one history; writes and returns it."""
    moves = prod.conform_moves(read_archive(spark, archive, prod.MOVE_DEFAULTS))
    return write_and_reload(prod.unique_moves(moves), out_path)
