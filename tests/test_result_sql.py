"""Every job whose result SQL can state is checked against that SQL on DuckDB, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from bobbin.plans import accounts, catalog, masters, production, stock, workforce
from tests.support import assert_same, duck

CASES = [
    (accounts.validate_purchases, accounts.VALIDATE_PURCHASES_SQL),
    (accounts.price_bill_lines, accounts.PRICE_BILL_LINES_SQL),
    (accounts.bill_totals, accounts.BILL_TOTALS_SQL),
    (accounts.assign_payment_refs, accounts.ASSIGN_PAYMENT_REFS_SQL),
    (accounts.receive_purchase_rolls, accounts.RECEIVE_PURCHASE_ROLLS_SQL),
    (accounts.post_purchases, accounts.POST_PURCHASES_SQL),
    (accounts.supplier_ledger_statement, accounts.SUPPLIER_LEDGER_STATEMENT_SQL),
    (accounts.supplier_balance_summary, accounts.SUPPLIER_BALANCE_SUMMARY_SQL),
    (accounts.supplier_statement_report, accounts.SUPPLIER_STATEMENT_REPORT_SQL),
    (accounts.supplier_names, accounts.SUPPLIER_NAMES_SQL),
    (accounts.gst_slab_list, accounts.GST_SLAB_LIST_SQL),
    (accounts.accessory_inward_from_purchases, accounts.ACCESSORY_INWARD_FROM_PURCHASES_SQL),
    (accounts.post_payments, accounts.POST_PAYMENTS_SQL),
    (accounts.post_supplier_accounts, accounts.POST_SUPPLIER_ACCOUNTS_SQL),
    (accounts.unpaid_supplier_bills, accounts.UNPAID_SUPPLIER_BILLS_SQL),
    (catalog.feed_row_actions, catalog.FEED_ROW_ACTIONS_SQL),
    (catalog.feed_amounts_clean, catalog.FEED_AMOUNTS_CLEAN_SQL),
    (catalog.feed_variant_rows, catalog.FEED_VARIANT_ROWS_SQL),
    (catalog.free_group_numbers, catalog.FREE_GROUP_NUMBERS_SQL),
    (catalog.catalog_delete, catalog.CATALOG_DELETE_SQL),
    (catalog.catalog_patch, catalog.CATALOG_PATCH_SQL),
    (catalog.catalog_view, catalog.CATALOG_VIEW_SQL),
    (catalog.catalog_edit_export, catalog.CATALOG_EDIT_EXPORT_SQL),
    (catalog.export_flipkart, catalog.EXPORT_FLIPKART_SQL),
    (catalog.export_amazon, catalog.EXPORT_AMAZON_SQL),
    (catalog.export_generic, catalog.EXPORT_GENERIC_SQL),
    (catalog.export_meesho, catalog.EXPORT_MEESHO_SQL),
    (production.lot_stage_stock, production.LOT_STAGE_STOCK_SQL),
    (production.post_lot_moves, production.POST_LOT_MOVES_SQL),
    (production.movable_stock, production.MOVABLE_STOCK_SQL),
    (production.wip_by_lot, production.WIP_BY_LOT_SQL),
    (production.wip_totals, production.WIP_TOTALS_SQL),
    (production.lot_stock_matrix, production.LOT_STOCK_MATRIX_SQL),
    (production.lot_history, production.LOT_HISTORY_SQL),
    (production.lot_details, production.LOT_DETAILS_SQL),
    (production.list_lots, production.LIST_LOTS_SQL),
    (production.validate_lot_requests, production.VALIDATE_LOT_REQUESTS_SQL),
    (production.assign_lot_numbers, production.ASSIGN_LOT_NUMBERS_SQL),
    (production.launch_lots, production.LAUNCH_LOTS_SQL),
    (production.production_audit, production.PRODUCTION_AUDIT_SQL),
    (production.daily_process_flow, production.DAILY_PROCESS_FLOW_SQL),
    (production.fabric_to_buy, production.FABRIC_TO_BUY_SQL),
    (masters.unify_names, masters.UNIFY_NAMES_SQL),
    (stock.fabric_use_by_style, stock.FABRIC_USE_BY_STYLE_SQL),
    (stock.fabric_stock_summary, stock.FABRIC_STOCK_SUMMARY_SQL),
    (stock.available_rolls, stock.AVAILABLE_ROLLS_SQL),
    (stock.consume_rolls, stock.CONSUME_ROLLS_SQL),
    (stock.apply_accessory_moves, stock.APPLY_ACCESSORY_MOVES_SQL),
    (stock.accessory_names, stock.ACCESSORY_NAMES_SQL),
    (masters.item_fabric_options, masters.ITEM_FABRIC_OPTIONS_SQL),
    (masters.codes_by_item, masters.CODES_BY_ITEM_SQL),
    (masters.colors_by_code, masters.COLORS_BY_CODE_SQL),
    (masters.item_names, masters.ITEM_NAMES_SQL),
    (masters.style_listing, masters.STYLE_LISTING_SQL),
    (masters.style_fabric_rows, masters.STYLE_FABRIC_ROWS_SQL),
    (workforce.monthly_output, workforce.MONTHLY_OUTPUT_SQL),
    (workforce.current_piece_rates, workforce.CURRENT_PIECE_RATES_SQL),
    (workforce.piece_rate_payout, workforce.PIECE_RATE_PAYOUT_SQL),
    (workforce.payout_total, workforce.PAYOUT_TOTAL_SQL),
    (workforce.fold_attendance, workforce.FOLD_ATTENDANCE_SQL),
    (workforce.attendance_on_day, workforce.ATTENDANCE_ON_DAY_SQL),
    (workforce.staff_names, workforce.STAFF_NAMES_SQL),
    (workforce.dashboard_counts, workforce.DASHBOARD_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    assert_same(job(spark, base), duck(base), sql)
