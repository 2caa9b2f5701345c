"""Expected-result SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each entry maps a job name to SQL over the source tables registered as
views under their own names. The tests run both and compare.
"""

from __future__ import annotations
from sparkferry.plans import index_history as H
from sparkferry.plans import indexes as I
from sparkferry.plans import logs as L
from sparkferry.plans import orders as O
from sparkferry.plans import products as P
from sparkferry.plans import shares as S


def library_oracle_sql() -> dict[str, str]:
    return {
        "temporal_to_iso": P.TEMPORAL_TO_ISO_SQL,
        "fill_numeric": P.FILL_NUMERIC_SQL,
        "fill_string": P.FILL_STRING_SQL,
        "fill_boolean": P.FILL_BOOLEAN_SQL,
        "decimal_to_float": P.DECIMAL_TO_FLOAT_SQL,
        "array_to_string": P.ARRAY_TO_STRING_SQL,
        "row_count_guard": P.ROW_COUNT_GUARD_SQL,
        "product_category_summary": P.CATEGORY_SUMMARY_SQL,
        "product_tag_counts": P.TAG_COUNTS_SQL,
        "product_sku_conflicts": P.SKU_CONFLICTS_SQL,
        "product_quality_checks": P.QUALITY_VIOLATIONS_SQL,
        "products_incremental_extract": P.INCREMENTAL_EXTRACT_SQL,
        "products_clean_and_index": P.PRODUCTS_INDEX_DOCS_SQL,
        "clean_for_index": L.CLEAN_LOG_RECORDS_SQL,
        "logs_clean_and_index": L.LOGS_INDEX_DOCS_SQL,
        "dated_index_name": L.LOG_INDEX_NAMES_SQL,
        "log_level_filter": L.LEVEL_FILTER_SQL,
        "log_route": L.ROUTED_SQL,
        "log_format_lines": L.FORMAT_LINES_SQL,
        "log_route_write": L.ROUTE_WRITE_SQL,
        "log_dedupe": L.DEDUPE_SQL,
        "log_late_arrivals": L.LATE_ARRIVALS_SQL,
        "log_level_counts_hourly": L.LEVEL_COUNTS_HOURLY_SQL,
        "log_error_top_files": L.ERROR_TOP_FILES_SQL,
        "log_error_spikes": L.ERROR_SPIKES_SQL,
        "log_message_templates": L.MESSAGE_TEMPLATES_SQL,
        "log_run_summaries": L.RUN_SUMMARIES_SQL,
        "share_folder_summary": S.FOLDER_SUMMARY_SQL,
        "share_duplicate_contents": S.DUPLICATE_CONTENTS_SQL,
        "share_file_manifest_diff": S.MANIFEST_CHANGES_SQL,
        "share_file_export": S.FILE_DIGESTS_SQL,
        "student_csv_ingest": S.STUDENT_ROWS_SQL,
        "student_csv_quarantine": S.STUDENT_QUARANTINE_SQL,
        "student_csv_export": S.STUDENT_EXPORT_SQL,
        "student_cgpa_by_branch_year": S.CGPA_BY_BRANCH_YEAR_SQL,
        "student_top_by_branch": S.TOP_BY_BRANCH_SQL,
        "documents_file_roundtrip": S.DOCUMENT_DIGESTS_SQL,
        "index_doc_counts": I.DOC_COUNTS_SQL,
        "index_latest_doc_per_product": I.LATEST_DOC_SQL,
        "index_rerun_duplicates": I.RERUN_DUPLICATES_SQL,
        "index_source_reconcile": I.RECONCILE_SQL,
        "index_field_drift": I.FIELD_DRIFT_SQL,
        "product_price_history": H.PRICE_HISTORY_SQL,
        "index_restore_products": H.RESTORED_PRODUCTS_SQL,
        "orders_join_and_index": O.ORDER_DOCUMENTS_SQL,
        "cleaning_loss_report": P.CLEANING_LOSS_SQL,
        "log_error_incidents": L.ERROR_INCIDENTS_SQL,
    }
