"""Warehouse table names and storage layouts."""

from firmlink.operators import block_index
from firmlink.operators.deliverables import RANKING_COLUMNS
from firmlink.sources.warehouse import Layout

# User-facing tables. The naive import is a view over the staged rows.
DIMENSION = "dim_company"
DUPLICATE_REPORT = "dim_company_duplicates"
RECORD_STATUS = "dim_record_status"
INSERT_SET = "dim_purchased_company"
NAIVE_IMPORT = "dm_naive_import"
PUBLISHED_TABLES = (DIMENSION, DUPLICATE_REPORT, RECORD_STATUS, INSERT_SET)
PUBLISHED_RELATIONS = (*PUBLISHED_TABLES, NAIVE_IMPORT)

# Operational and data stewardship tables.
AUDIT = "audit"
RUN_HISTORY = "run_history"
CHECK_RESULTS = "check_results"
CHECK_FAILURES = "check_failures"
QUARANTINE = "quarantine"
SCORED_PAIRS = "trn_scored_pairs"

# Outputs of training on steward labels.
TUNED_THRESHOLDS = "tuned_thresholds"
MATCH_MODEL = "match_model"
MATCH_MODEL_QUALITY = "match_model_quality"

# State for incremental loads.
LEDGER = "ledger"
LANDING = "landing"
LANDED_FILES = "landed_files"
WITHDRAWN_LISTS = "withdrawn_lists"
STAGED_ROWS = "staged_rows"
BLOCK_INDEX = "block_index"

# A Parquet page is the smallest unit a scan reads, so small pages speed up the point lookups that loads perform.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}
# Tables that are only read by full scans use large pages and delta encoding.
_LARGE_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "100000",
    "parquet.page.size": "2097152",
    "parquet.writer.version": "v2",
}

_LAYOUTS = {
    STAGED_ROWS: Layout(writer=_SMALL_PAGE_OPTIONS),
    DIMENSION: Layout(writer=_SMALL_PAGE_OPTIONS),
    DUPLICATE_REPORT: Layout(RANKING_COLUMNS, _SMALL_PAGE_OPTIONS),
    RECORD_STATUS: Layout(("row_num",), _SMALL_PAGE_OPTIONS),
    # Scored pairs are clustered by block, and the repeated values within a block only compress well in large pages.
    SCORED_PAIRS: Layout(("row_num",)),
    INSERT_SET: Layout(("row_num",), _SMALL_PAGE_OPTIONS),
    CHECK_FAILURES: Layout(writer={"partitionBy": "check_name"}),
    BLOCK_INDEX: Layout(writer=block_index.WRITER_OPTIONS),
}


def layout(table: str, is_indexed: bool = False) -> Layout:
    """Return a table's storage layout. Small pages compress poorly, so use them only if an index avoids full scans."""
    base_layout = _LAYOUTS.get(table, Layout())
    return (
        base_layout._replace(writer=_LARGE_PAGE_OPTIONS)
        if base_layout.writer == _SMALL_PAGE_OPTIONS and not is_indexed
        else base_layout
    )
