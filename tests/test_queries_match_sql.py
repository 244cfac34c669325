"""Compare each exact-result query with its reference SQL on sample, edge-case and empty tables."""

import pytest

from tallygrid.queries import (
    files,
    files_sql,
    spatial,
    spatial_sql,
    streams,
    text,
    text_sql,
    transactions,
    transactions_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    spatial.assign_cells: spatial_sql.ASSIGN_CELLS,
    spatial.cell_counts: spatial_sql.CELL_COUNTS,
    spatial.expand_neighbors: spatial_sql.EXPAND_NEIGHBORS,
    spatial.scatter_counts: spatial_sql.SCATTER_COUNTS,
    spatial.count_neighbors: spatial_sql.COUNT_NEIGHBORS,
    spatial.neighborhood_totals: spatial_sql.NEIGHBORHOOD_TOTALS,
    spatial.drop_isolated_cells: spatial_sql.DROP_ISOLATED_CELLS,
    spatial.isolated_cells: spatial_sql.ISOLATED_CELLS,
    spatial.relative_density: spatial_sql.RELATIVE_DENSITY,
    spatial.top_cells: spatial_sql.TOP_CELLS,
    spatial.hotspots: spatial_sql.HOTSPOTS,
    spatial.neighbor_scores: spatial_sql.NEIGHBOR_SCORES,
    spatial.hotspot_neighbors: spatial_sql.HOTSPOT_NEIGHBORS,
    spatial.hotspots_fine_grid: spatial_sql.HOTSPOTS_FINE_GRID,
    spatial.hotspots_by_cell_size: spatial_sql.HOTSPOTS_BY_CELL_SIZE,
    spatial.hotspots_wide_neighborhood: spatial_sql.HOTSPOTS_WIDE_NEIGHBORHOOD,
    spatial.hotspots_per_block: spatial_sql.HOTSPOTS_PER_BLOCK,
    spatial.hotspot_profiles: spatial_sql.HOTSPOT_PROFILES,
    spatial.hotspot_significance: spatial_sql.HOTSPOT_SIGNIFICANCE,
    spatial.daily_hotspots: spatial_sql.DAILY_HOTSPOTS,
    spatial.hotspot_persistence: spatial_sql.HOTSPOT_PERSISTENCE,
    spatial.cell_surges: spatial_sql.CELL_SURGES,
    spatial.density_pyramid: spatial_sql.DENSITY_PYRAMID,
    spatial.smoothed_density: spatial_sql.SMOOTHED_DENSITY,
    spatial.dense_regions: spatial_sql.DENSE_REGIONS,
    spatial.density_basins: spatial_sql.DENSITY_BASINS,
    spatial.location_density: spatial_sql.LOCATION_DENSITY,
    spatial.location_clusters: spatial_sql.LOCATION_CLUSTERS,
    transactions.qualifying_transactions: transactions_sql.QUALIFYING_TRANSACTIONS,
    transactions.high_value_transactions: transactions_sql.HIGH_VALUE_TRANSACTIONS,
    transactions.preview: transactions_sql.LARGEST_TRANSACTIONS,
    transactions.transaction_views: transactions_sql.VIEW_SIZES,
    transactions.item_count_stats: transactions_sql.ITEM_COUNT_STATS,
    transactions.basket_report: transactions_sql.BASKET_REPORT,
    transactions.basket_report_by_day: transactions_sql.BASKET_REPORT_BY_DAY,
    transactions.basket_report_by_customer_class: transactions_sql.BASKET_REPORT_BY_CUSTOMER_CLASS,
    transactions.basket_quantiles: transactions_sql.BASKET_QUANTILES,
    transactions.total_by_items_fit: transactions_sql.TOTAL_BY_ITEMS_FIT,
    transactions.customer_counts: transactions_sql.CUSTOMER_COUNTS,
    transactions.high_value_counts: transactions_sql.HIGH_VALUE_COUNTS,
    transactions.distinct_customers: transactions_sql.DISTINCT_CUSTOMERS,
    transactions.compare_customer_counts: transactions_sql.HIGH_VALUE_CUSTOMERS,
    transactions.high_value_customers: transactions_sql.HIGH_VALUE_CUSTOMERS,
    transactions.high_value_threshold_sweep: transactions_sql.HIGH_VALUE_THRESHOLD_SWEEP,
    transactions.top_customers: transactions_sql.TOP_CUSTOMERS,
    transactions.high_value_status_changes: transactions_sql.HIGH_VALUE_STATUS_CHANGES,
    transactions.weekly_high_value_movement: transactions_sql.WEEKLY_HIGH_VALUE_MOVEMENT,
    transactions.description_word_stats: transactions_sql.DESCRIPTION_WORD_STATS,
    transactions.repeated_transaction_ids: transactions_sql.REPEATED_TRANSACTION_IDS,
    transactions.upsert_transactions: transactions_sql.CURRENT_TRANSACTIONS,
    text.line_count: text_sql.LINE_COUNT,
    text.tokenize: text_sql.TOKENS,
    text.word_counts: text_sql.WORD_COUNTS_PER_FILE,
    text.word_report: text_sql.WORD_COUNTS,
    text.word_count_listing: text_sql.WORD_COUNT_LISTING,
    text.vocabulary_size: text_sql.VOCABULARY_SIZE,
    text.top_words_per_file: text_sql.TOP_WORDS_PER_FILE,
    text.word_frequency_spectrum: text_sql.WORD_FREQUENCY_SPECTRUM,
    text.word_pair_counts: text_sql.WORD_PAIR_COUNTS,
    text.folded_word_counts: text_sql.FOLDED_WORD_COUNTS,
    text.document_word_counts: text_sql.DOCUMENT_WORD_COUNTS,
    files.hotspot_job: files_sql.HOTSPOT_REPORTS,
    files.hotspot_job_as_written: files_sql.LEGACY_HOTSPOT_REPORTS,
    files.transaction_job: files_sql.TRANSACTION_REPORTS,
    files.transaction_job_as_written: files_sql.LEGACY_TRANSACTION_REPORTS,
    files.word_count_job: text_sql.WORD_COUNTS,
    files.vocabulary_job: text_sql.COMMA_SPLIT_WORD_COUNTS,
    files.read_lines: text_sql.FILE_SUMMARY,
    files.ingest_points: files_sql.PARSED_POINTS,
    files.ingest_transactions: files_sql.PARSED_TRANSACTIONS,
    files.validate_point_files: files_sql.POINT_FILE_VERDICTS,
    files.validate_transaction_files: files_sql.TRANSACTION_FILE_FAULTS,
    files.write_points: files_sql.WRITTEN_POINT_LINES,
    files.write_pairs: files_sql.WRITTEN_WORD_LINES,
    files.write_rows: files_sql.WRITTEN_CUSTOMER_LINES,
    streams.stream_hotspots: files_sql.HOTSPOTS_OF_LINES,
    streams.stream_daily_cell_counts: spatial_sql.DAILY_CELL_COUNTS,
    streams.stream_basket_report: transactions_sql.SLIDING_BASKET_REPORT,
    streams.stream_high_value_customers: transactions_sql.HIGH_VALUE_CUSTOMERS,
    streams.stream_distinct_transactions: transactions_sql.DISTINCT_TRANSACTIONS,
    streams.stream_word_counts: text_sql.WORD_COUNTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])
