-- reads: gold_row_counts
-- The nine rebuilt marts with their row counts.
SELECT table_name, row_count FROM gold_row_counts
