-- Every event of the history once.
-- uses: history_rows
SELECT DISTINCT * FROM history_rows
