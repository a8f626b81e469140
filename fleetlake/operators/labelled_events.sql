-- Every labelled event once.
-- uses: labelled_rows
SELECT DISTINCT * FROM labelled_rows
