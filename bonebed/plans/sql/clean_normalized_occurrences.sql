-- cleans: normalized_rows
SELECT DISTINCT * FROM clean_rows
