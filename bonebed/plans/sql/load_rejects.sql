SELECT * FROM screened_rows WHERE reason IS NOT NULL
