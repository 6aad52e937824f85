SELECT * FROM revisions
QUALIFY row_number() OVER (PARTITION BY occurrence_no ORDER BY modified_at DESC, revision_no DESC) = 1
