SELECT make_timestamp(epoch_us(modified_at))::DATE AS change_day, dataset,
    count(DISTINCT revision_no) FILTER (change_type = 'upsert') AS upserts,
    count(DISTINCT revision_no) FILTER (change_type = 'delete') AS deletes,
    count(DISTINCT revision_no) FILTER (received_at > modified_at + INTERVAL 24 HOUR) AS late_revisions
FROM revisions GROUP BY ALL
