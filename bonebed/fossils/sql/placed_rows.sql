SELECT * FROM (
    SELECT *, unnest(['country', 'formation', 'collection']) AS place_kind,
        unnest([cc, formation, collection_no::VARCHAR]) AS place
    FROM clean_rows
) WHERE place <> 'Unknown'
