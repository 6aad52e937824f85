SELECT * FROM matched_facts
