WITH in_era AS (SELECT * FROM dinos WHERE max_ma BETWEEN 66 AND 252),
no_birds AS (SELECT * FROM in_era WHERE class IS DISTINCT FROM 'Aves'),
steps(dataset_type, step_no, step_name, rows_before, rows_after) AS (
    VALUES ('Dinosauria', 1, 'age', (SELECT count(*) FROM dinos), (SELECT count(*) FROM in_era)),
        ('Dinosauria', 2, 'aves', (SELECT count(*) FROM in_era), (SELECT count(*) FROM no_birds)),
        ('Dinosauria', 3, 'country', (SELECT count(*) FROM no_birds), (SELECT count(cc) FROM no_birds)),
        ('Plantae', 1, 'country', (SELECT count(*) FROM plants), (SELECT count(cc) FROM plants))
)
SELECT dataset_type, step_no, step_name, rows_before, rows_before - rows_after AS rows_removed, rows_after FROM steps
