SELECT row_number() OVER (
        ORDER BY occurrence_no, identified_name, early_interval, late_interval, max_ma, min_ma
    )::INT AS row_no,
    occurrence_no, identified_name, early_interval, late_interval, max_ma, min_ma, count(*) OVER () AS total_outliers
FROM plants WHERE min_ma < 10 QUALIFY row_no <= 10
