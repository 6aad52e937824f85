WITH samples AS (
    SELECT dataset_type, cc, bin_ma, count(DISTINCT collection_no) AS collections, count(DISTINCT genus) AS genera
    FROM binned_rows WHERE collection_no IS NOT NULL AND genus <> 'Unknown' GROUP BY ALL
), lines AS (
    SELECT dataset_type, regr_slope(ln(genera), ln(collections)) AS slope,
        regr_intercept(ln(genera), ln(collections)) AS intercept
    FROM samples GROUP BY ALL HAVING count(DISTINCT collections) > 1
)
SELECT samples.*, slope, exp(intercept + slope * ln(collections)) AS expected_genera,
    genera / expected_genera AS richness_ratio
FROM samples LEFT JOIN lines USING (dataset_type)
