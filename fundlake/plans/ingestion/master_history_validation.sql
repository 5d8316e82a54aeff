WITH missing AS (
    SELECT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL
    EXCEPT
    SELECT amfi_code FROM nav_history
)
SELECT count(DISTINCT fund_house) AS fund_houses,
       count(DISTINCT category) AS categories,
       count(DISTINCT sub_category) AS sub_categories,
       count(DISTINCT amfi_code) AS master_codes,
       (SELECT count(DISTINCT amfi_code) FROM nav_history) AS history_codes,
       (SELECT count(*) FROM missing) AS missing_codes,
       (SELECT coalesce(min(amfi_code, 5), []) FROM missing) AS sample_missing,
       NOT EXISTS (SELECT * FROM missing) AS passed
FROM fund_master
