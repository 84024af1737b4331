-- country_domain: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT DISTINCT 1 AS stage, country FROM erp_loc_a101
UNION ALL SELECT DISTINCT 2, CASE WHEN upper(country) IN ('US', 'USA', 'UNITED STATES') THEN 'USA' ELSE country END FROM erp_loc_a101
UNION ALL SELECT DISTINCT 3, CASE WHEN upper(country) IN ('US', 'USA', 'UNITED STATES') THEN 'USA' ELSE country END FROM erp_loc_a101 WHERE country IS NOT NULL AND country <> ''
UNION ALL SELECT DISTINCT 4, country FROM silver_locations
