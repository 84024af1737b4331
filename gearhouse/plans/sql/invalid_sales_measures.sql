-- invalid_sales_measures: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * FROM silver_sales
WHERE sls_price IS NULL OR sls_price < 0 OR sls_quantity IS NULL OR sls_quantity < 0 OR sls_sales IS NULL OR sls_sales < 0
