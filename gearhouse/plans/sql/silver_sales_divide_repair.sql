-- silver_sales_divide_repair: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * REPLACE (abs(sls_price) AS sls_price) FROM (
    SELECT * REPLACE (CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN
        CASE WHEN sls_quantity <> 0 THEN (sign(sls_sales) * sign(sls_quantity)
             * ((2 * abs(sls_sales) + abs(sls_quantity)) // (2 * abs(sls_quantity))))::INTEGER END
        ELSE sls_price END AS sls_price)
    FROM sales_amount_fixed)
