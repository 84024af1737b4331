-- warehouse_incremental_refresh: the rows the query returns, in DuckDB SQL over the raw extracts.
, timed AS (
    SELECT year(s.sls_orderdate)::INT AS year, month(s.sls_orderdate)::INT AS month, s.sls_sales AS amount,
           s.extract_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS late
    FROM silver_sales s
    LEFT JOIN dimension_products dp ON trim(s.sls_prdkey) = trim(dp.product_number)
    LEFT JOIN dimension_customers dc ON s.sls_custid = dc.customer_id
)
SELECT year, month, count(*) FILTER (late) AS lines_added, (sum(amount) FILTER (NOT late))::BIGINT AS sales_before,
       sum(amount)::BIGINT AS sales_after
FROM timed GROUP BY year, month HAVING count(*) FILTER (late) > 0
