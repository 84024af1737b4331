-- streaming_monthly_sales: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT year(sls_orderdate)::INTEGER AS year, month(sls_orderdate)::INTEGER AS month,
       sum(sls_sales)::BIGINT AS sales, count(*) AS lines, count(DISTINCT sls_ordnum) AS distinct_orders
FROM silver_sales WHERE sls_orderdate IS NOT NULL GROUP BY 1, 2
