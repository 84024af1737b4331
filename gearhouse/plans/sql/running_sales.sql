-- running_sales: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT year, month, sales,
       sum(sales) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
FROM (SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, sum(sales_amount)::BIGINT AS sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2)
