-- monthly_trend: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       sum(sales_amount)::BIGINT AS sales, count(DISTINCT customer_key) AS customers, count(quantity) AS quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
