-- monthly_sales_by_category: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, product_category,
       sum(sales_amount)::BIGINT AS sales, count(DISTINCT order_number) AS orders, count(*) AS lines
FROM fact_with_product WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
