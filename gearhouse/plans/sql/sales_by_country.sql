-- sales_by_country: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT c.country, sum(f.sales_amount)::BIGINT AS total_sales, count(DISTINCT f.order_number) AS total_orders,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales f LEFT JOIN dimension_customers c ON f.customer_key = c.customer_key GROUP BY c.country
