-- bottom_products: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT product_name, sum(sales_amount)::BIGINT AS total_sales FROM fact_with_product
GROUP BY product_name ORDER BY total_sales ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5
