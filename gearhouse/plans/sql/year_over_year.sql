-- year_over_year: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT year, product_name, total_sales,
       lag(total_sales) OVER (PARTITION BY product_name ORDER BY year NULLS FIRST) AS previous_year_sales
FROM (SELECT year(order_date)::INTEGER AS year, product_name, sum(sales_amount)::BIGINT AS total_sales
      FROM fact_with_product GROUP BY 1, 2)
