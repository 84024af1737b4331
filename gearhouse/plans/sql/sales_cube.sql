-- sales_cube: the rows the query returns, in DuckDB SQL over the raw extracts.
, placed AS (
    SELECT p.product_category, c.country, year(f.order_date)::INT AS year, f.sales_amount, f.order_number, f.customer_key
    FROM fact_sales f LEFT JOIN dimension_products p USING (product_key) LEFT JOIN dimension_customers c USING (customer_key)
)
SELECT product_category, country, year, grouping(product_category) = 1 AS all_categories, grouping(country) = 1 AS all_countries,
       grouping(year) = 1 AS all_years, sum(sales_amount)::BIGINT AS sales, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers
FROM placed GROUP BY CUBE (product_category, country, year)
