-- products_by_category: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT product_category, count(*) AS total_products FROM dimension_products GROUP BY product_category
