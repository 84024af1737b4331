-- total_products: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT count(DISTINCT product_key) AS total_products FROM dimension_products
