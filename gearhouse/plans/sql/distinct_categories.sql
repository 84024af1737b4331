-- distinct_categories: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT DISTINCT product_category FROM dimension_products
