-- customers_by_country: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT country, count(customer_key) AS total_customers FROM dimension_customers WHERE country IS NOT NULL GROUP BY country
