-- customers_by_gender: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT gender, count(customer_key) AS total_customers FROM dimension_customers WHERE gender IS NOT NULL GROUP BY gender
