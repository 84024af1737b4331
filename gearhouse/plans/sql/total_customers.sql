-- total_customers: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT count(customer_key) AS total_customer FROM dimension_customers
