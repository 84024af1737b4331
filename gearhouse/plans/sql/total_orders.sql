-- total_orders: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales
