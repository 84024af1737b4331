-- items_sold: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT count(quantity) AS items_sold FROM fact_sales
