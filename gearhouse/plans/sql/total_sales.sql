-- total_sales: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT sum(sales_amount)::BIGINT AS total_sales FROM fact_sales
