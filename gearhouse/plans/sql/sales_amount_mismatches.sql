-- sales_amount_mismatches: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * FROM sales_dated
WHERE coalesce(sls_sales, 0) <> coalesce(sls_price, 0) * coalesce(sls_quantity, 0)
