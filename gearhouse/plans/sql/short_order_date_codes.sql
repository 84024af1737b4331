-- short_order_date_codes: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT sls_orderdate FROM sales_nulled WHERE length(sls_orderdate::VARCHAR) < 7
