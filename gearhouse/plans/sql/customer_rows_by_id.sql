-- customer_rows_by_id: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * FROM bronze_customers WHERE cust_id = 11000
