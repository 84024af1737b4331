-- raw_customer_duplicate_ids: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT cust_id, count(*) AS row_count FROM crm_cust_info WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(*) > 1
