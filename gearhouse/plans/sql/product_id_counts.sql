-- product_id_counts: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT prd_id, count(*) AS row_count FROM crm_prd_info WHERE prd_id IS NOT NULL GROUP BY prd_id
