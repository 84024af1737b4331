-- null_product_costs: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT * FROM bronze_products WHERE prd_cost IS NULL
