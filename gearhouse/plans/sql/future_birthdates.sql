-- future_birthdates: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT bdate FROM bronze_demographics WHERE bdate > DATE '2025-01-01'
