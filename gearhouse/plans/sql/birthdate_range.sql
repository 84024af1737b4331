-- birthdate_range: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT min(birthday_date) AS oldest, max(birthday_date) AS youngest FROM dimension_customers
