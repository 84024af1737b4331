-- average_cost_by_category: the rows the query returns, in DuckDB SQL over the raw extracts.
SELECT product_category, CASE WHEN (count(product_cost)) <> 0 THEN sign(sum(product_cost)) * sign(count(product_cost)) * ((2 * abs((sum(product_cost))::HUGEINT) * 10000 + abs(count(product_cost))) // (2 * abs(count(product_cost))))::DOUBLE / 10000 END AS avg_cost FROM dimension_products GROUP BY product_category
