"""Gold: the star schema over silver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gearhouse.operators import star
from gearhouse.plans.silver import Silver


@dataclass(frozen=True)
class Gold:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "gold_dimension_customers": self.dim_customers,
            "gold_dimension_products": self.dim_products,
            "gold_fact_sales": self.fact,
        }


def build_dimensions(silver: Silver) -> tuple[DataFrame, DataFrame]:
    """Both dimensions with their surrogate keys (this runs the numbering jobs)."""
    dim_c = star.dimension_customers(silver.customers, silver.demographics, silver.locations)
    dim_p = star.dimension_products(silver.products, silver.categories)
    return dim_c, dim_p


def build_gold(silver: Silver) -> Gold:
    dim_c, dim_p = build_dimensions(silver)
    return Gold(dim_c, dim_p, star.fact_sales(silver.sales, dim_p, dim_c))
