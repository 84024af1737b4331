"""Reference SQL: what each query returns, stated independently in DuckDB SQL.

``sql/layers.sql`` spells out bronze, silver and gold as common table expressions over the six
raw extracts (registered as views under their own names); ``sql/<query>.sql`` states one
query's result on top of them. The tests run both engines on the same extracts and compare.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("gearhouse.plans").joinpath("sql")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query for ``name``."""
    layers = _SQL.joinpath("layers.sql").read_text()
    body = _SQL.joinpath(f"{name}.sql").read_text()
    return f"WITH\n{layers}\n{body}"
