"""Reference implementations in DuckDB SQL, run over the input tables to verify the Spark queries.

`sql/<query>.sql` implements one query and may reference the definitions in `sql/shared/` as CTEs.
The DuckDB session time zone must be UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# Pseudorandom columns omitted from the reference SQL because they depend on Spark's hash function.
RANDOM_COLUMNS = {
    "campaign_merged_model_stream": "order_quantity",
    "campaign_orders_booking": "order_quantity",
    "campaign_sales_backfill": "order_quantity",
    "campaign_sales_stream": "order_quantity",
    "offer_scoring": "order_quantity",
    "tick_calendar": "day_factor",
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_reference_sql(query_name: str) -> str:
    """Build a self-contained SQL statement for a query, including the shared CTEs it depends on."""
    shared_ctes = {
        path.stem: path.read_text() for path in (_SQL_DIR / "shared").glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                resolve_dependencies(shared_ctes[name])
                required_ctes[name] = shared_ctes[name]

    statement = (_SQL_DIR / f"{query_name}.sql").read_text()
    resolve_dependencies(statement)
    cte_definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
