"""Reference queries in DuckDB SQL that define the expected results over the source tables.

They live in the ``sql`` folder next to each query's code and favor readability over scalability. The tests
validate the Spark jobs against them.
"""

import re
from importlib.resources import files

# Shared CTEs that a statement can reference without defining them, in dependency order.
SHARED_TABLES = (
    "reports",
    "cleaned",
    "revisions",
    "merged",
    "enriched",
    "timeline",
    "legs",
    "parsed",
    "live",
    "timely",
    "airline_performance",
    "route_performance",
    "airport_performance",
    "monthly_trends",
    "delay_reasons",
    "key_figures",
)


def load_specification(package: str, name: str) -> str:
    """Load ``airside/<package>/sql/<name>.sql`` as a self-contained statement."""
    return prepend_shared_ctes(_read(package, name))


def prepend_shared_ctes(statement: str) -> str:
    """Prepend CTEs for the `SHARED_TABLES` that a statement depends on.

    A comment such as ``-- With merged in place of cleaned in enriched.`` overrides a CTE's input table.
    """
    ctes = []
    for table in reversed(SHARED_TABLES):
        if re.search(rf"\b(FROM|JOIN) {table}\b", "\n".join([statement, *ctes])):
            cte_sql = _read("operators", table)
            for new, old in re.findall(
                rf"-- With (\w+) in place of (\w+) in {table}\.", statement
            ):
                cte_sql = cte_sql.replace(f"FROM {old}", f"FROM {new}")
            ctes.insert(0, f"{table} AS MATERIALIZED (\n{cte_sql})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _read(package: str, name: str) -> str:
    return (
        files(f"airside.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
