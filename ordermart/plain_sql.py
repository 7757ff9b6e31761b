"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries are in the `sql` directory next to each job's code and prioritize clarity over
performance. Tests compare job output against them. Each directory's `_views.sql` holds the common
table expressions (CTEs) that its queries share; the warehouse CTEs are available to all queries.
"""

from importlib.resources import files


def load_sql(package: str, name: str) -> str:
    """Load the query `name` from a subpackage and prepend the shared CTEs."""
    subpackages = dict.fromkeys(["warehouse", package])
    sql_dirs = [files("ordermart") / subpackage / "sql" for subpackage in subpackages]
    cte_files = [sql_dir / "_views.sql" for sql_dir in sql_dirs]
    ctes = ",\n".join(
        file.read_text("utf-8").strip() for file in cte_files if file.is_file()
    )
    query = (sql_dirs[-1] / f"{name}.sql").read_text("utf-8")
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query})"
