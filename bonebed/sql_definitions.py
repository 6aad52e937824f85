"""Reference SQL definitions of the jobs, in DuckDB's dialect.

A definition specifies what a job returns, without regard to scale, over views named after the input tables. The
tests compare each job with its definition. Shared CTEs, such as ``clean_rows``, are in ``fossils/sql`` and are
prepended to the definitions that reference them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each CTE may reference those before it.
_SHARED_CTES = (
    "all_datasets",
    "all_periods",
    "raw_rows",
    "normalized_rows",
    "export_fields",
    "export_cells",
    "export_rows",
    "ingested_rows",
    "newest_revisions",
    "upserted_rows",
    "clean_rows",
    "binned_rows",
    "placed_rows",
    "site_genera",
    "screened_rows",
    "loadable_rows",
    "matched_facts",
    "selected_facts",
)

# This directive makes the clean_rows CTE read from the named relation instead of raw_rows.
_CLEANS_DIRECTIVE_PATTERN = re.compile(r"^-- cleans: (\w+)$", re.MULTILINE)


def get_sql_definition(job: Callable, suffix: str = "") -> str | None:
    """Return the full SQL statement for a job's result, or for the part named by ``suffix``, or None if undefined."""
    package = job.__module__.rpartition(".")[0]
    if (
        not package
        or not (
            sql_file := files(package) / "sql" / f"{job.__name__}{suffix}.sql"
        ).is_file()
    ):
        return None
    query = sql_file.read_text(encoding="utf-8")
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            cte_sql = (files("bonebed.fossils") / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            if name == "clean_rows" and (
                directive := _CLEANS_DIRECTIVE_PATTERN.search(query)
            ):
                cte_sql = cte_sql.replace("raw_rows", directive.group(1))
            ctes.insert(0, f"{name} AS (\n{cte_sql})")
    with_clause = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM (\n{query})"
