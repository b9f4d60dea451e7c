"""Reference SQL (DuckDB dialect) stating what each job returns.

``sql/archive_views.sql`` defines the parsed tables as common table
expressions; each ``sql/<job>.sql`` continues that ``WITH`` list (or starts
its final ``SELECT``).  Tests run them on DuckDB over the same Parquet tables
and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGE = "climetric.plans.sql"
VIEWS_FILE = "archive_views.sql"


def _text(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def oracle_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = resources.files(SQL_PACKAGE).iterdir()
    return sorted(
        f.name[: -len(".sql")]
        for f in files
        if f.name.endswith(".sql") and f.name != VIEWS_FILE
    )


def oracle_query(name: str) -> str:
    """The reference SQL of one job, parsed views first."""
    return _text(VIEWS_FILE).rstrip() + "\n" + _text(f"{name}.sql")


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every job that has one."""
    return {name: oracle_query(name) for name in oracle_names()}
