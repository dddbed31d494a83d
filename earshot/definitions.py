"""Reference SQL queries that define each job's expected output.

Each ``<job>.sql`` file sits next to the job's module and favors brevity over scalability. The queries
are written for DuckDB, and the tests compare the Spark jobs against them. Jobs with randomized,
approximate or model-based results have no reference query.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_PATHS = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/**/*.sql"))}


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return list(_SQL_PATHS)


def load_job_sql(job_name: str) -> str:
    """Load a job's reference SQL as a single query over views named after the input tables."""
    return with_shared_views(_SQL_PATHS[job_name].read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Wrap a query so that it can reference the views in ``shared_views.sql``."""
    views_sql = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views_sql}SELECT * FROM (\n{query})"
