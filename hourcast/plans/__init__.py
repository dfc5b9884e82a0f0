"""Jobs of a forecast run: each reads the run's tables from a folder and returns a DataFrame.

A job takes ``(spark, data_dir)`` plus an optional :class:`ForecastConfig`.
Jobs that store results write them under the run's :class:`Store`.
"""

from pathlib import Path


def reference_sql(name: str) -> str:
    """The DuckDB statement, kept beside the jobs, that states what job ``name`` returns."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (Path(__file__).parent / "sql").glob("*.sql"))
