"""Reference SQL for jobs whose result plain SQL states exactly.

Each file beside this module computes one job's result in DuckDB's dialect
over views named after the tables (text_records, ..., group_commits). The
tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
