"""Reference SQL for jobs that create keys: every column except the new key.

The new ``flag_id`` values of these jobs are only required to be distinct
and unused, so the SQL states all other columns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
