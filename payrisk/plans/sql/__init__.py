"""Reference SQL (DuckDB dialect) stating what each folder job returns.

Each file reads the store's tables as views named after them (``txns``,
``merchants``, ...) and computes the same rows as the job of the same name in
:mod:`payrisk.plans.folder`, with the same default parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
