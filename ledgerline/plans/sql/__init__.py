"""Reference SQL for reports whose result SQL can state exactly.

Each ``<report>.sql`` file computes the same rows as the report of that name, written
independently in plain SQL over the stored tables, so tests can check one against the other.
The report instant in these files is the default report instant of :mod:`ledgerline.jobs`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
