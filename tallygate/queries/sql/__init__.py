"""What the queries return, stated a second time in plain SQL for DuckDB, to test them against.

``<query>.sql`` reads the tables of a data folder as views under their own names. The steps that
several statements share are in ``shared/``; a statement names those it needs on a ``-- uses:``
line. ``step as name`` puts a step in the place of a table, so that other steps read it instead.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_STEP_PATTERN = re.compile(r"(\w+)(?: as (\w+))?")


def load_statements(package: str = __name__) -> dict[str, str]:
    """Each statement of a package by its query's name, complete with the steps that it uses."""
    scripts = sorted(files(package).iterdir(), key=lambda script: script.name)
    return {
        script.name.removesuffix(".sql"): prepend_shared_steps(
            script.read_text(encoding="utf-8")
        )
        for script in scripts
        if script.name.endswith(".sql")
    }


def prepend_shared_steps(statement: str) -> str:
    """Put the shared steps that a statement uses in front of it."""
    steps: dict[str, str] = {}

    def gather(text: str) -> None:
        for name, alias in _STEP_PATTERN.findall(
            ", ".join(_USES_PATTERN.findall(text))
        ):
            step = (files(__name__) / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            gather(step)
            steps.setdefault(name, f"{alias or name} AS (\n{step})")

    gather(statement)
    if not steps:
        return statement
    return "WITH " + ",\n".join(steps.values()) + f"\nSELECT * FROM (\n{statement})"
