"""The queries stated once more as plain DuckDB SQL, which the tests compare them with.

Each file in ``sql/`` is named for what it computes and may select from the input tables and from other files.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def bodies() -> dict[str, str]:
    """The text of every statement by its name."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in files
    }


def statement(name: str) -> str:
    """One statement that needs nothing but the input tables."""
    steps = ",\n".join(
        f"{step} AS (\n{bodies()[step]}\n)"
        for step in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    used = [
        other
        for other in re.findall(r"\b(?:FROM|JOIN) (\w+)", bodies()[name])
        if other in bodies()
    ]
    return [
        *(
            step
            for other in dict.fromkeys(used)
            for step in _resolve_dependencies(other)
        ),
        name,
    ]
