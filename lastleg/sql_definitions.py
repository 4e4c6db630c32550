"""What each named query returns, stated in plain DuckDB SQL that the tests hold the jobs to.

A definition is the file ``sql/<name>.sql`` beside the query's module, and reads the input tables under
their own names. It builds on others by listing them in a line ``-- uses: one, another``, where
``one as another`` puts a variant in the place of a definition, or by embedding one whole as ``{name}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def definition_files() -> dict[str, Path]:
    """Every SQL definition in the library, by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """The named definition as one statement, with those it builds on as common table expressions."""
    bodies: dict[str, str] = {}

    def add(part: str, alias: str | None = None) -> None:
        if (alias or part) in bodies:
            return
        text = definition_files()[part].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                add(*used.split(" as "))
        bodies[alias or part] = _PLACEHOLDER_PATTERN.sub(
            lambda match: load_sql_definition(match[1]), text
        )

    add(name)
    expressions = ",\n".join(f"{part} AS (\n{body})" for part, body in bodies.items())
    return f"WITH {expressions}\nSELECT * FROM {name}"
