"""The reports restated in plain SQL, for DuckDB over the same tables.

Each ``.sql`` file lies beside the code that it describes and says what the result is, with no
regard for scale. The tests compare the two. A line ``-- uses: a, b`` makes the statements of
other files available under their names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """The text of every ``.sql`` file in the package, by name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_query(name: str) -> str:
    """A complete query that returns the named result."""
    return prepend_ctes(statements()[name])


def prepend_ctes(text: str) -> str:
    """Put the statements that ``text`` uses before it, as common table expressions."""
    tables = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(text)
    )
    return f"WITH {tables}\nSELECT * FROM (\n{text})" if tables else text


def _resolve_dependencies(text: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", text, flags=re.MULTILINE)
    direct = [name.strip() for line in lines for name in line.split(",")]
    needed = [
        used
        for name in direct
        for used in (*_resolve_dependencies(statements()[name]), name)
    ]
    return list(dict.fromkeys(needed))
