"""Reference implementations in plain DuckDB SQL, written for obvious correctness rather than speed.

Each ``.sql`` file is one ``SELECT`` named for what it computes. It reads the network's tables and the
results of the dependencies listed in its ``-- uses:`` directive. A ``-- repeats:`` directive inlines another
statement, whose table names then resolve in the enclosing scope. The tests compare every query with its file.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

STATEMENT_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPEATS_DIRECTIVE = re.compile(r"^-- repeats: (\w+)$", re.MULTILINE)


def load_statements(folders: Iterable[Path] = STATEMENT_FOLDERS) -> dict[str, str]:
    """Return self-contained SQL statements keyed by name, with their dependencies prepended as CTEs."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_DIRECTIVE.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *(cte for dep in direct_deps for cte in resolve_dependencies(dep)),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {_REPEATS_DIRECTIVE.sub(lambda match: build_statement(match[1]), ctes)}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
