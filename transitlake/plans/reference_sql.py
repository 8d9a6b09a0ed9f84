"""Reference SQL for the queries, used by the tests as an independent check.

Each ``sql/<name>.sql`` file is one SELECT over the raw feed tables (registered
as views under their own names) or over other files' results, referenced by
file name. ``reference_sql(name)`` inlines every referenced file as a common
table expression, in dependency order, so the result is one statement that
DuckDB or Spark SQL can run as is.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@cache
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _strip_comments(text: str) -> str:
    return re.sub(r"--[^\n]*", "", text)


def _deps(name: str) -> list[str]:
    bodies = _bodies()
    code = _strip_comments(bodies[name])
    return [other for other in bodies if other != name and re.search(rf"\b{other}\b", code)]


def names() -> list[str]:
    """Every query with reference SQL."""
    return list(_bodies())


def reference_sql(name: str) -> str:
    """One self-contained statement for ``name``."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle in reference SQL: {stack + (n,)}")
        for d in _deps(n):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    bodies = _bodies()
    ctes = [f"{n} AS (\n{_strip_comments(bodies[n]).strip()}\n)" for n in order[:-1]]
    main = _strip_comments(bodies[name]).strip()
    if not ctes:
        return main
    m = re.match(r"(?i)^with(\s+recursive)?\s", main)
    if m:
        head = "WITH RECURSIVE " if m.group(1) else "WITH "
        return head + ",\n".join(ctes) + ",\n" + main[m.end():].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + main
