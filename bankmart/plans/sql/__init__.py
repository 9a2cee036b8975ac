"""DuckDB reference SQL for the models and reports, one file per query.

Each file states what one query returns, written independently of the Spark
code, and the tests compare the two. A file may start with
``-- requires: a, b`` to read other models; :func:`reference_sql` puts those
(and what they require) in front as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    requires: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- requires:"):
            requires = [r.strip() for r in line.split(":", 1)[1].split(",") if r.strip()]
    return requires, text.strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with the models it reads inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _read(n)[0]:
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _read(name)[1]
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
