"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<name>.sql`` file beside the jobs states what one job returns over
the raw tables ``store_days``, ``store_info``, ``future_days`` and
``fold_plan``. A first line ``-- uses: a, b`` names other files whose
results it reads; :func:`reference_sql` inlines them as common table
expressions in dependency order.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with its dependencies as CTEs."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (n,))}")
        for dep in _uses(_text(n)):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_text(n).rstrip().rstrip(';')}\n)" for n in order]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}\n"
