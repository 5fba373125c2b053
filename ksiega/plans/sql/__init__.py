"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is one SELECT over the delivered tables, or over the
results of other files named on its first line (``-- needs: a, b``).
``reference_sql(name)`` inlines those as common table expressions, giving a
single statement that runs over views named like the delivered tables. The
tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _needs(_read(name)):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """One DuckDB statement for ``name`` with its inputs inlined."""
    deps = _ordered(name, [])
    body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in deps)
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    statement = "\n".join(lines).lstrip()
    if statement.upper().startswith("WITH "):
        # The statement's own common table expressions follow the inlined ones.
        return f"WITH {ctes},\n{statement[5:]}"
    return f"WITH {ctes}\n{statement}"


def available() -> list[str]:
    """Names of all reference statements."""
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))
