"""Independent DuckDB SQL for the deterministic jobs, used to cross-check them.

Each file computes one result. It reads the landed tables (pos_transactions,
pos_csv_lines, txn_loads, forecast_history) as views under their own names,
and other results by the name of their file. Leading comment lines declare:

    -- reads: name, name            results the file builds on
    -- over: input=replacement      run the whole chain it reads on another input

query() inlines every result a file reads, transitively, as common table
expressions, so its text runs on the landed tables alone. With ``over``, the
named input is swapped for the replacement throughout the chain (for example
the silver cleaning over the latest delivered versions instead of every
landed row); one query uses one version of each result.
"""

import re
from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _header(name: str, key: str) -> list:
    prefix = f"-- {key}:"
    for line in load(name).splitlines():
        if not line.startswith("--"):
            break
        if line.startswith(prefix):
            return [v.strip() for v in line[len(prefix):].split(",") if v.strip()]
    return []


def reads(name: str) -> list:
    """The results (other files) that a file reads."""
    return _header(name, "reads")


def swaps(name: str) -> dict:
    """Inputs a file replaces throughout the chain it reads."""
    return dict(entry.split("=", 1) for entry in _header(name, "over"))


def _body(name: str, subs: dict) -> str:
    text = "\n".join(line for line in load(name).splitlines() if not line.lstrip().startswith("--")).strip()
    for old, new in subs.items():
        # Tables only, as a column may have the same name.
        text = re.sub(rf"(?i)(?<=from |join ){re.escape(old)}\b", new, text)
    return text


def _dependencies(name: str, seen: list, subs: dict) -> list:
    for dep in reads(name):
        dep = subs.get(dep, dep)
        if dep not in seen:
            _dependencies(dep, seen, subs)
            seen.append(dep)
    return seen


def query(name: str) -> str:
    """The file's SQL with every result it reads defined before it."""
    subs = swaps(name)
    deps = _dependencies(name, [], subs)
    body = _body(name, subs)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d, subs)}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def with_silver(name: str) -> str:
    """A mart's SQL over the landed tables (the marts read the silver rows)."""
    return query(name)


def available() -> list:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
