"""Reference SQL (DuckDB dialect) for checking jobs against an independent formulation.

`order_facts.sql` defines the shared import chain as common table
expressions; `*_fragment.sql` files continue them for a group of jobs; each
`<job>.sql` holds the final SELECT of one job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
SHARED = "order_facts"


INCLUDE = "-- include: "


def reference_sql(name: str) -> str:
    """Full SQL text for job `name`: the shared chain, any fragments it includes, then its final SELECT.

    A job file whose first lines read `-- include: <fragment>` continues the
    shared common table expressions with that fragment's.
    """
    tail = (_HERE / f"{name}.sql").read_text()
    parts = [(_HERE / f"{SHARED}.sql").read_text()]
    body = []
    for line in tail.splitlines():
        if line.startswith(INCLUDE):
            parts.append((_HERE / f"{line[len(INCLUDE):].strip()}.sql").read_text())
        else:
            body.append(line)
    return "\n".join(parts) + "\n" + "\n".join(body)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != SHARED and not p.stem.endswith("_fragment"))
