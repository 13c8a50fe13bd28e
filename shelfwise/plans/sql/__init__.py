"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<query>.sql`` file is the final SELECT of one job over the raw tables
(registered as views named after them).  Its first line lists the shared
fragments it needs (``reviews``, ``catalog``, ``requests``, ``exports``); ``statement``
prepends them as one WITH clause.  An optional second line
``-- review filter: <predicate>`` restricts the review lines read.  Tests run these statements in DuckDB and
compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_ORDER = ["reviews", "catalog", "requests", "exports"]


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    needs = lines[0].removeprefix("-- needs:").split()
    review_filter = "TRUE"
    if len(lines) > 1 and lines[1].startswith("-- review filter:"):
        review_filter = lines[1].removeprefix("-- review filter:").strip()
        lines = lines[1:]
    body = "\n".join(lines[1:])
    fragments = [(_HERE / f"_{part}.sql").read_text().strip().replace("{review_filter}", review_filter)
                 for part in _ORDER if part in needs]
    if not fragments:
        return body
    if body.lstrip().upper().startswith("WITH "):
        body = ",\n" + body.lstrip()[5:]
        return "WITH " + ",\n".join(fragments) + body
    return "WITH " + ",\n".join(fragments) + "\n" + body
