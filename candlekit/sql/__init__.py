"""DuckDB statements that state what some jobs return, used as test oracles.

Each ``<job>.sql`` file is a query over the landed tables registered as views
under their own names. A first line ``-- uses: a, b`` pulls in the shared
common table expressions ``a.sql`` and ``b.sql`` of the ``common`` folder.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    ctes: list[str] = []
    if first.startswith("-- uses:"):
        for part in first[len("-- uses:"):].split(","):
            ctes.append((HERE / "common" / f"{part.strip()}.sql").read_text().strip())
        text = "\n".join(text.splitlines()[1:])
    if not ctes:
        return text
    return "WITH " + ",\n".join(ctes) + "\n" + text.strip()
