"""SQL statements of what several jobs return, for checking them with an independent engine.

Each ``sql/<name>.sql`` file states one job's result over the landed tables, registered as
views under their table names (DuckDB dialect); ``@name@`` stands for another job's
statement. Jobs that need a stemmer, a model or a
stream have no statement here; they are checked against brute-force versions instead.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    for name in out:
        out[name] = re.sub(r"@(\w+)@", lambda other: f"(\n{out[other[1]]}\n)", out[name])
    return out
