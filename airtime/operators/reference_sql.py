"""Reference SQL for the queries, kept as ``.sql`` files in the ``sql`` folder beside this module.

Each file states in plain SQL (DuckDB dialect, tables as views under their own
names) what one query returns. Tests run the Spark query and the SQL over the
same tables and compare the rows. Run parameters appear as tokens that
``render`` replaces with literals:

``:as_of`` (DATE), ``:now`` (TIMESTAMP), ``:days`` (export days, NULL or 0 read
as 1), ``:force``, ``:offset_seconds``, ``:threshold``, ``:image_host`` and ``:partners``
(a list of strings). A line ``:part(name)`` stands for the file of that name in
``sql/parts``, the beginning that several queries share.
"""

from __future__ import annotations

import os
import re

from airtime.config import GuideParams

PART = re.compile(r":part\((\w+)\)\n")
SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def render(sql: str, params: GuideParams) -> str:
    tokens = {
        ":offset_seconds": str(params.offset_seconds),
        ":image_host": _quote(params.image_host),
        ":threshold": str(params.short_threshold),
        ":partners": "[" + ", ".join(_quote(p) for p in params.partners) + "]",
        ":as_of": f"DATE '{params.as_of.isoformat()}'",
        ":now": f"TIMESTAMP '{params.now.isoformat(sep=' ')}'",
        ":days": str(params.export_days),
        ":force": _quote(params.force),
    }
    for token, value in tokens.items():
        sql = sql.replace(token, value)
    return sql


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _read(*path: str) -> str:
    with open(os.path.join(SQL_DIR, *path), encoding="utf-8") as handle:
        return handle.read()


def load(name: str, params: GuideParams) -> str:
    return render(PART.sub(lambda part: _read("parts", f"{part[1]}.sql"), _read(f"{name}.sql")), params)


def load_all(params: GuideParams) -> dict[str, str]:
    return {name: load(name, params) for name in names()}
