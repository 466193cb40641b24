"""Runnable jobs over a warehouse folder of stored tables.

Each job takes ``(spark, root, **parameters)``, reads the tables it needs from
``root`` (``root/<table>.parquet``) with their declared schemas, and returns a
lazy DataFrame. Stream jobs drain their input with an available-now trigger
into fresh folders under the session's checkpoint folder and return the
stored result.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"^-- include (\w+)\((.*)\)\s*$", re.M)


def expand_sql(text: str, folder: Path = SQL_DIR) -> str:
    """Inline ``-- include name(k=v, ...)`` lines with the named fragment, its ``{k}`` filled in."""

    def inline(m: re.Match) -> str:
        params = dict(p.strip().split("=", 1) for p in m.group(2).split(",") if p.strip())
        fragment = (folder / f"{m.group(1)}.sql").read_text()
        for key, value in params.items():
            fragment = fragment.replace("{" + key + "}", value)
        return fragment.rstrip()

    return _INCLUDE.sub(inline, text)


def reference_sql(name: str, folder: Path = SQL_DIR) -> str:
    """DuckDB SQL stating what a job returns, over views named after the stored tables."""
    return expand_sql((folder / f"{name}.sql").read_text(), folder)


def reference_sql_names(folder: Path = SQL_DIR) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql") if not p.stem.startswith("_"))
