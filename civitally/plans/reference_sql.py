"""Reference SQL for the reports whose result can be stated exactly.

Each ``sql/<report>.sql`` computes the same table as the Spark report, in
plain SQL over the input tables registered under their own names.  Tests run
both and compare; the SQL is a second, independent statement of the rules.
Shared preambles (``-- {name}`` lines) are spliced in from ``sql/_<name>.sql``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_PLACEHOLDER = re.compile(r"^-- \{(\w+)\}$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def reference_sql(report: str) -> str:
    """Complete SQL text of one report."""
    return _PLACEHOLDER.sub(lambda m: _read(f"_{m.group(1)}.sql").rstrip("\n"), _read(f"{report}.sql"))


def reports_with_sql() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
