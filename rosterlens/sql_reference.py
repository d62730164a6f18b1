"""Reference SQL for the ready-to-run jobs, for cross-checking in another engine.

Each ``reference/<job>.sql`` file beside the code of a job states, in plain
SQL over the tables registered under their own names, what that job returns
for the arguments ``rosterlens.jobs`` uses.  Jobs that resolve profiles have
none; they are tested against written-out rows.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_queries() -> dict[str, str]:
    return {path.stem: path.read_text().strip() for path in sorted(_PACKAGE.glob("*/reference/*.sql"))}
