"""End-to-end jobs over a folder of estate tables, one function per job.

Some jobs have a reference statement in SQL beside their code
(``<job>.sql`` in this folder).  It states the job's result over the same
tables registered as views and is used to test the Spark plan against an
independent engine.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, from the ``.sql`` files of this folder."""
    here = Path(__file__).parent
    return {p.stem: p.read_text() for p in sorted(here.glob("*.sql"))}
