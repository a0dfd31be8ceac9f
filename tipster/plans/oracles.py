"""Reference SQL of queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, over the raw tables registered as
views under their own names, what the job of the same name returns.  Files
built on accepted predictions share the acceptance rules of
``accepted_predictions.cte``, spliced in where they say ``{accepted}``;
pricing files share ``priced_usage.cte`` and ``priced_sandbox.cte`` likewise.
The test suite runs them in DuckDB and compares row multisets with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


FRAGMENTS = {"accepted": "accepted_predictions.cte", "priced_usage": "priced_usage.cte",
             "priced_sandbox": "priced_sandbox.cte"}


def expand(text: str) -> str:
    """Splice the shared fragments into a reference SQL text."""
    for k, f in FRAGMENTS.items():
        text = text.replace("{" + k + "}", (SQL_DIR / f).read_text())
    return text


def queries_in(folder: Path) -> dict[str, str]:
    """Reference SQL of every ``<query>.sql`` file of a folder, expanded."""
    return {p.stem: expand(p.read_text()) for p in sorted(Path(folder).glob("*.sql"))}


def oracle_queries() -> dict[str, str]:
    return queries_in(SQL_DIR)
