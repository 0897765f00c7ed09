"""DuckDB reference SQL of the jobs whose result SQL can state exactly.

Each ``.sql`` file beside the job modules is named after the job it
describes and reads the input tables by their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Jobs whose SQL states the same formulas but can agree only to machine
# precision: the engines' exp and log1p differ in the last bit (DuckDB has no
# log1p, so ln(1 + x) stands in). Tests compare these with a tolerance.
MACHINE_PRECISION_ONLY = frozenset({"context_adjustment", "title_decay_curve", "weighted_view_value"})


def oracle_queries(exact_only: bool = False) -> dict[str, str]:
    """Reference SQL by job name; with ``exact_only``, only the jobs whose
    results equal the SQL's bit for bit."""
    return {
        p.stem: p.read_text()
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not (exact_only and p.stem in MACHINE_PRECISION_ONLY)
    }
