"""Reference SQL queries that define each job's output, stored in ``sql/`` directories next to the job code.

The queries target DuckDB, read views named after the input tables, and favor readability over
performance. The tests compare each job's output with its reference query.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
_SHARED_TERMS_PATH = PACKAGE_DIR / "shared_terms.sql"


def load_definitions(root: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load the reference queries under ``root``, keyed by job name and prefixed with the shared SQL definitions."""
    shared_sql = _SHARED_TERMS_PATH.read_text(encoding="utf-8")
    return {
        path.stem: f"{shared_sql}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in sorted(root.rglob("sql/*.sql"))
    }
