"""Reference SQL definitions of the jobs.

Each package stores its queries in its `sql` folder. They are written for DuckDB, favouring clarity
over scalability, and serve as documentation and as an independent check of the Spark code.
"""

from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Load the reference query for every job expressible in SQL, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
