"""DuckDB reference queries that the tests use to verify plans with exact results.

Statements read the snapshot's tables as views. ``${name}`` expands to the statement in ``name.sql``.
"""

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def load_statement(name: str, folder: Path = FOLDER) -> str:
    """Load ``name.sql`` from ``folder``, recursively expanding placeholders with this package's statements."""
    sql = (folder / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
