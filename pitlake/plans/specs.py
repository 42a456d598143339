"""Reference SQL queries in DuckDB's dialect, used to validate Spark's results.

Each ``sql/<name>.sql`` is one SELECT. A ``-- uses: a, b`` line declares dependencies on other files, which are
included as CTEs.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_spec_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the SQL file paths keyed by spec name."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {
        file.stem: file for folder in folders for file in sorted(folder.glob("*.sql"))
    }


def build_spec_sql(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Build a self-contained query for spec ``name`` over the input tables, with its dependencies as CTEs."""
    files = find_spec_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = files[spec_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(spec_name, f"{spec_name} AS (\n{sql})")

    add_cte(name)
    return f"WITH {',\n'.join(ctes.values())}\nSELECT * FROM {name}"
