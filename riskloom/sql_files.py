"""Load the ``.sql`` files packaged alongside the jobs.

Each file is a DuckDB reference query for all or part of a job's output, not optimized for scale.
Tests compare the job's output against it. ``{{other}}`` includes the query in ``other.sql`` from
the same package, and ``{{some.package.other}}`` includes one from another package.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(?:([\w.]+)\.)?(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load ``name.sql`` from ``package``, expanding its includes as subqueries."""
    sql = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1] or package, match[2])})", sql
    )
