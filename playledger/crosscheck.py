"""DuckDB reference queries for validating job results on small datasets.

The queries live in the ``sql`` folders next to the code and implement the same logic as simply as possible,
with no regard for scale. A file can declare dependencies on other files with a line such as::

    -- uses: source_events=decoded_events, hourly_video_metrics

where ``a=b`` defines the relation ``a`` using the file ``b``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_sql_with_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Return a file's SQL, adding the relations it uses to ``ctes`` in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            cte_name, _, override = dependency.partition("=")
            if cte_name not in ctes:
                ctes[cte_name] = _load_sql_with_dependencies(override or cte_name, ctes)
    return sql


def has_reference_sql(job_name: str) -> bool:
    """Return whether the job has a reference query. Estimation and model jobs do not."""
    return job_name in _SQL_FILES


def build_reference_sql(job_name: str) -> str:
    """Build the job's reference query for its default parameters, over views named after the input tables."""
    ctes: dict[str, str] = {}
    ctes["result"] = _load_sql_with_dependencies(job_name, ctes)
    definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result"
