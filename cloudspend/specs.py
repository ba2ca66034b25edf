"""Reference SQL that specifies the expected result of each query.

The ``sql`` folder next to each ``queries.py`` reimplements its queries in plain DuckDB SQL, written
for clarity rather than scale. The tests compare the two implementations. In these files,
``{{name}}`` expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    """Return whether the query has a SQL spec. Sketches and models cannot be expressed in SQL."""
    return name in _SQL_FILES


def load_spec_sql(name: str) -> str:
    """Load a query's fully expanded SQL, which reads views named after the input tables."""
    return expand_sql_template(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_template(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_spec_sql(match[1])})", sql)
