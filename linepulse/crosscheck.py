"""Reference DuckDB SQL for verifying the Spark query results independently.

Each statement is stored in the `sql` folder of its query's package and expects the exported tables as
views and UTC as the time zone. A `${other}` placeholder expands to the named statement as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the SQL for `name`, recursively inlining referenced statements as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    )
