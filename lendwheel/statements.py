"""Reference SQL statements used to verify query results.

Each query's statement is in ``sql/<query name>.sql`` next to its module, written for DuckDB against
the input tables. A ``${name}`` placeholder expands to the named statement as a subquery.
"""

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def get_query_sql(query: Callable) -> str | None:
    """Return the query's SQL, or ``None`` if it produces an estimate, sample, model or free text."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return load_statement(query.__name__) if path.exists() else None


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
