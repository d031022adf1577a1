"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in a ``sql`` directory next to its query's code. They favour clarity over scalability; the
tests compare their results with the Spark jobs. A ``${name}`` placeholder references another definition.
"""

from pathlib import Path
from string import Template

PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load the SQL definition ``name`` and recursively expand the definitions it references."""
    for path in PACKAGE_DIR.glob(f"*/sql/{name}.sql"):
        return expand_sql(path.read_text(encoding="utf-8"))
    raise KeyError(f"no SQL definition is called {name!r}")


def expand_sql(statement: str) -> str:
    """Replace each ``${name}`` placeholder with its definition as a parenthesized subquery."""
    template = Template(statement)
    return template.safe_substitute(
        {
            name: f"(\n{load_sql_definition(name)})"
            for name in template.get_identifiers()
        }
    )
