"""DuckDB SQL equivalents of the plans, written against views named after the tables.

`sql/<plan>.sql` holds one plan's query. A `$name` placeholder expands to the subquery in `sql/parts/<name>.sql`.
"""

from importlib import resources
from string import Template

_SQL_DIR = resources.files(__package__) / "sql"


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Render a plan's SQL template, recursively expanding subquery placeholders."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            part: f"(\n{render_sql(f'parts/{part}')})"
            for part in template.get_identifiers()
        }
    )
