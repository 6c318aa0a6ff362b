"""DuckDB SQL reference implementations of the exact queries, which the tests compare the Spark results against.

The statements are in `sql/`, one file per result. They favour clarity over speed and share no code with the
Spark jobs. `${name}` includes the statement from another file as a subquery. It references the input tables by
name, so an enclosing `WITH` can substitute other inputs. `${name part=other}` substitutes the statement `other`
wherever `name` includes `part`.
"""

import re
from importlib.resources import files

_SQL_DIR = files("firmlink.queries") / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)((?: \w+=\w+)*)\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named result."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def render_statement(name: str, **overrides: str) -> str:
    """Render the named statement with all includes expanded. `overrides` maps statement names to their replacements."""
    template = (_SQL_DIR / f"{overrides.pop(name, name)}.sql").read_text(
        encoding="utf-8"
    )

    def render_subquery(match: re.Match) -> str:
        inline_overrides = dict(
            assignment.split("=") for assignment in match[2].split()
        )
        return f"(\n{render_statement(match[1], **overrides | inline_overrides)})"

    return _INCLUDE_PATTERN.sub(render_subquery, template)
