"""Render values as SQL literals, for predicates that are persisted or contain many values."""

import re
from collections.abc import Collection
from itertools import batched

# Spark pushes longer IN lists down to Parquet only as a set, which the page index treats as a range.
_VALUES_PER_LIST = 10


def sql_text(value: str) -> str:
    """Render a SQL string literal. Strings with special characters are hex-encoded so parser settings cannot affect them."""
    return (
        f"'{value}'"
        if re.fullmatch(r"[\w .:+-]*", value)
        else f"string(X'{value.encode().hex()}')"
    )


def in_list_sql(column: str, values: Collection[int] | Collection[str]) -> str:
    """Build a SQL IN predicate over integers or strings, or `false` if `values` is empty."""
    literals = (
        sql_text(value) if isinstance(value, str) else str(value)
        for value in sorted(values)
    )
    return f"{column} IN ({', '.join(literals)})" if values else "false"


def pushdown_in_list_sql(column: str, values: Collection[int] | Collection[str]) -> str:
    """Like `in_list_sql`, but split into short IN lists so that Parquet can skip pages that cannot match."""
    return f"({' OR '.join(in_list_sql(column, batch) for batch in batched(sorted(values), _VALUES_PER_LIST)) or 'false'})"
