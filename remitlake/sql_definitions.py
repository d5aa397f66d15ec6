"""Reference SQL statements that the tests compare job output against.

Each package stores its statements in `sql/<name>.sql`, in the DuckDB dialect. A statement references raw
tables and other statements by name. `<name>_on_2025_01_01` is the point-in-time variant of a statement:
it reads only rows loaded before that date and uses that date as `as_of`.

DuckDB uses floating-point division, so the statements scale both operands to integers first, as in
`round(1000000 * paid / (100 * billed)) / 100`. A tie is then an exact half and rounds away from zero.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from remitlake.settings import DEFAULT_AS_OF
from remitlake.sources.schemas import LOADED_AT, SOURCE_SCHEMAS

_TABLE_REFERENCE_PATTERN = re.compile(r"(?<=\bFROM |\bJOIN )\w+")
_DATED_NAME_PATTERN = re.compile(r"(\w+)_on_(\d{4}_\d\d_\d\d)")


def names() -> set[str]:
    return set(_files())


def build_standalone_query(name: str) -> str:
    """Build a single query over the raw tables, with the named statement and its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = sorted(
                set(
                    filter(
                        _resolve_statement,
                        _TABLE_REFERENCE_PATTERN.findall(_resolve_statement(current)),
                    )
                )
            )
            pending += dependencies[current]
    ctes = (
        f"{cte_name} AS (\n{_resolve_statement(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    statements = {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }
    return {**statements, "as_of": f"SELECT DATE '{DEFAULT_AS_OF}'"}


def _resolve_statement(name: str) -> str | None:
    if not (dated_match := _DATED_NAME_PATTERN.fullmatch(name)):
        return _files().get(name)
    base_name, suffix = dated_match.groups()
    date_literal = f"DATE '{suffix.replace('_', '-')}'"
    if base_name == "as_of":
        return f"SELECT {date_literal}"
    if base_name in SOURCE_SCHEMAS:
        return f"SELECT * FROM {base_name} WHERE {LOADED_AT} < {date_literal}"
    date_dependent_names = names() | SOURCE_SCHEMAS.keys()
    return _TABLE_REFERENCE_PATTERN.sub(
        lambda ref: (
            f"{ref[0]}_on_{suffix}" if ref[0] in date_dependent_names else ref[0]
        ),
        _files()[base_name],
    )
