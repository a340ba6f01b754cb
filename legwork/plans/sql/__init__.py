"""DuckDB SQL reference implementations of the reports, used to test the Spark jobs.

The queries favour clarity over scalability and share no code with the jobs. Each file is named
after the table it computes and reads the raw tables by name. Its `-- uses:` header lists the
files it depends on, and `@name(column)` expands to one of the macros below.
"""

from __future__ import annotations

import re
from importlib import resources

_MACROS = {
    "code": (
        r"coalesce(upper(regexp_replace(@text({0}), "
        r"'^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), 'NAN')"
    ),
    "text": (
        "CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', "
        "'-nan', 'None', '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', "
        "'-1.#QNAN') THEN {0} END"
    ),
    "number": (
        r"CASE WHEN regexp_full_match({0}, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*') "
        "AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "date": (
        r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d?-\d\d?( \d\d:\d\d:\d\d)?') "
        "THEN try_strptime({0}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END"
    ),
    "proper": "(regexp_full_match({0}, '[A-Z][A-Z][A-Z]') AND {0} <> 'NAN')",
    "z": (
        "CASE WHEN min({0}) OVER peers = max({0}) OVER peers THEN 0 "
        "ELSE ({0} - avg({0}) OVER peers) / stddev_pop({0}) OVER peers END"
    ),
}


def has_statement(name: str) -> bool:
    """Return whether the table has a reference query. Models, sketches and samples do not."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named table."""
    return expand(_read_sql_file(name))


def expand(query: str) -> str:
    """Inline a query's dependencies as CTEs and expand its macros."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(name)})" for name in _resolve_dependencies(query)
    )
    sql = f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
    for macro, template in _MACROS.items():
        for column in set(re.findall(rf"@{macro}\(([\w.]+)\)", sql)):
            sql = sql.replace(f"@{macro}({column})", template.format(column))
    return sql


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    header = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    dependencies = []
    for name in header[1].split(", ") if header else ():
        dependencies += [*_resolve_dependencies(_read_sql_file(name)), name]
    return list(dict.fromkeys(dependencies))
