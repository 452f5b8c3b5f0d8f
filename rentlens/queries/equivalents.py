"""Reference DuckDB SQL for cross-checking the results of the Spark queries.

Each `sql/<name>.sql` contains one SELECT with straightforward row-level logic that does not mirror the Spark
implementation. It may reference other files by name, and `{{macro: argument}}` expands to an entry of MACROS.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_WORD_END = r"\t-\r -&(-/:-<>-@\[-_{-~"
_SPACE = r"[\t-\r\x{85}\p{Z}]"
_IS_DECIMAL = (
    r"regexp_full_match(@@, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
_QUARTERS = [
    f"{month}_{year}"
    for year in range(2021, 2027)
    for month in ("mar", "jun", "sep", "dec")
][:21]

MACROS = {
    "title": (
        f"array_to_string(list_transform(regexp_extract_all(lower(trim(@@, ' ')), '[^{_WORD_END}]+|[{_WORD_END}]'), "
        "lambda word: upper(word[1]) || word[2:]), '')"
    ),
    "strip": f"regexp_replace(@@, '^{_SPACE}+|{_SPACE}+$', '', 'g')",
    "is_decimal": _IS_DECIMAL,
    "half_away": f"CASE WHEN {_IS_DECIMAL} THEN try_cast(round(try_cast(@@ AS DECIMAL(38, 15))) AS BIGINT) END",
    "half_even": (
        f"CASE WHEN {_IS_DECIMAL} THEN try_cast(CASE WHEN abs(try_cast(@@ AS DECIMAL(38, 15))) % 2 = 0.5 "
        "THEN trunc(try_cast(@@ AS DECIMAL(38, 15))) ELSE round(try_cast(@@ AS DECIMAL(38, 15))) END AS BIGINT) END"
    ),
    "quarter": "right(@@, 4) || '-Q' || list_position(['MAR', 'JUN', 'SEP', 'DEC'], upper(left(@@, 3)))",
    "suburb": r"regexp_replace(trim(regexp_replace(@@, '\s*\([0-9]+\)', '', 'g'), ' '), '^Wirrabel$', 'Wirrabel City')",
    "in_range": (
        "(NOT regexp_matches(@@, '[0-9]') "
        "OR try_cast(regexp_extract(@@, '[0-9]+') AS DOUBLE) BETWEEN 4000 AND 4179)"
    ),
    "name_time": (
        r"try_strptime(regexp_extract(@@, '^.+_([0-9]{8}_[0-9]{6})\.[A-Za-z0-9]+$', 1), '%Y%m%d_%H%M%S')"
    ),
    "name_prefix": r"regexp_extract(@@, '^(.+)_[0-9]{8}_[0-9]{6}\.[A-Za-z0-9]+$', 1)",
    "quarter_columns": ", ".join(
        f"max(@@) FILTER (column_name = '{name.upper()}') AS {name}"
        for name in _QUARTERS
    ),
}


def load_equivalent_sql(*folders: Path) -> dict[str, str]:
    """Return a self-contained statement for each .sql file in the folders, keyed by file stem."""
    queries = {
        path.stem: _expand_macros(path.read_text())
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", queries[name])
            if table in queries
        ]
        return list(
            dict.fromkeys(
                dep
                for table in direct_deps
                for dep in (*resolve_dependencies(table), table)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{queries[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in queries}


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+): (.+?)\}\}",
        lambda match: MACROS[match[1]].replace("@@", match[2]),
        sql,
    )
