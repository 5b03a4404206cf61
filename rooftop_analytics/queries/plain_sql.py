"""Load the ``.sql`` files that reimplement the queries in DuckDB SQL, using brute force where necessary."""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)

# Check isfinite explicitly: Parquet statistics exclude NaN, so DuckDB may optimize away a range check as redundant.
_VALID_POINT_SQL = (
    "coalesce(isfinite({0} + {1}) AND abs({0}) <= 90 AND abs({1}) <= 180, false)"
)

# Shared SQL expressions, invoked in the .sql files as $name(argument, ...).
_SQL_MACROS = {
    "valid": _VALID_POINT_SQL,
    "padded": "CASE WHEN regexp_full_match({0}, '[0-9]{{1,4}}') THEN lpad({0}, 5, '0') ELSE {0} END",
    "km": """(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({2} - {0}) / 2), 2)
        + cos(radians({0})) * cos(radians({2}))
          * pow(sin(radians(if({3} = -180, 180, {3}) - {1}) / 2), 2)))))""",
    "geohash": "CASE WHEN "
    + _VALID_POINT_SQL
    + """ THEN [
        array_to_string([
            '0123456789bcdefghjkmnpqrstuvwxyz'[1 + list_sum([
                ((axes[1 + b % 2] >> (29 - b // 2)) & 1) << (4 - b % 5) FOR b IN range(5 * c, 5 * c + 5)
            ])::INT] FOR c IN range({2})], '')
        FOR axes IN [[greatest(try_cast(ceil({1} / (360 / 2 ** 30)) AS BIGINT) + (1 << 29) - 1, 0),
                      greatest(try_cast(ceil({0} / (180 / 2 ** 30)) AS BIGINT) + (1 << 29) - 1, 0)]]][1] END""",
}


def names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return sorted(_files())


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` over the input tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, re.sub(r"\$(\w+)\(([^()]*)\)", _expand_macro, sql))

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    return _SQL_MACROS[call[1]].format(*call[2].split(", "))


def _files() -> dict:
    topic_dirs = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    sql_files = (
        file
        for topic_dir in topic_dirs
        for file in topic_dir.iterdir()
        if file.name.endswith(".sql")
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}
