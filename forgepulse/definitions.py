"""Plain SQL definitions of the exact reports, in DuckDB's dialect.

A definition says what a report means with no regard for scale, and shares no code with it. The
tests compare the two, and an analyst can run one on a small extract whose tables are registered
under their names. Each lies in the ``sql`` folder of its report's package and may use the views in
``shared_views.sql``.
"""

from importlib.resources import files

from forgepulse.rules import ScoringRules
from forgepulse.sources.rule_tables import rules_to_rows


def build_report_sql(package: str, name: str, rules: ScoringRules | None = None) -> str:
    """The complete statement of report ``name``; any ``rules`` stand in for the rule tables."""
    query = with_shared_views(
        files(package).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )
    return (
        query
        if rules is None
        else f"WITH {_build_rule_ctes(rules)}\nSELECT * FROM (\n{query})"
    )


def with_shared_views(statement: str) -> str:
    """Make a statement that uses the shared views self-contained."""
    views = files(__package__).joinpath("shared_views.sql").read_text("utf-8")
    return f"{views}\nSELECT * FROM (\n{statement})"


def _build_rule_ctes(rules: ScoringRules) -> str:
    return ",\n".join(
        f"{table}({', '.join(rows[0])}) AS (VALUES {', '.join(map(_row, rows))})"
        for table, rows in rules_to_rows(rules).items()
    )


def _row(row: dict) -> str:
    return f"({', '.join(map(_to_sql_literal, row.values()))})"


def _to_sql_literal(value: str | float) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else repr(value)
    )
