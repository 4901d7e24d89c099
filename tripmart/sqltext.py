"""Expected-result SQL texts, in the DuckDB dialect, stating what some jobs return.

Each text sits beside the job it describes, as ``<job>.sql``.  Texts over
facts read a ``facts`` relation; :func:`with_valid_facts` defines it from the
``bronze_trips`` table with the fact rules written out in plain SQL.  The
tests run these texts in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_file(relative: str) -> str:
    """The text of ``tripmart/<relative>``."""
    return (_HERE / relative).read_text().strip().rstrip(";")


def with_valid_facts(body: str) -> str:
    """``body`` with a ``facts`` relation of valid fact rows over ``bronze_trips``."""
    facts = sql_file("operators/valid_facts.sql")
    return f"WITH facts AS (\n{facts}\n)\nSELECT * FROM (\n{body}\n) AS result"


def report_sql(name: str) -> str:
    """Expected-result SQL of a fact report in ``plans/``."""
    return with_valid_facts(sql_file(f"plans/{name}.sql"))


def with_conformed_raw(body: str) -> str:
    """``body`` with a ``raw`` relation: every raw row of both layouts, conformed."""
    raw = sql_file("operators/conformed_raw.sql")
    return f"WITH raw AS (\n{raw}\n)\nSELECT * FROM (\n{body}\n) AS result"


def with_star_keys(body: str) -> str:
    """``body`` with ``facts`` and ``star_keys`` (fact keys per role with matching dimension rows)."""
    keys = sql_file("plans/star_keys.sql")
    facts = sql_file("operators/valid_facts.sql")
    return (f"WITH facts AS (\n{facts}\n), star_keys AS (\n{keys}\n)\n"
            f"SELECT * FROM (\n{body}\n) AS result")


def dq_threshold_breaches_sql() -> str:
    """Expected-result SQL of the threshold report over ``facts`` and the column NULL rates."""
    facts = sql_file("operators/valid_facts.sql")
    nulls = sql_file("operators/column_null_rates.sql")
    body = sql_file("operators/dq_threshold_breaches.sql")
    return (f"WITH facts AS (\n{facts}\n), null_rates AS (\n{nulls}\n)\n"
            f"SELECT * FROM (\n{body}\n) AS result")
