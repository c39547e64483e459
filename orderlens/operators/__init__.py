"""DataFrame-to-DataFrame operators: every report is a lazy composition of
built-in Spark relational operators.

Some queries also carry a reference statement in plain SQL (``sql/<name>.sql``)
that states the same result in its most literal, unoptimised form, over views
named like the raw tables.  They document the semantics and let tests check
each rewritten plan against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement for query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have a reference SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
