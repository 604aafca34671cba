"""Query plans of the library, grouped by subject.

Next to the code of many queries lies a ``.sql`` file with the same result stated
in plain SQL over the tables (registered as views under their names). The tests run
it in DuckDB as an independent statement of what the query must return.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
