"""Reference SQL that states what some queries return, for DuckDB over the same tables.

Each ``.sql`` file beside a plan is named for what it computes. The files are
used by the tests to check the Spark plans against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def load(name: str, package: str = "brewlake.plans") -> str:
    """The text of ``<name>.sql`` in ``package`` (the plans, or ``brewlake.streaming``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
