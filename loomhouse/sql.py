"""Reference SQL kept beside the plans, for checking Spark results with DuckDB.

Each ``<name>.sql`` file beside a plan or stream states what one job returns in plain SQL over
the tables registered as views under their own names, at the current UTC
date. They are test material, not part of the Spark execution path.
"""

from __future__ import annotations

from importlib import resources


_PACKAGES = ("loomhouse.plans", "loomhouse.streaming")


def reference_sql(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for package in _PACKAGES
                  for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
