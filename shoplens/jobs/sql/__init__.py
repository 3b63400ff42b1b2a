"""Reference SQL for the jobs, one ``<job name>.sql`` file per job.

Each file states in DuckDB SQL what its job returns over the shop tables,
registered as views under their table names. Tests compare each job with its
file. Jobs whose result depends on a model, a run timestamp, a sketch or a
cap have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
