"""SQL statements that state what a job returns, for checking the Spark jobs against an
independent engine (DuckDB) over the same raw tables. One ``<job>.sql`` file per job."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    return {p.name[:-4]: p.read_text() for p in resources.files(__name__).iterdir()
            if p.name.endswith(".sql")}
