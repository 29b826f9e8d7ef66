"""The jobs.  Each public job takes a session and the folder holding the input
tables and returns a DataFrame; lower-level builders take DataFrames."""

from importlib import resources


def query_sql(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns, over tables registered
    as views under their own names; used to check the Spark jobs."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    """Names of the jobs that have SQL stating their result."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
