"""Registry of the ready-to-run queries and their DuckDB reference SQL."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from claimlake.queries import (
    dashboard,
    deliveries,
    jobs,
    models,
    patients,
    predictions,
    products,
    providers,
    quality,
    spending,
    streams,
)

Query = Callable[..., DataFrame]

# Queries in these modules accept any ClaimsDataset in place of an input directory.
REPORT_MODULES = (
    models,
    quality,
    dashboard,
    spending,
    patients,
    providers,
    predictions,
    products,
)
MODULES = (jobs, deliveries, *REPORT_MODULES, streams)

SQL_FOLDER = files("claimlake.queries") / "sql"


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    return discover_queries(*MODULES)


def has_plain_sql(name: str) -> bool:
    return (SQL_FOLDER / f"{name}.sql").is_file()


def load_duckdb_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` as a single DuckDB statement over the input tables, with the model CTEs prepended."""
    models_sql, query_sql = (
        (SQL_FOLDER / f"{stem}.sql").read_text() for stem in ("_models", name)
    )
    return f"WITH\n{models_sql}SELECT * FROM (\n{query_sql})"
