"""Ready-to-run jobs. Each takes a session and a folder of Parquet tables, runs end to end and returns its result.

Dates default to the reporting calendar in `tillmark.plans.dates`. Exports and stored tables are
written to a new folder under `spark.checkpoint.dir`.
"""

from importlib.resources import files


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference query that tests use to validate a plan at its default dates.

    The query gives the expected result or, for an estimate or a model, the ground truth to evaluate it against.
    """
    return files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
