"""Find the jobs that run on a data folder, and the portable SQL that states what they return."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("lastro.plans", "lastro.streaming", "lastro.models")


def jobs() -> dict[str, Job]:
    """Every public function ``(spark, data_dir, ...)`` of the job packages, by name."""
    modules = [
        import_module(f"{package}.{module.name}")
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(import_module(package).__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_reference_sql(job: Job) -> str | None:
    """One DuckDB statement that gives a job's rows from the same tables, if the job has one.

    It lies in ``sql/<job>.sql`` beside the job's module and leaves out columns that hold the time
    of the run. A line ``-- uses: a, b`` makes ``lastro/sql/a.sql`` and ``b.sql`` available to it
    as common table expressions.
    """
    package = job.__module__.rpartition(".")[0]
    file = package and resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not file or not file.is_file():
        return None
    statement = file.read_text(encoding="utf-8")
    shared = {}

    def gather(text: str) -> None:
        for names in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for name in names.split(", "):
                body = (resources.files("lastro") / "sql" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                gather(body)
                shared.setdefault(name, body)

    gather(statement)
    if not shared:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in shared.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
