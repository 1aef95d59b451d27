"""Batch jobs, grouped by campaign phase.

Every job takes a Spark session and a source, which is a snapshot folder or a
:class:`~fallow.sources.snapshot.Snapshot`, and returns a DataFrame. Jobs that write data also take
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds its reference query. The tests
compare the job's output against that query.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in this package's modules, keyed by name."""
    modules = (
        m.name for m in pkgutil.iter_modules(__path__, f"{__name__}.") if not m.ispkg
    )
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
