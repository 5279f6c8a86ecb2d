"""Make worker-side Python functions travel with their tasks."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Serialize ``module``'s functions by value inside Pandas UDF closures.

    Executors then need only pyspark, numpy and pandas, not this package;
    installing the package on executors (``--py-files``) works as well.
    """
    cloudpickle.register_pickle_by_value(module)
