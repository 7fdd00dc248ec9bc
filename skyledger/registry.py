"""Query registry: maps names to the public ``(spark, data_dir)`` functions in the ``queries`` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.plans.catalog import queries as catalog
from skyledger.plans.estimates import queries as estimates
from skyledger.plans.exposures import queries as exposures
from skyledger.plans.folders import queries as folders
from skyledger.plans.lightcurves import queries as lightcurves
from skyledger.plans.models import queries as models
from skyledger.plans.photometry import queries as photometry
from skyledger.plans.quality import queries as quality
from skyledger.plans.sky import queries as sky
from skyledger.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        catalog,
        photometry,
        folders,
        quality,
        lightcurves,
        exposures,
        sky,
        estimates,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
