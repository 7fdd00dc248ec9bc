from skyledger.plans.catalog import sql as catalog
from skyledger.plans.exposures import sql as exposures
from skyledger.plans.folders import sql as folders
from skyledger.plans.lightcurves import sql as lightcurves
from skyledger.plans.photometry import sql as photometry
from skyledger.plans.quality import sql as quality
from skyledger.plans.sky import sql as sky
from skyledger.registry import QUERIES
from skyledger.streaming import sql as streaming

# Reference SQL keyed by query name, for the queries that define it.
SQL_BY_NAME = {
    name.lower(): sql
    for module in (
        catalog,
        photometry,
        folders,
        quality,
        lightcurves,
        exposures,
        sky,
        streaming,
    )
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}
