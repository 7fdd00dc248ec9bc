"""Default Spark session configuration for corpus jobs."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

CORPUS_SETTINGS = {
    # By default Spark sends Python 10,000 texts per Arrow batch, using off-heap buffers on both sides.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each step materializes its output as a table, so its shuffle files can be deleted once it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

type Job[**P] = Callable[Concatenate[SparkSession, P], DataFrame]


def corpus_job[**P](job: Job[P]) -> Job[P]:
    """Decorate a job to apply ``CORPUS_SETTINGS`` before it runs, without overriding values set by the user."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        for name, value in CORPUS_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, value))
        return job(spark, *args, **kwargs)

    return wrapper
