"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.sinks.filesystem import make_temporary_folder, require_absent

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate rows are narrow, so use small row groups to let several tasks read one file in parallel.
_SCRATCH_OPTIONS = {"parquet.block.size": 4 << 20}

_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running locally."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] in ("local", "local-cluster"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a temporary folder that is deleted when the application exits."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = make_temporary_folder(spark, shared_folder)
    return f"{_application_folders[cache_key]}/{prefix}-{uuid4().hex}"


def write_and_read_back(
    df: DataFrame, folder: str, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame backed by the written files."""
    require_absent(df.sparkSession, folder)
    df.write.options(**options or {}).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table, truncating its lineage and giving the planner accurate size statistics."""
    return write_and_read_back(
        df, new_scratch_path(df.sparkSession, "table"), _SCRATCH_OPTIONS
    )


def materialize_and_count(
    df: DataFrame, where: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize all rows of ``df`` and count those matching ``where`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count_if(F.lit(where)).alias("n_rows"))
    )
    return materialized_df, observation.get["n_rows"]
