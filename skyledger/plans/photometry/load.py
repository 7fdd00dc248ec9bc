"""Load the join result into a typed Parquet table partitioned by declination zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.fields import finite_number
from skyledger.functions.sphere import grid_floor, is_valid_decl
from skyledger.operators.joins import join_on_key
from skyledger.plans.photometry.join import forced_records, object_records
from skyledger.sinks.loads import publish_load
from skyledger.sources.exports import KEY

ZONE_DEGREES = 10

_SCHEMA = (
    f"{KEY} string, psf_flux double, ra double, decl double, load string, decl_zone int"
)


def build_typed_pairs(forced_lines: DataFrame, object_lines: DataFrame) -> DataFrame:
    """Return all joined pairs with values cast to finite numbers or null. Each line is parsed once, before the join."""
    decl = F.col("decl")
    forced = forced_records(forced_lines).withColumn(
        "psf_flux", finite_number(F.col("psf_flux"))
    )
    objects = (
        object_records(object_lines)
        .withColumns({name: finite_number(F.col(name)) for name in ("ra", "decl")})
        .withColumn(
            "decl_zone", F.when(is_valid_decl(decl), grid_floor(decl, ZONE_DEGREES))
        )
    )
    return join_on_key(forced, objects, KEY)


def load_photometry(
    forced_lines: DataFrame,
    object_lines: DataFrame,
    table_path: str,
    load_name: str = "initial",
) -> bool:
    """Atomically append the typed pairs to the table, once per load name.

    Reusing a load name with different input is rejected. Each task writes its own files for each zone,
    so a skewed zone causes neither a shuffle nor an oversized task.
    """

    def write_pairs(path: str) -> None:
        build_typed_pairs(forced_lines, object_lines).write.partitionBy(
            "decl_zone"
        ).parquet(path)

    return publish_load(
        [forced_lines, object_lines], table_path, load_name, write_pairs
    )


def read_loaded_photometry(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the rows of all loads. Filtering on ``decl_zone`` prunes the other partitions."""
    return spark.read.schema(_SCHEMA).parquet(table_path).drop("load")
