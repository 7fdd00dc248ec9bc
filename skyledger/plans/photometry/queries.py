"""Queries on the join of ``forced_lines`` with ``object_lines``.

Queries that write results use a scratch path when ``output`` is omitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.catalog.cuts import STANDARD_CUTS, CatalogCuts
from skyledger.plans.photometry import audit, incremental, join, load, repairs, subsets
from skyledger.sinks.filesystem import exists
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import read_join_inputs, read_table

EQUATORIAL_BOX = subsets.SkyBox(ra_from=350.0, ra_to=30.0, decl_from=-20.0, decl_to=0.0)


def forced_object_join_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each measurement to its object's position and export the joined lines."""
    return join.export_join(
        *read_join_inputs(spark, data_dir), output or new_scratch_path(spark, "join")
    ).lines


def join_preview(
    spark: SparkSession, data_dir: str, n_pairs: int = join.PREVIEW_ROWS
) -> DataFrame:
    """Preview a few arbitrary joined pairs, as values and as lines, without running the full export."""
    return join.preview_pairs(*read_join_inputs(spark, data_dir), n_pairs)


def join_incremental_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_ends: str = "2024-03-16 00:00:00",
) -> DataFrame:
    """Join the deliveries before a cutoff time, then incrementally append the new pairs from the rest.

    Calling it again with the same ``output`` appends another run if there are new deliveries.
    """
    output = output or new_scratch_path(spark, "growing-join")
    exports = read_join_inputs(spark, data_dir)
    is_resumed = exists(spark, output)
    is_before_cutoff = F.col("delivered_at") < F.lit(first_run_ends).cast(
        "timestamp_ntz"
    )
    incremental.append_new_pairs(
        *[lines.filter(is_before_cutoff) for lines in exports], output, run_no=1
    )
    incremental.append_new_pairs(*exports, output, run_no=2)
    while is_resumed and incremental.is_run_due(*exports, output):
        incremental.append_new_pairs(*exports, output)
    return incremental.read_appended_pairs(spark, output)


def photometry_table_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_name: str = "initial",
) -> DataFrame:
    """Load the join result into a typed table partitioned by declination zone. Idempotent per load name."""
    table_path = output or new_scratch_path(spark, "photometry")
    load.load_photometry(*read_join_inputs(spark, data_dir), table_path, load_name)
    return load.read_loaded_photometry(spark, table_path)


def selected_object_photometry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_above: int = STANDARD_CUTS.id_above,
    ra_above: float = STANDARD_CUTS.ra_above,
) -> DataFrame:
    """Export the joined lines for objects that pass the catalogue's id and position cuts."""
    catalog_lines = read_table(spark, data_dir, "catalog_lines")
    output = output or new_scratch_path(spark, "selected")
    cuts = CatalogCuts(id_above=id_above, ra_above=ra_above)
    return subsets.export_selected_objects(
        catalog_lines, *read_join_inputs(spark, data_dir), output, cuts
    )


def sky_box_photometry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    box: subsets.SkyBox = EQUATORIAL_BOX,
    flux_above: float = 1000.0,
) -> DataFrame:
    """Export the joined lines for bright measurements in a bounding box, which may wrap around RA 0."""
    output = output or new_scratch_path(spark, "sky-box")
    return subsets.export_sky_box(
        *read_join_inputs(spark, data_dir), output, box, flux_above
    )


def join_key_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = 0.1,
    seed: int = 7,
) -> DataFrame:
    """Sample both exports on the same random fraction of join keys, then save and join the samples."""
    output = output or new_scratch_path(spark, "key-sample")
    return subsets.export_key_sample(
        *read_join_inputs(spark, data_dir), output, share, seed
    )


def current_join_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the deduplicated join: the latest flux per object and exposure, with the latest position."""
    output = output or new_scratch_path(spark, "current-join")
    return repairs.export_current_join(*read_join_inputs(spark, data_dir), output)


def respelt_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the pairs that the join misses only because the two sides format the same id differently."""
    return repairs.join_key_variants(*read_join_inputs(spark, data_dir))


def join_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line counts of both inputs and the exact join cardinality without running the join."""
    return audit.count_join(*read_join_inputs(spark, data_dir))


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile join fan-out: count keys by how many of their lines the join duplicates or drops."""
    return audit.profile_fanout(*read_join_inputs(spark, data_dir))


def join_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the object files that each measurement file joins with."""
    return audit.count_file_pairs(*read_join_inputs(spark, data_dir))


def key_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids whose inconsistently formatted keys fail to match in the join."""
    return audit.find_key_format_conflicts(*read_join_inputs(spark, data_dir))


def unmatched_line_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the unmatched lines: measurements without an object and objects without a measurement."""
    return audit.export_unmatched(
        *read_join_inputs(spark, data_dir),
        output or new_scratch_path(spark, "unmatched")
    )
