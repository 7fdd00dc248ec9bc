"""Queries on the ``catalog_lines`` table. Writes go to scratch space unless ``output`` is given."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.catalog import distributions, extracts, load, selections
from skyledger.plans.catalog.cuts import (
    STANDARD_CUTS,
    CatalogCuts,
    count_cuts_per_file,
    build_cut_report,
    filter_equal_to,
    count_cut_overlaps,
    count_shapes_below,
)
from skyledger.sinks.scratch import new_scratch_path
from skyledger.sources.tables import read_table


def catalog_cut_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: CatalogCuts = STANDARD_CUTS,
) -> DataFrame:
    """Count the lines that pass the id, position and shape cuts, and export the high ids."""
    return build_cut_report(
        _lines(spark, data_dir), output or new_scratch_path(spark, "high-ids"), cuts
    )


def catalog_id_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    id_above: int = STANDARD_CUTS.id_above,
) -> DataFrame:
    """Export the high ids as text, without validating the other fields."""
    output = output or new_scratch_path(spark, "high-ids")
    return extracts.export_high_ids(
        _lines(spark, data_dir), output, CatalogCuts(id_above=id_above)
    )


def catalog_interval_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shape_above: float = STANDARD_CUTS.shape_above,
    shape_below: float = STANDARD_CUTS.shape_below,
) -> DataFrame:
    """Export the full lines that pass the shape cut as a catalogue subset."""
    cuts = CatalogCuts(shape_above=shape_above, shape_below=shape_below)
    return extracts.export_narrow_shapes(
        _lines(spark, data_dir), output or new_scratch_path(spark, "narrow"), cuts
    )


def catalog_column_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export id and position as object lines, for use as input to the join job."""
    return extracts.export_as_objects(
        _lines(spark, data_dir), output or new_scratch_path(spark, "objects")
    )


def catalog_typed_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_name: str = "initial",
) -> DataFrame:
    """Load valid lines into a typed table and quarantine the rest. Idempotent per load name."""
    table_path = output or new_scratch_path(spark, "typed-catalog")
    load.load_catalog(_lines(spark, data_dir), table_path, load_name)
    return load.read_loaded_catalog(spark, table_path)


def catalog_equal_cut(
    spark: SparkSession,
    data_dir: str,
    object_id: int = STANDARD_CUTS.id_above,
    ra: float = STANDARD_CUTS.ra_above,
    shape: float = STANDARD_CUTS.shape_above,
) -> DataFrame:
    """Look up lines by exact id, position or shape. Defaults to the exclusive bounds of the standard cuts."""
    equality_filters = {
        "id": ("object_id", object_id),
        "ra": ("ra_ps", ra),
        "shape": ("ue1_sg", shape),
    }
    return filter_equal_to(_lines(spark, data_dir), equality_filters)


def catalog_less_than_cut(
    spark: SparkSession, data_dir: str, shape_below: float = STANDARD_CUTS.shape_below
) -> DataFrame:
    """Count the lines below the upper shape bound under each rule for handling empty fields."""
    return count_shapes_below(_lines(spark, data_dir), shape_below)


def cut_overlap_counts(
    spark: SparkSession, data_dir: str, cuts: CatalogCuts = STANDARD_CUTS
) -> DataFrame:
    """Count the lines for each pass/fail combination of the three cuts."""
    return count_cut_overlaps(_lines(spark, data_dir), cuts)


def file_cut_counts(
    spark: SparkSession, data_dir: str, cuts: CatalogCuts = STANDARD_CUTS
) -> DataFrame:
    """Return the cut counts and id range per file, to identify the files a selection must read."""
    return count_cuts_per_file(_lines(spark, data_dir), cuts)


def selection_cut_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that pass each cut in the ``selection_cuts`` table."""
    return selections.count_selections(
        _lines(spark, data_dir), read_table(spark, data_dir, "selection_cuts")
    )


def ra_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would pass the right-ascension cut at each whole-degree threshold."""
    return distributions.sweep_ra_thresholds(_lines(spark, data_dir))


def ellipticity_histogram(
    spark: SparkSession, data_dir: str, bins_per_unit: int = 100
) -> DataFrame:
    """Count the lines that would pass the shape cut in each ellipticity bin from -1 to 1."""
    return distributions.build_shape_histogram(_lines(spark, data_dir), bins_per_unit)


def magnitude_counts(
    spark: SparkSession, data_dir: str, bins_per_magnitude: int = 2
) -> DataFrame:
    """Count lines, stars and galaxies per band and magnitude bin, to help choose brightness cuts."""
    return distributions.count_by_magnitude(_lines(spark, data_dir), bins_per_magnitude)


def catalog_field_profile(
    spark: SparkSession, data_dir: str, width: int = distributions.CATALOG_WIDTH
) -> DataFrame:
    """Profile every field: counts of missing, empty, numeric and other values, and the numeric range."""
    return distributions.profile_fields(_lines(spark, data_dir), width)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_lines")
