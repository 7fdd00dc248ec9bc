"""Value distributions of the catalogue, used to choose data types and thresholds.

Each is computed in one scan, with every task emitting a fixed number of partial aggregates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.comparisons import greater_than, strictly_between
from skyledger.functions.fields import finite_or_null, number, split_fields
from skyledger.operators.aggregates import conditional_counts
from skyledger.sources.exports import (
    BANDS,
    BRIGHTEST,
    CATALOG,
    FAINTEST,
    GALAXY,
    LABEL,
    POINT_MAGNITUDES,
    STAR,
)
from skyledger.sources.layout import Layout, parse_valid_lines

CATALOG_WIDTH = 56
_FULL_CIRCLE = 360
_OPTIONAL_MAGNITUDES_LAYOUT = Layout(
    CATALOG.delimiter,
    (*[replace(field, required=False) for field in POINT_MAGNITUDES], LABEL),
)


def sweep_ra_thresholds(lines: DataFrame) -> DataFrame:
    """Return the count and fraction of valid lines with ``ra_ps`` above each whole degree from 0 to 360."""
    ra = F.col("ra_ps")
    highest_passed = F.when(
        greater_than(ra, 0), F.ceil(F.least(ra, F.lit(_FULL_CIRCLE + 1))) - 1
    ).otherwise(-1)
    per_line = parse_valid_lines(lines, CATALOG).select(
        highest_passed.cast("int").alias("threshold"), "ra_ps"
    )
    per_degree = (
        _add_placeholder_rows(per_line, "threshold", range(_FULL_CIRCLE + 1))
        .groupBy("threshold")
        .agg(F.count("ra_ps").alias("n_lines"))
    )
    # Unpartitioned windows are safe here: both cover at most 362 rows.
    desc_window = Window.orderBy(F.desc("threshold"))
    n_above = F.sum("n_lines").over(desc_window)
    n_valid = F.sum("n_lines").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cumulative = per_degree.withColumns(
        {"n_above": n_above, "share_above": F.try_divide(n_above, n_valid)}
    )
    return cumulative.filter(F.col("threshold") >= 0).drop("n_lines")


def build_shape_histogram(lines: DataFrame, bins_per_unit: int) -> DataFrame:
    """For each bin of ``ue1_sg`` in [-1, 1), count the valid lines strictly inside it and on its lower edge.

    Edge values are counted separately so that each bin's count matches a cut with exclusive bounds.
    """
    shape = F.col("ue1_sg")
    nearest_edge = F.rint(shape * bins_per_unit)
    edge_value = nearest_edge / bins_per_unit
    per_line = (
        parse_valid_lines(lines, CATALOG)
        .filter((shape >= -1) & (shape < 1))
        .select(
            (nearest_edge.cast("int") - (shape < edge_value).cast("int")).alias(
                "bin_no"
            ),
            (shape == edge_value).alias("on_edge"),
        )
    )
    return (
        _add_placeholder_rows(per_line, "bin_no", range(-bins_per_unit, bins_per_unit))
        .groupBy("bin_no")
        .agg(
            *conditional_counts(
                {"inside": ~F.col("on_edge"), "on_edge": F.col("on_edge")}
            )
        )
    )


def count_by_magnitude(lines: DataFrame, bins_per_magnitude: int) -> DataFrame:
    """For each band and non-empty magnitude bin, count its lines, stars and galaxies, and all brighter lines.

    ``magnitude`` is the bin's lower edge. Counts rise towards the faint end until the detection limit,
    so their peak indicates the band's depth.
    """
    bands = [
        F.col(field.name).alias(band) for field, band in zip(POINT_MAGNITUDES, BANDS)
    ]
    label, value = F.col(LABEL.name), F.col("value")
    per_bin = (
        parse_valid_lines(lines, _OPTIONAL_MAGNITUDES_LAYOUT)
        .unpivot(label, bands, "band", "value")
        .filter(strictly_between(value, BRIGHTEST, FAINTEST))
        .groupBy(
            "band",
            (F.floor(value * bins_per_magnitude) / bins_per_magnitude).alias(
                "magnitude"
            ),
        )
        .agg(
            F.count("*").alias("n_lines"),
            *conditional_counts({"stars": label == STAR, "galaxies": label == GALAXY}),
        )
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("band").orderBy("magnitude")
    )
    return per_bin.withColumn("n_brighter", running_total - F.col("n_lines"))


def profile_fields(
    lines: DataFrame, width: int = CATALOG_WIDTH, delimiter: str = CATALOG.delimiter
) -> DataFrame:
    """Profile the first ``width`` fields: counts by value category, and the min, max and mean of finite values."""
    padded_fields = F.concat(
        split_fields(F.col("line_text"), delimiter, width),
        F.array_repeat(F.lit(None), width),
    )
    text = F.col("text")
    value = F.col("value")
    finite = F.col("finite")
    per_field = (
        lines.select(
            F.posexplode(F.slice(padded_fields, 1, width)).alias("index", "text")
        )
        .select(
            (F.col("index") + 1).alias("field_no"), text, number(text).alias("value")
        )
        .withColumn("finite", finite_or_null(value))
    )
    categories = {
        "missing": F.col("is_line") & text.isNull(),
        "empty": text == "",
        "finite": finite.isNotNull(),
        "not_finite": value.isNotNull() & finite.isNull(),
        "other": value.isNull() & (text != ""),
    }
    return (
        _add_placeholder_rows(
            per_field.withColumn("is_line", F.lit(True)),
            "field_no",
            range(1, width + 1),
        )
        .groupBy("field_no")
        .agg(
            *conditional_counts(categories),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.avg(finite).alias("mean_value"),
        )
    )


def _add_placeholder_rows(df: DataFrame, column: str, values: range) -> DataFrame:
    """Add one row per value, with all other columns null, so that a ``groupBy`` also reports empty groups."""
    placeholders = df.sparkSession.range(values.start, values.stop, numPartitions=1)
    return df.unionByName(
        placeholders.select(F.col("id").cast("int").alias(column)),
        allowMissingColumns=True,
    )
