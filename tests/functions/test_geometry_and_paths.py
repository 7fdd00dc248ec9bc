import pytest
from pyspark.sql import functions as F

from skyledger.functions import paths, sphere
from skyledger.functions.sampling import is_sampled
from skyledger.sources.tables import literal_table
from tests.support import plain


def test_angular_separation_handles_ra_wraparound_and_poles(spark):
    pairs = [
        (359.9999, 0, 0.0001, 0),
        (10, -90, 250, -90),
        (0, 89.999, 180, 89.999),
        (0, 0, 180, 0),
        (5, 5, 5, 5),
    ]
    df = literal_table(spark, pairs, "a double, b double, c double, d double")
    distances = [
        row[0] * 3600
        for row in df.select(sphere.angular_separation(*map(F.col, "abcd"))).collect()
    ]
    assert distances == pytest.approx(
        [plain.separation_arcsec(pair[:2], pair[2:]) for pair in pairs], abs=1e-7
    )


def test_grid_floor_rounds_down_on_both_sides_of_zero(spark):
    angles_df = literal_table(
        spark,
        zip([-90.0, -10.0, -1e-300, -0.0, 29.999999999999996, 90.0]),
        "angle double",
    )
    cells = angles_df.select(sphere.grid_floor(F.col("angle"), 10)).collect()
    assert [row[0] for row in cells] == [-90, -10, -10, 0, 20, 90]


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        ("a/é b/c.csv", ("c.csv", "a/é b/", False, ["", "a/", "a/é b/"])),
        ("_a/.crc", (".crc", "_a/", True, ["", "_a/"])),
        ("/a//_b", ("_b", "/a//", True, ["", "/", "/a/", "/a//"])),
        ("top", ("top", "", False, [""])),
    ],
)
def test_extracts_path_components(spark, path, expected):
    path = F.lit(path)
    folder = paths.parent_folder(path)
    parts_df = spark.range(1).select(
        paths.file_name(path),
        folder,
        paths.is_hidden(path),
        paths.ancestor_folders(folder),
    )
    assert tuple(parts_df.first()) == expected


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    def sample_ids(seed, n_partitions):
        ids_df = spark.range(5000, numPartitions=n_partitions)
        return {row.id for row in ids_df.filter(is_sampled(0.1, seed, "id")).collect()}

    baseline = sample_ids(1, 1)
    assert baseline == sample_ids(1, 7) != sample_ids(2, 1)
    assert 400 < len(baseline) < 600
