"""Compare neighbour search, connected components and quadtree tiling with brute-force references."""

import random
from collections import defaultdict
from itertools import combinations, combinations_with_replacement, pairwise

import pytest

from skyledger.operators.components import connected_components
from skyledger.operators.spatial.linking import cluster_points
from skyledger.operators.spatial.neighbours import find_close_pairs, find_nearest_within
from skyledger.operators.spatial.tiles import build_quadtree_tiles
from skyledger.sources.tables import literal_table
from tests.support.compare import assert_same_rows
from tests.support.plain import separation_arcsec

SCHEMA = "id int, ra double, decl double"


def make_random_points(seed: int, n_per_region: int) -> list[tuple]:
    """Generate random points around RA 0, near both poles and in a dense cluster."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(0, 0.003) % 360, rng.gauss(-5, 0.003)),
        lambda: (
            rng.uniform(0, 360),
            rng.choice([-1, 1]) * (90 - rng.uniform(0, 0.004)),
        ),
        lambda: (rng.gauss(120, 0.0002), rng.gauss(45, 0.0002)),
    ]
    return [
        (n, *samplers[n % len(samplers)]()) for n in range(n_per_region * len(samplers))
    ]


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def labels_to_groups(labels) -> set[frozenset]:
    members = defaultdict(set)
    for member, label in labels:
        members[label].add(member)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("radius", [5.0, 0.5, 0.1, 400_000.0])
def test_close_pairs(spark, radius):
    points = make_random_points(1, 40)
    points += [(1000 + n, ra, decl) for n, ra, decl in points[:9]]
    pairs_df = find_close_pairs(
        literal_table(spark, points, SCHEMA), "id", radius / 3600
    )
    distances = [
        (a[0], b[0], separation_arcsec(a[1:], b[1:]) / 3600)
        for a, b in combinations(points, 2)
    ]
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= radius / 3600])


@pytest.mark.parametrize("crowded", [1000, 4], ids=["target by target", "as a tree"])
def test_nearest_within_breaks_ties_by_lowest_target_id(spark, crowded):
    probes, targets = make_random_points(2, 25), make_random_points(3, 50)
    targets += [(1000 + n, ra, decl) for n, ra, decl in targets[:30]]

    def find_nearest_id(probe):
        distance, target_id = min(
            (separation_arcsec(probe[1:], target[1:]), target[0]) for target in targets
        )
        return target_id if distance <= 2 else None

    probes_df = literal_table(spark, probes, SCHEMA)
    targets_df = literal_table(spark, targets, SCHEMA)
    result_df = find_nearest_within(
        probes_df, ["id"], targets_df, "id", 2 / 3600, crowded
    )
    assert_same_rows(
        result_df.select("id", "nearest"),
        [(probe[0], find_nearest_id(probe)) for probe in probes],
    )


@pytest.mark.parametrize("crowded", [1000, 1], ids=["point by point", "box by box"])
def test_clusters_match_connected_components_of_close_pairs(spark, crowded):
    points = make_random_points(6, 130)
    edges = [
        (a[0], b[0])
        for a, b in combinations_with_replacement(points, 2)
        if separation_arcsec(a[1:], b[1:]) <= 3
    ]
    clusters_df = cluster_points(
        literal_table(spark, points, SCHEMA), "id", 3 / 3600, crowded
    )
    assert labels_to_groups(clusters_df.collect()) == labels_to_groups(
        reference_components(edges).items()
    )


def test_dense_clusters_merge_only_if_closest_pair_is_within_radius(spark):
    def make_cluster_pair(name, ra, gap):
        offsets = [
            sign * (gap / 2 + n / 200) for sign in (-1, 1) for n in reversed(range(60))
        ]
        return [(f"{name} {offset}", ra, 20 + offset / 3600) for offset in offsets]

    points = make_cluster_pair("near", 30.0, 4.999) + make_cluster_pair(
        "far", 60.0, 5.001
    )
    clusters_df = cluster_points(
        literal_table(spark, points, "id string, ra double, decl double"),
        "id",
        5 / 3600,
    )
    assert sorted(map(len, labels_to_groups(clusters_df.collect()))) == [60, 60, 120]


def test_rejects_radius_too_small_for_grid(spark):
    with pytest.raises(ValueError):
        cluster_points(literal_table(spark, [], SCHEMA), "id", 1e-7)


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_across_partitions(spark):
    rng = random.Random(5)
    shuffled_chain = list(pairwise(rng.sample(range(-150, 150), 300)))
    edges = [
        *shuffled_chain,
        *pairwise(range(1000, 1200)),
        *[(2000, 2001 + n) for n in range(100)],
        (7000, 7000),
    ]
    labels_df = connected_components(
        literal_table(spark, edges * 2, "source bigint, target bigint")
    )
    assert_same_rows(labels_df, reference_components(edges).items())


@pytest.mark.parametrize(("capacity", "max_depth"), [(3, 16), (1000, 5), (1, 0)])
def test_quadtree_tiles_match_recursive_reference(spark, capacity, max_depth):
    points = (
        make_random_points(4, 30)
        + [(0, 180.0, 0.0)] * 5
        + [(0, 0.0, 90.0), (0, 359.99999999999994, -90.0)]
    )

    def build_tiles(tile_points, depth, i, j):
        ra = i * 360 / 2**depth
        decl = j * 180 / 2**depth - 90
        if len(tile_points) <= capacity or depth == max_depth:
            return [(depth, i, j, ra, decl, len(tile_points))] if tile_points else []
        quadrants = {(east, north): [] for east in (0, 1) for north in (0, 1)}
        for point in tile_points:
            quadrants[
                point[1] >= ra + 180 / 2**depth, point[2] >= decl + 90 / 2**depth
            ].append(point)
        return [
            tile
            for (x, y), subset in quadrants.items()
            for tile in build_tiles(subset, depth + 1, 2 * i + x, 2 * j + y)
        ]

    assert_same_rows(
        build_quadtree_tiles(literal_table(spark, points, SCHEMA), capacity, max_depth),
        build_tiles(points, 0, 0, 0),
    )
