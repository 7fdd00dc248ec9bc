from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.sinks.filesystem import list_child_names
from skyledger.sinks.keyed_table import KeyedTable
from skyledger.sources.tables import literal_table
from tests.support.compare import assert_same_rows
from tests.support.files import snapshot_folder

SCHEMA = "key string, n bigint"
BATCHES = [["a", "b", "a"], [], ["b", None], ["c"], ["a", None]]


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize(
    ("rewrite_below_bytes", "kinds"),
    [(1 << 20, ["full"] * 5), (0, ["full", "delta", "delta", "full", "delta"])],
)
def test_upsert_is_idempotent_and_preserves_earlier_versions(
    spark, output, rewrite_below_bytes, kinds
):
    table = KeyedTable(spark, output, SCHEMA, add_up, rewrite_below_bytes, max_deltas=2)
    assert table.read().isEmpty()
    totals, snapshot = Counter(), {}
    for batch_id, keys in enumerate(BATCHES):
        batch_df = literal_table(spark, [(key, 1) for key in keys], SCHEMA)
        assert table.upsert(f"b-{batch_id}", batch_df)
        assert not table.upsert(f"b-{batch_id}", batch_df) and not table.upsert(
            "b-0", batch_df
        )
        totals.update(keys)
        assert_same_rows(table.read(), totals.items())
        assert snapshot.items() <= (snapshot := snapshot_folder(output)).items()
    assert [name.split("-")[1] for name in list_child_names(spark, output)] == kinds
    last_full_index = max(i for i, kind in enumerate(kinds) if kind == "full")
    assert table.superseded_folders() == [
        f"{output}/{name}" for name in list_child_names(spark, output)[:last_full_index]
    ]


def test_rejects_path_traversal_in_batch_name(spark, output):
    with pytest.raises(ValueError):
        KeyedTable(spark, output, SCHEMA, add_up).upsert(
            "../other", literal_table(spark, [], SCHEMA)
        )
