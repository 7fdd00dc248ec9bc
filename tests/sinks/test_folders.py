from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.sinks.filesystem import list_child_names, publish_once
from skyledger.sinks.scratch import (
    SHARED_FOLDER_SETTING,
    materialize_and_count,
    get_shared_folder,
)
from skyledger.sinks.text import export_lines, write_lines
from skyledger.sources.tables import literal_table
from tests.support.compare import assert_same_rows
from tests.support.files import snapshot_folder, write_files
from tests.support.settings import settings


@pytest.mark.parametrize(
    "lines", [[], ["\N{ZERO WIDTH NO-BREAK SPACE}first", "", ' "é" ', "twice", "twice"]]
)
def test_exported_lines_round_trip(spark, output, lines):
    assert_same_rows(
        export_lines(literal_table(spark, zip(lines), "line string"), "line", output),
        zip(lines),
    )


def test_write_rejects_existing_folder_without_modifying_it(spark, output):
    before = snapshot_folder(write_files(Path(output), {"precious.txt": "keep\n"}))
    with pytest.raises(FileExistsError):
        write_lines(spark.range(3), "id", output)
    assert snapshot_folder(output) == before


def test_publish_once_is_atomic_and_idempotent(spark, tmp_path, output):
    def write_then_fail(folder):
        write_files(Path(folder), {"part-0": "half"})
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish_once(spark, output, write_then_fail)
    assert not list(tmp_path.iterdir())
    assert publish_once(
        spark, output, lambda folder: write_files(Path(folder), {"part-0": "whole"})
    )
    assert not publish_once(spark, output, write_then_fail)
    assert list(snapshot_folder(output).values()) == [b"whole"]


def test_listing_ignores_orphaned_staging_folders(spark, tmp_path):
    folder = write_files(
        tmp_path, {"_staging-1/part-0": "", "b/part-0": "", "a/part-0": ""}
    )
    assert list_child_names(spark, folder) == ["a", "b"]


def test_intermediate_tables_are_written_to_shared_folder(spark, tmp_path):
    overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        SHARED_FOLDER_SETTING: str(tmp_path),
    }
    with settings(spark, overrides):
        df, n_rows = materialize_and_count(spark.range(5))
    assert n_rows == df.count() == 5
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
