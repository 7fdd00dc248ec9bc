import json

import pytest

from skyledger.cli import main
from skyledger.registry import QUERIES
from tests.support.compare import assert_same_rows
from tests.support.files import read_sorted_lines, lines_to_text, write_files
from tests.support.tables import make_catalog_line

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(tmp_path):
    contents = {
        "catalog.csv": lines_to_text(
            [make_catalog_line(5, "50"), make_catalog_line(9, "95")]
        ),
        "forced/f.csv": "a;1;2.5\nb;2;1\n",
        "objects.csv": "a;10;20\n",
        "counts/c.csv": "x,3,r\nx,4,r",
    }
    return write_files(tmp_path / "in", contents)


def test_catalog(inputs, output, capsys):
    command = [
        "catalog",
        f"{inputs}/catalog.csv",
        output,
        "--id-above",
        "6",
        "--ra-above",
        "40",
        "--strict",
    ]
    main(command)
    report = json.loads(capsys.readouterr().out)
    assert (report["n_high_id"], report["n_high_ra"], read_sorted_lines(output)) == (
        1,
        2,
        ["9"],
    )
    with pytest.raises(SystemExit, match="already exists"):
        main(command)


def test_join(inputs, output, capsys):
    main(["join", f"{inputs}/forced", f"{inputs}/objects.csv", output])
    report = json.loads(capsys.readouterr().out)
    assert (report["n_forced_lines"], report["preview_pairs"]) == (
        2,
        [["a", "2.5", "10", "20"]],
    )
    assert report["preview_lines"] == read_sorted_lines(output) == ["a;2.5;10;20"]


def test_folder_and_lines(inputs, output, capsys):
    main(["folder", f"{inputs}/counts", output, "--count-unterminated"])
    assert json.loads(capsys.readouterr().out) == {"n_files": 1}
    assert read_sorted_lines(output) == [
        f"file:{inputs}/counts/c.csv: sum of values 2d field = 7"
    ]
    main(["lines", f"{inputs}/counts"])
    assert "c.csv|2 " in capsys.readouterr().out


def test_archived_files_can_be_queried(spark, inputs, tmp_path, output):
    data_dir = str(tmp_path / "tables")
    main(
        [
            "archive",
            data_dir,
            "--forced-lines",
            f"{inputs}/forced",
            "--object-lines",
            f"{inputs}/objects.csv",
        ]
    )
    main(["query", "join_line_counts", data_dir, "--save", output])
    assert_same_rows(spark.read.parquet(output), [(2, 1, 0, 0, 1, 1)])
    main(
        [
            "query",
            "forced_object_join_export",
            data_dir,
            "--output",
            f"{tmp_path}/joined",
        ]
    )
    assert read_sorted_lines(f"{tmp_path}/joined") == ["a;2.5;10;20"]


def test_query_accepts_parameters_as_options(spark, datasets, tmp_path, output):
    cone_args = ["--ra", "123", "--decl", "-90", "--radius", "0.001"]
    main(["query", "cone_search", datasets["awkward"], *cone_args, "--save", output])
    assert_same_rows(
        spark.read.parquet(output).select("deep_source_id"),
        [("p1",), ("p2",), ("p3",), ("p4",)],
    )
    box_args = [
        "--ra-from",
        "1.5",
        "--ra-to",
        "3",
        "--decl-to",
        "5",
        "--flux-above",
        str(2**30 + 0.9),
    ]
    main(
        [
            "query",
            "sky_box_photometry",
            datasets["awkward"],
            *box_args,
            "--output",
            f"{tmp_path}/box",
        ]
    )
    assert read_sorted_lines(f"{tmp_path}/box") == [f"bright;{2**30 + 1.0};2;2"]


def test_append_adds_only_pairs_from_new_files(inputs, tmp_path, output, capsys):
    command = ["append", f"{inputs}/forced", f"{inputs}/objects*.csv", output]
    main(command)
    write_files(tmp_path / "in", {"objects late.csv": "b;30;40\n"})
    main(command)
    assert capsys.readouterr().out.splitlines() == ['{"run_no": 1}', '{"run_no": 2}']
    assert [read_sorted_lines(f"{output}/pairs/run_no={run}") for run in (1, 2)] == [
        ["a;2.5;10;20"],
        ["b;1;30;40"],
    ]


def test_watch(inputs, output, capsys):
    main(["watch", "join", f"{inputs}/forced", f"{inputs}/objects.csv", output])
    assert "a;2.5;10;20" in capsys.readouterr().out


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.mark.parametrize(
    "command", [["archive", "tables"], ["--conf", "x", "lines", "in"]]
)
def test_invalid_arguments_exit_with_error_message(command):
    with pytest.raises(SystemExit, match="skyledger: "):
        main(command)


def test_query_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        main(["query", "join_preview", "tables", "--output", "x"])
    assert (
        "skyledger: error: unrecognized arguments: --output" in capsys.readouterr().err
    )
