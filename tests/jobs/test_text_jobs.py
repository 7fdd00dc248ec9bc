"""End-to-end tests for the catalog, join and folder jobs, from text input to text output."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skyledger.plans.catalog.cuts import CatalogCuts, run_catalog_job
from skyledger.plans.folders.report import run_folder_job
from skyledger.plans.folders.scan import sum_text_files
from skyledger.plans.folders.sums import sum_files
from skyledger.plans.photometry.join import run_join_job
from skyledger.sources.tables import SCHEMAS, literal_table
from tests.support.awkward import CSV_FILES, ID_BOUND
from tests.support.compare import assert_same_rows
from tests.support.files import read_sorted_lines, lines_to_text, write_files
from tests.support.tables import make_catalog_line

BOUNDARY_LINES = [
    make_catalog_line(ID_BOUND, "90", "0.17"),
    make_catalog_line(1, "NaN", "0.18"),
    make_catalog_line(1, "", "", width=55),
]
PASSING = [
    make_catalog_line(f"+0{ID_BOUND + 1}"),
    *[make_catalog_line(2**53 + 1, "90.5", "0.175")] * 2,
    make_catalog_line(1, "1e3"),
]
# These malformed lines are synthetic test data.
REJECTED = [
    "",
    "objectId,name,ra_ps",
    make_catalog_line(ID_BOUND + 5, "north", "0.175"),
]

FORCED = ["1;x;2.5", "1;y;3.5;9;0", "01;x;9", ";x;7", "8;x;1", "2;x;", 'q;"a;b"']
OBJECTS = ["1;10.0;-5.0", "1;10.1;-5.0;3", ";0.0;0.0", "9;1;1", "2;;", "q;1;2"]
JOINED = [
    "1;2.5;10.0;-5.0",
    "1;2.5;10.1;-5.0",
    "1;3.5;10.0;-5.0",
    "1;3.5;10.1;-5.0",
    "2;;;",
    ";7;0.0;0.0",
    'q;b";1;2',
]


def test_catalog_job_counts_and_saves(spark, tmp_path, output):
    folder = write_files(
        tmp_path / "in",
        {
            "a.csv": lines_to_text(BOUNDARY_LINES + REJECTED),
            "b.csv.gz": lines_to_text(PASSING),
        },
    )
    counts = run_catalog_job(spark, folder, output).first().asDict()
    assert counts == {
        "n_lines": 10,
        "n_rejected": 3,
        "n_high_id": 3,
        "n_high_ra": 3,
        "n_narrow_shape": 2,
        "n_saved": 3,
    }
    assert read_sorted_lines(output) == [
        str(ID_BOUND + 1),
        str(2**53 + 1),
        str(2**53 + 1),
    ]


def test_empty_fields_default_to_minus_one(spark, tmp_path, output):
    folder = write_files(tmp_path / "in", {"a.csv": lines_to_text(BOUNDARY_LINES)})
    cuts = CatalogCuts(id_above=0, ra_above=-5, shape_above=-2, shape_below=0)
    assert tuple(run_catalog_job(spark, folder, output, cuts, strict=True).first()) == (
        3,
        0,
        3,
        2,
        1,
        3,
    )


@pytest.mark.parametrize("line", REJECTED)
def test_strict_catalog_job_fails_on_rejected_line(spark, tmp_path, output, line):
    folder = write_files(tmp_path / "in", {"a.csv": lines_to_text([*PASSING, line])})
    with pytest.raises(PySparkException, match="rejected line .* at .*a.csv"):
        run_catalog_job(spark, folder, output, strict=True)
    assert not Path(output).exists()


def test_join_job_reports_and_saves(spark, tmp_path, output):
    write_files(
        tmp_path,
        {
            "f1.csv": lines_to_text(FORCED),
            "f2.csv": "\n1;short\n",
            "o.csv.gz": lines_to_text(OBJECTS),
        },
    )
    report = run_join_job(spark, f"{tmp_path}/f*.csv", f"{tmp_path}/o.csv.gz", output)
    assert read_sorted_lines(output) == JOINED
    assert (
        report.n_forced_lines,
        report.n_object_lines,
        report.n_pairs,
        report.n_saved,
    ) == (9, 6, 7, 7)
    assert len(set(report.preview_lines) & set(JOINED)) == 3
    assert [
        ";".join(pair) for pair in report.preview_pairs if len(pair) == 4
    ] == report.preview_lines


@pytest.mark.parametrize("faulty", ["f.csv", "o.csv"])
def test_strict_join_job_fails_before_writing(spark, tmp_path, output, faulty):
    texts = {"f.csv": lines_to_text(FORCED), "o.csv": lines_to_text(OBJECTS)}
    write_files(tmp_path, {**texts, "faulty/" + faulty: "unmatched;short\n"})
    inputs = [
        (
            f"{tmp_path}/{name},{tmp_path}/faulty"
            if name == faulty
            else f"{tmp_path}/{name}"
        )
        for name in texts
    ]
    with pytest.raises(PySparkException, match=r"rejected line \(short\)"):
        run_join_job(spark, *inputs, output, strict=True)
    assert not Path(output).exists()
    assert run_join_job(
        spark, f"{tmp_path}/f.csv", f"{tmp_path}/o.csv", output, strict=True
    ).n_pairs == len(JOINED)


@pytest.mark.parametrize(
    ("count_unterminated", "cut_off_total"), [(False, 10), (True, 30)]
)
def test_folder_job_reports_every_visible_file(
    spark, tmp_path, output, count_unterminated, cut_off_total
):
    texts = {
        "a b.csv": "1,10,x\n2,-25,y\n",
        "cut.csv": "1,10,x\n2,20,y",
        "sub/empty.csv": "",
        "z.csv.gz": "1,4,q\n",
    }
    folder = write_files(tmp_path / "in", {**texts, "_hidden.csv": "1,1,z\n"})
    assert (
        run_folder_job(
            spark, folder, output, strict=True, count_unterminated=count_unterminated
        ).n_files
        == 4
    )
    totals = zip(texts, [-15, cut_off_total, 0, 4])
    assert read_sorted_lines(output) == [
        f"file:{folder}/{name}: sum of values 2d field = {total}"
        for name, total in totals
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("1,x,y\n", "1 rejected line"), (f"a,{2**63 - 1},x\na,1,x\n", "beyond 64 bits")],
)
def test_strict_folder_job_fails_before_writing(
    spark, tmp_path, output, text, complaint
):
    with pytest.raises(ValueError, match=f"bad.csv has .*{complaint}"):
        run_folder_job(
            spark, write_files(tmp_path / "in", {"bad.csv": text}), output, strict=True
        )
    assert not Path(output).exists()


@pytest.mark.usefixtures("tiny_splits")
@pytest.mark.parametrize("ending", ["", ".gz"])
def test_sums_across_input_splits_match_whole_file_sums(spark, tmp_path, ending):
    long_text = "".join(f"cell,{n},r\n" for n in range(40))
    contents = [
        *CSV_FILES.values(),
        long_text,
        long_text + "cell,1000",
        "\N{ZERO WIDTH NO-BREAK SPACE}a,1\nb,2",
        ",",
    ]
    texts = {f"{n} +%20'é.csv{ending}": text for n, text in enumerate(contents)}
    folder = write_files(tmp_path, texts)
    whole_files_df = literal_table(
        spark,
        [(f"file:{folder}/{name}", texts[name], None) for name in texts],
        SCHEMAS["csv_files"],
    )
    assert_same_rows(
        sum_text_files(spark, folder),
        sum_files(whole_files_df.drop("delivered_at")).collect(),
    )


def test_files_are_included_regardless_of_folder_name(spark, tmp_path):
    texts = {path: text for path, text in CSV_FILES.items() if not path.startswith("/")}
    texts |= {".old/f.csv": "1,2\n", ".old/_[a]/_day=1/g.csv.gz": "1,3\n1,4"}
    folder = write_files(tmp_path, texts | {"_temporary/0/_unfinished/part-0": "1,5\n"})
    whole_files_df = literal_table(
        spark,
        [(f"file:{folder}/{name}", texts[name], None) for name in texts],
        SCHEMAS["csv_files"],
    )
    for paths in (folder, f"{folder}/{{t*,.old}}"):
        assert_same_rows(
            sum_text_files(spark, paths),
            sum_files(whole_files_df.drop("delivered_at")).collect(),
        )


def test_large_compressed_files_without_commas(spark, tmp_path):
    tsv_text = lines_to_text(["cell\t5\t" + "x" * 1000] * 9000)
    texts = {
        "whole.gz": tsv_text,
        "cut.gz": tsv_text[:-1],
        "value.gz": tsv_text + "a,3\n",
        "tail.gz": tsv_text + "a,3",
    }
    sums_df = sum_text_files(spark, write_files(tmp_path, texts))
    expected = [
        (0, 0, 9000, None),
        (0, 0, 8999, None),
        (1, 3, 9000, None),
        (0, 0, 9000, 3),
    ]
    assert_same_rows(
        sums_df,
        [(f"file:{tmp_path}/{name}", *row) for name, row in zip(texts, expected)],
    )


def test_job_fails_on_non_ascii_filename_with_ascii_jvm_encoding(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(
        "skyledger.sources.listing._name_encoding", lambda _: "ANSI_X3.4-1968"
    )
    with pytest.raises(ValueError, match="UTF-8 locale"):
        run_folder_job(
            spark, write_files(tmp_path / "in", {"a/é.csv": "1,2\n"}), output
        )
