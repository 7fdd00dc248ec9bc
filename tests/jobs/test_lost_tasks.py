"""Counts and outputs stay exact when every task fails once after emitting all its rows and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.plans.catalog.cuts import build_cut_report
from skyledger.plans.photometry.join import export_join
from tests.support import plain
from tests.support.awkward import ID_BOUND
from tests.support.files import read_sorted_lines
from tests.support.tables import make_catalog_line, make_single_file_table


def fail_task_once(df: DataFrame) -> DataFrame:
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return df.coalesce(2).mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_catalog_job_is_exact_after_task_retries(spark, output):
    lines = [*[make_catalog_line(ID_BOUND + n, "95") for n in range(50)], ""]
    assert tuple(
        build_cut_report(
            fail_task_once(make_single_file_table(spark, lines)), output
        ).first()
    ) == (51, 1, 49, 50, 0, 49)
    assert read_sorted_lines(output) == [str(ID_BOUND + n) for n in range(1, 50)]


@pytest.mark.usefixtures("as_if_huge")
def test_join_job_with_hot_key_is_exact_after_task_retries(spark, output):
    forced = [f"{n if n % 3 else 'hot'};1;{n % 5}" for n in range(300)]
    objects = ["hot;1;1", "hot;2;2", "7;3;3", ""]
    report = export_join(
        fail_task_once(make_single_file_table(spark, forced)),
        fail_task_once(make_single_file_table(spark, objects)),
        output,
    )
    assert (report.n_forced_lines, report.n_object_lines, report.n_pairs) == (
        300,
        4,
        201,
    )
    assert read_sorted_lines(output) == plain.reference_join(forced, objects)
