from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql.readwriter import DataFrameWriter


@contextmanager
def stopped_after_write(number: int) -> Iterator[None]:
    """Inject a failure after write ``number`` (1-based) commits but before it returns; expect the block to raise."""
    write_count = 0

    def inject_failure(write):
        def write_then_fail(writer, *args, **kwargs):
            nonlocal write_count
            write(writer, *args, **kwargs)
            write_count += 1
            if write_count == number:
                raise InterruptedError("stopped for the test")

        return write_then_fail

    patched_methods = {
        name: inject_failure(getattr(DataFrameWriter, name))
        for name in ("parquet", "text")
    }
    with patch.multiple(DataFrameWriter, **patched_methods), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
