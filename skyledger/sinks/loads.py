"""Append-only tables partitioned by load name, with an input fingerprint stored for each load."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.sinks.filesystem import exists, make_folder, publish_once
from skyledger.sources.tables import fingerprint


def publish_load(
    inputs: Sequence[DataFrame],
    path: str,
    load_name: str,
    write_fn: Callable[[str], object],
) -> bool:
    """Atomically publish the output of ``write_fn`` as a load partition and return whether this call created it.

    A completed load is skipped. Raises ``ValueError`` if the load name was already used with different input.
    """
    spark = inputs[0].sparkSession
    folder = f"{path}/load={load_name}"
    marker = "_".join(["_input", *map(fingerprint, inputs)])

    def write_with_marker(staging_folder: str) -> None:
        write_fn(staging_folder)
        make_folder(spark, f"{staging_folder}/{marker}")

    if exists(spark, folder) and not exists(spark, f"{folder}/{marker}"):
        raise ValueError(
            f"{folder} was loaded from other input; load only the new lines, under another name"
        )
    return publish_once(spark, folder, write_with_marker)
