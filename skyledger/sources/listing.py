"""Recursive listing of non-hidden files. Only a file's own name makes it hidden, not that of a parent folder."""

import re
from collections.abc import Iterator, Sequence
from glob import iglob
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.paths import normalize_uri
from skyledger.sinks.filesystem import glob_exists, resolve_path

Paths = str | Sequence[str]

_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{]*\})")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
# Folders holding uncommitted output and writer metadata. Reading them would produce duplicate lines.
_STAGING_FOLDER = re.compile(
    r"/(_temporary|_spark_metadata|(_|\.spark-)staging-[^/]*)(/|$)"
)


def parse_paths(paths: Paths) -> list[str]:
    """Parse a sequence or comma-separated string of files, folders or globs, without splitting ``{a,b}``."""
    path_list = (
        [path for path in _COMMA_OUTSIDE_BRACES.split(paths) if path]
        if isinstance(paths, str)
        else paths
    )
    if not path_list:
        raise ValueError("no input path given")
    return list(path_list)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def find_hidden_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield folders under ``path`` starting with ``_`` or ``.``, which Spark skips unless passed explicitly.

    Raises ``ValueError`` if a name cannot be listed in the JVM's locale.
    """
    _require_listable_names(spark, path)
    while glob_exists(spark, f"{path}/*/*"):
        fs, hidden_glob = resolve_path(spark, f"{path}/[_.]*")
        folders = (
            status.getPath().toString()
            for status in fs.globStatus(hidden_glob)
            if status.isDirectory()
        )
        yield from (
            literal_path(folder)
            for folder in folders
            if not _STAGING_FOLDER.search(folder)
        )
        path += "/*"


def resolve_scan_roots(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the input paths and their hidden subfolders, so that Spark lists the files in both."""
    return [
        root
        for path in parse_paths(paths)
        for root in (path, *find_hidden_folders(spark, path))
    ]


def count_listed_files(df: DataFrame) -> int:
    """Return the number of input files of ``df``."""
    return len(df._jdf.inputFiles())


def list_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file, including empty ones, without transferring paths to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).select(
        normalize_uri(F.col("value")).alias("file_path")
    )


def _require_listable_names(spark: SparkSession, path: str) -> None:
    """Raise on non-ASCII local names in a non-UTF-8 locale, where Java would silently omit them from listings."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.getUri().getScheme() == "file" and _name_encoding(spark) != "UTF-8":
        pattern = re.sub(r"\{.*?\}", "*", hadoop_path.toUri().getPath())
        for name in chain(
            iglob(pattern),
            iglob(f"{pattern}/**/[!_.]*", recursive=True, include_hidden=True),
        ):
            if not name.isascii():
                raise ValueError(
                    f"cannot read {name!a}: start the JVM in a UTF-8 locale, such as LC_ALL=C.UTF-8"
                )


def _name_encoding(spark: SparkSession) -> str:
    return spark._jvm.System.getProperty("sun.jnu.encoding")
