"""Column expressions for parsing ``/``-separated file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including the last slash, or an empty string if there is none."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def is_hidden(path: Column) -> Column:
    """Check whether the file name starts with ``_`` or ``.``, as with marker and checksum files."""
    return F.substring(file_name(path), 1, 1).isin("_", ".")


def ancestor_folders(folder: Column) -> Column:
    """Return the folder and its ancestors: ``a/b/`` gives the empty string, ``a/`` and ``a/b/``."""
    components = F.split(folder, "/")
    return F.transform(
        components,
        lambda _, depth: F.array_join(
            F.array_append(F.slice(components, 1, depth), ""), "/"
        ),
    )


def normalize_uri(uri: Column) -> Column:
    """Normalize a URI reported by Spark: ``file:///a%20b`` becomes ``file:/a b``."""
    compact = F.regexp_replace(uri, r"^([^:/]+):///", "$1:/")
    return F.url_decode(F.replace(compact, F.lit("+"), F.lit("%2B")))
