"""Reader for the corpus Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, preserving any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))
