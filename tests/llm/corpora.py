"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import literal_table, table_path

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "ka": ("ka", "ki", "ta", "to", "mu", "ra", "shi", "no"),
    "öl": ("öl", "sch", "ber", "ung", "ge", "heit", "zu", "ä"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !!",
    "\x00 nul \x00",
    "no break space\x85 and \U0001f9d1 中文",
    "a\n\n\na\n \n \na\r\n",
    "x" * 150_000,
    "long text " * 120_000,
)

# Intermediate and output column names that could collide with input columns.
CLASHING_NAMES = (
    "prediction",
    "language",
    "key",
    "n",
    "count",
    "counts",
    "kept",
    "rule",
    "blob",
    "copy",
    "spans",
    "identity",
    "sketch",
    "bucket",
    "digest",
    "row",
    "pieces",
    "length",
    "offset",
    "cell",
    "coded",
    "score",
    "filter_word",
    "filter_bits",
    "id",
    "vector",
    "parts",
    "segment",
)


def prose(seed: int, n_words: int = 120, lang: str = "ka") -> str:
    """Generate synthetic sentences with a few frequent words and many rare ones."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 1, 1, 2, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a ``DOCUMENTS_SCHEMA`` DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(literal_table(spark, rows, DOCUMENTS_SCHEMA))


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(
        spark, [(doc_id, text, "ka") for doc_id, text in enumerate(texts)]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def run_corpus_sql(sql: str, data_dir: str, table: str = "documents") -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).fetchall()
