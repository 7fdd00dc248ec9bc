"""Tests for the corpus pipeline. The credential used here is synthetic."""

from functools import partial

import pytest

from corpus_pipeline import PIPELINE_STAGES, drop_low_quality, run
from skyledger.llm.quality.ngram_model import NgramModel
from skyledger.sinks.scratch import materialize
from skyledger.sources.tables import literal_table, table_path
from tests.llm.corpora import LABELS_SCHEMA, SYLLABLES, make_documents, prose

CLEAN_DOCS = [
    (seed, prose(seed, lang=lang), lang)
    for seed, lang in zip(range(160), [*SYLLABLES] * 80)
]
EDGE_CASE_DOCS = [
    (200, prose(200, lang="öl"), None),
    (None, prose(201), "ka"),
    (202, prose(202, 30_000), "ka"),
]
DOC_WITH_SECRET = (210, f"{prose(210)} password: made-up-value {prose(211)}", "ka")
NO_LANGUAGE_DOCS = [(300, None, "ka"), (301, "", None), (302, "12 34", "ka")]
LOW_QUALITY_DOCS = [(400, prose(400).replace(" ", "### "), "ka")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (500, CLEAN_DOCS[2][1], "ka"),
    (501, CLEAN_DOCS[2][1] + " ka", "ka"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    literal_table(
        spark, [(row[0], 1, 0) for row in CLEAN_DOCS], LABELS_SCHEMA
    ).write.parquet(table_path(tmp_path, "labels"))
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_documents(spark, data_dir):
    rows = [
        *CLEAN_DOCS,
        *EDGE_CASE_DOCS,
        DOC_WITH_SECRET,
        *DUPLICATE_DOCS,
        *LOW_QUALITY_DOCS,
        *NO_LANGUAGE_DOCS,
    ]
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    for (_, stage), dropped_rows in zip(
        PIPELINE_STAGES, [NO_LANGUAGE_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, []]
    ):
        input_dtypes, docs_df, rows = (
            docs_df.dtypes,
            materialize(stage(spark, docs_df, data_dir)),
            rows[: len(rows) - len(dropped_rows)],
        )
        assert docs_df.dtypes == input_dtypes
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            str(row[0]) for row in rows
        )

    docs_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert docs_by_id[200].lang == "öl"
    assert docs_by_id[210].text == DOC_WITH_SECRET[1].replace(
        "made-up-value", "[SECRET]"
    ) and docs_by_id[210].n_chars == len(docs_by_id[210].text)
    pieces = PIPELINE_STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in pieces} == set(docs_by_id) and all(
        len(row.token_ids) == 4 * row.length for row in pieces
    )


def test_quality_stage_limits_partial_sums_per_document_with_many_shards(
    spark, data_dir, monkeypatch
):
    docs_df = make_documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)
    output_dfs = []

    def spy_on(cls, method_name):
        original = getattr(cls, method_name)

        def spy(*args):
            output_dfs.append(original(*args))
            return output_dfs[-1]

        monkeypatch.setattr(cls, method_name, spy)

    spy_on(type(docs_df), "mapInArrow")
    spy_on(type(docs_df.groupBy()), "applyInArrow")
    monkeypatch.setattr(
        NgramModel, "train", partial(NgramModel.train, shard_text_bytes=4000)
    )
    assert drop_low_quality(spark, docs_df, data_dir).count() == len(CLEAN_DOCS)
    n_partial_sums = sum(
        df.count() for df in output_dfs if {"key", "cost"} <= set(df.columns)
    )
    assert docs_df.count() <= n_partial_sums <= 6 * docs_df.count()


def test_empty_input_returns_no_sequences(spark, data_dir):
    make_documents(spark, []).write.parquet(table_path(data_dir, "documents"))
    assert run(spark, data_dir).isEmpty()
