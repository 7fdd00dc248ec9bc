import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from skyledger.llm.quality import ngram_model
from skyledger.llm.quality.kneser_ney import modified_discounts
from skyledger.llm.quality.ngram_model import NgramModel
from skyledger.llm.quality.perplexity import (
    classify_by_perplexity,
    filter_trusted_documents,
)
from skyledger.llm.quality.vocabulary import (
    END,
    FIRST_WORD,
    START,
    STUTTER,
    TRIGRAM_PARTS,
    WORDS_PER_SHAPE,
)
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.tables import literal_table
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_numbered_documents,
    prose,
)
from tests.support.compare import assert_same_rows

TRAINING_DOCS = [
    (seed, prose(seed, lang=lang), lang) for seed in range(80) for lang in SYLLABLES
]


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, trigrams, n_outcomes):
        self.n_outcomes = n_outcomes
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(trigram for trigram in trigrams if trigram[-1] != STUTTER)
        for order in (3, 2, 1):
            self.discounts[order] = modified_discounts(
                np.bincount(list(counts.values()), minlength=5)
            )
            for ngram, n in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = n
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.n_outcomes
        )
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        n = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            (n - discounts[min(n, 3)] + discount_mass * backoff_prob)
            / sum(counts.values())
            if counts
            else backoff_prob
        )


def test_discounts_are_estimated_from_counts_of_counts():
    assert modified_discounts(np.array([0, 100, 50, 25, 10])) == pytest.approx(
        [0, 0.5, 1.25, 2.2]
    )
    assert modified_discounts(np.array([0, 3, 0, 0, 0])) == pytest.approx(
        [0, 0.5, 1, 1.5]
    )


def test_sharded_perplexities_match_reference_kneser_ney(spark):
    model = NgramModel.train(
        make_documents(spark, TRAINING_DOCS), shard_text_bytes=40_000
    )
    assert len(model.shard_tokens) > 2

    def extract_trigrams(text, lang):
        tokens, _ = model.vocabulary.tokens(
            pa.array([text]), np.array([model.languages.index(lang)])
        )
        padded = [START, START, *tokens.tolist(), END]
        return list(zip(padded, padded[1:], padded[2:]))

    texts = [prose(1), prose(500), prose(501, lang="öl"), "ka ka ka ka KA!! |", "one"]
    rows = [(-1, " ", "ka"), (-2, "no model", "xx")]
    expected = []
    for lang, n_outcomes in zip(model.languages, model.vocabulary.n_outcomes):
        reference = ReferenceKneserNey(
            (
                g
                for _, text, doc_lang in TRAINING_DOCS
                if doc_lang == lang
                for g in extract_trigrams(text, lang)
            ),
            n_outcomes,
        )
        context = extract_trigrams(prose(1, lang=lang), lang)[5][:2]
        assert sum(
            reference.probability((*context, token + 1)) for token in range(n_outcomes)
        ) == pytest.approx(1)
        for text in texts:
            costs = [
                -math.log(reference.probability(trigram))
                for trigram in extract_trigrams(text, lang)
            ]
            n_unknown = sum(
                STUTTER <= trigram[-1] < FIRST_WORD
                for trigram in extract_trigrams(text, lang)
            )
            expected.append(
                (
                    len(rows),
                    len(costs),
                    (sum(costs) + n_unknown * math.log(WORDS_PER_SHAPE)) / len(costs),
                )
            )
            rows.append((len(rows), text, lang))
    keyed_df = literal_table(spark, rows, "key bigint, text string, lang string")
    assert_same_rows(model.log_perplexities(keyed_df), expected)


def test_large_vocabulary_retains_counts_for_all_repeated_words(spark):
    # Synthetic words that all share one word shape. There are too many for their IDs to fit in 16 bits.
    words = [f"w{i:06}x" for i in range(70_020)]
    texts = [" ".join(words[start : start + 20]) for start in range(0, len(words), 20)]
    *training_texts, unseen_text = texts
    model = NgramModel.train(
        make_numbered_documents(spark, [" ".join(training_texts)] * 2 + ["once"]),
        shard_text_bytes=250_000,
    )
    assert len(model.vocabulary.keys) == 70_000

    rows = [
        (key, text, "ka")
        for key, text in enumerate(
            [
                training_texts[-1],
                " ".join(training_texts[-1].split()[::-1]),
                unseen_text,
            ]
        )
    ]
    scores_df = model.log_perplexities(
        literal_table(spark, rows, "key bigint, text string, lang string")
    )
    in_order_score, reversed_score, unseen_score = (
        row.log_perplexity for row in scores_df.orderBy("key").collect()
    )
    assert in_order_score + 5 < reversed_score < unseen_score - 5


def test_counts_postings_and_partial_sums_use_typed_columns(spark, monkeypatch):
    docs_df = make_documents(spark, TRAINING_DOCS[:4])
    schemas = []
    map_in_arrow = type(docs_df).mapInArrow

    def spy(*args):
        result_df = map_in_arrow(*args)
        schemas.append(result_df.schema.simpleString())
        return result_df

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy)
    assert (
        NgramModel.train(docs_df)
        .log_perplexities(docs_df.withColumn("key", F.xxhash64("text")))
        .count()
        == 4
    )
    assert schemas and not any("binary" in schema for schema in schemas)


def test_sharding_does_not_fan_out_rows_or_keys_per_document(spark, monkeypatch):
    models = [
        NgramModel.train(make_documents(spark, TRAINING_DOCS), shard_text_bytes=size)
        for size in (1 << 20, 4000)
    ]
    assert len(models[0].shard_tokens) == 1 and len(models[1].shard_tokens) > 20
    docs_df = (
        make_numbered_documents(spark, map(prose, range(500)))
        .withColumn("key", F.xxhash64("text"))
        .repartition(3)
    )
    map_in_arrow = type(docs_df).mapInArrow
    output_dfs = []

    def spy(*args):
        output_dfs.append(map_in_arrow(*args))
        return output_dfs[-1]

    single_shard_scores = models[0].log_perplexities(docs_df).collect()
    monkeypatch.setattr(type(docs_df), "mapInArrow", spy)
    assert sorted(models[1].log_perplexities(docs_df).collect()) == sorted(
        single_shard_scores
    )
    for table in (df.toArrow() for df in output_dfs[:3]):
        assert table.num_rows <= 500
        assert sum(len(row.get("keys", [])) for row in table.to_pylist()) <= 500


@pytest.fixture
def arrow_steps(spark, monkeypatch):
    """Record the function and output DataFrame of every ``mapInArrow`` call."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow, calls = dataframe_cls.mapInArrow, []

    def spy(df, func, schema):
        calls.append((func, map_in_arrow(df, func, schema)))
        return calls[-1][1]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy)
    return calls


def test_shard_returns_one_aggregated_cost_per_document(spark, arrow_steps):
    docs_df = make_numbered_documents(
        spark, (prose(seed, 2000) for seed in range(50))
    ).withColumn("key", F.xxhash64("text"))
    scores_df = NgramModel.train(make_documents(spark, TRAINING_DOCS)).log_perplexities(
        docs_df
    )
    assert [row.n_tokens for row in scores_df.collect()] == [2001] * 50
    assert (
        sum(
            len(row.cost)
            for _, df in arrow_steps
            if "cost" in df.columns
            for row in df.collect()
        )
        == 50
    )


def test_counts_are_compact_and_task_closures_exclude_vocabulary(spark, arrow_steps):
    # The words are synthetic test data.
    docs_df = make_numbered_documents(
        spark, [" ".join(f"w{i}" for i in range(20_000))] * 2
    )
    model = NgramModel.train(docs_df)
    assert (
        model.log_perplexities(docs_df.withColumn("key", F.xxhash64("doc_id"))).count()
        == 2
    )
    assert (
        max(len(cloudpickle.dumps(func)) for func, _ in arrow_steps)
        < model.vocabulary.keys.nbytes / 2
    )
    assert model.shard_tokens.tolist() == [40_002] and model.counts.count() < 10


@pytest.mark.parametrize("n_pending", [1, 1 << 21])
def test_trigram_counts_are_exact_regardless_of_buffer_size(monkeypatch, n_pending):
    monkeypatch.setattr(ngram_model, "_PENDING_TRIGRAMS", n_pending)
    tokens = np.append(np.arange(24), 2**31 - 1).astype(np.int32)
    trigrams = np.random.default_rng(0).choice(tokens, (30, 3, 1000))
    batches = (
        pa.record_batch([[part] for part in parts], names=TRIGRAM_PARTS)
        for parts in trigrams
    )
    rows = pa.Table.from_batches(
        ngram_model._count_trigrams((pa.scalar(0), pa.scalar(0)), batches)
    ).to_pylist()
    trigram_counts = []
    for row in rows:
        middle, last = (
            np.repeat(row[part], row["n_firsts"]) for part in ("middle", "last")
        )
        trigram_counts += zip(
            zip(row["first"], middle, last, strict=True), row["n"], strict=True
        )
        assert row["n_tokens"] == sum(row["n"])
    assert sorted(trigram_counts) == sorted(Counter(zip(*np.hstack(trigrams))).items())
    assert len(rows) > 1 and sum(len(row["last"]) for row in rows) == len(tokens) ** 2


def test_rejects_low_quality_text_and_classifies_edge_case_rows(spark):
    kept_rows = [
        (1, prose(900), "ka"),
        (1, prose(900), "ka"),
        (None, prose(901, lang="öl"), "öl"),
        (2, "unjudged", None),
    ]
    low_quality_texts = [
        prose(902).replace(" ", "$$$ "),
        prose(903).upper(),
        "kaka " * 80,
        None,
        "",
        " \n",
        EDGE_CASE_TEXTS[-1],
    ]
    rejected_rows = [(1, text, "ka") for text in low_quality_texts]
    classified_df = classify_by_perplexity(
        make_documents(spark, kept_rows + rejected_rows),
        make_documents(spark, TRAINING_DOCS),
    )
    expected = [
        (row[0], row[2] or "und", row in kept_rows) for row in kept_rows + rejected_rows
    ]
    assert_same_rows(classified_df.select("doc_id", "lang", "kept"), expected)


def test_perplexity_threshold_is_calibrated_on_trusted_texts_of_similar_length(spark):
    trusted_rows = [
        (seed, prose(seed, 20 if seed % 2 else 300), "ka") for seed in range(1200)
    ]
    low_resource_rows = [(seed, prose(seed, 300, "öl"), "öl") for seed in range(60)]
    clean_rows = [
        (1, prose(2001, 20), "ka"),
        (2, prose(2002, 300), "ka"),
        (3, prose(2003, 20, "öl"), "öl"),
    ]
    # Synthetic text: prose followed by words of random letters.
    garbled_rows = [(4, prose(2004, 12) + " qzx wvjh xkq zzpf jqw vxk hqzj fwx", "ka")]
    classified_df = classify_by_perplexity(
        make_documents(spark, clean_rows + garbled_rows),
        make_documents(spark, trusted_rows + low_resource_rows),
    )
    short_doc, long_doc, fallback_doc, garbled_doc = classified_df.orderBy(
        "doc_id"
    ).collect()
    assert (
        short_doc.kept and long_doc.kept and fallback_doc.kept and not garbled_doc.kept
    )
    assert (
        long_doc.max_perplexity < short_doc.max_perplexity < 4 * long_doc.max_perplexity
    )
    assert fallback_doc.max_perplexity is not None


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_keeps_all_non_blank_documents_without_trusted_text(spark, texts):
    classified_df = classify_by_perplexity(
        make_numbered_documents(spark, texts), make_numbered_documents(spark, texts[1:])
    )
    assert_same_rows(
        classified_df.select("doc_id", "kept"),
        [(doc_id, bool(text)) for doc_id, text in enumerate(texts)],
    )


def test_only_documents_without_a_bad_label_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, None),
        (1, 1, 0),
        (1, 0, 0),
        (2, 1, 1),
        (3, None, 0),
        (None, 1, 0),
    ]
    trusted_df = filter_trusted_documents(
        make_numbered_documents(spark, ["text"] * 5),
        literal_table(spark, labels, LABELS_SCHEMA),
    )
    assert [row.doc_id for row in trusted_df.collect()] == [0]


def test_classification_agrees_with_held_out_labels(spark, corpus_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    classified_df = classify_by_perplexity(
        docs_df, filter_trusted_documents(docs_df, labels_df.filter("doc_id % 4 > 0"))
    )
    held_out_df = classified_df.join(
        labels_df.filter("doc_id % 4 = 0 OR quality = 0"), "doc_id"
    )
    keep_rate_by_quality = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rate_by_quality[1] > 0.97 and keep_rate_by_quality[0] < 0.1


def test_blank_texts_are_rejected_and_do_not_affect_training(spark):
    clean_rows = [(seed, prose(seed), "ka") for seed in range(40)]
    blank_rows = [
        (100 + i, text, "ka") for i, text in enumerate([None, "", " ", "\n\t"])
    ]
    clean_results, mixed_results = (
        classify_by_perplexity(df, df).select("doc_id", "perplexity", "kept").collect()
        for df in (
            make_documents(spark, clean_rows),
            make_documents(spark, blank_rows + clean_rows).coalesce(1),
        )
    )
    assert sorted(map(tuple, mixed_results)) == sorted(map(tuple, clean_results)) + [
        (row[0], None, False) for row in blank_rows
    ]
