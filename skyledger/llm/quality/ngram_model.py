"""Per-language trigram models with sharded counts, scored by joining documents with those shards.

No task holds all counts; only each word's key, shard and unigram probability are broadcast. The trigrams
of each document block are shuffled to the shards that hold their counts. Log probabilities are aggregated
by document before being shuffled back, giving at most one partial sum per trigram for any number of shards.
Trigrams are stored in array columns, because one row per trigram would be several times the corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.llm.common.arrays import (
    sizes_to_bounds,
    list_array,
    splitmix64,
    bounds_to_row_indices,
    release_memory,
    row_sums,
    run_bounds,
)
from skyledger.llm.common.counting import (
    UNDETERMINED,
    language_index,
    collect_languages,
)
from skyledger.llm.common.frames import Batches, broadcast_with_code, probe_cells
from skyledger.llm.common.texts import block_slices, sanitize_text
from skyledger.llm.quality.kneser_ney import (
    NgramCounts,
    ShardModel,
    SmoothingParams,
    compute_global_statistics,
)
from skyledger.llm.quality.vocabulary import (
    STUTTER,
    TRIGRAM_PARTS,
    Vocabulary,
    learn_vocabulary,
    pair_keys,
    split_tokens,
    words_per_token,
)
from skyledger.operators.joins import ensure_deterministic_order
from skyledger.operators.skew import get_shuffle_partitions
from skyledger.sinks.scratch import materialize, new_scratch_path, write_and_read_back

_TRIGRAM_FIELDS = ", ".join(f"{part} array<int>" for part in TRIGRAM_PARTS)
_OCCURRENCES_SCHEMA = f"shard int, language int, {_TRIGRAM_FIELDS}"
_COUNTS_SCHEMA = (
    "shard int, language int, n_tokens bigint, "
    "middle array<int>, last array<int>, n_firsts array<int>, first array<int>, n array<bigint>"
)
# A posting pairs a trigram with its document's index in the block. Only one row per block carries the document keys.
_ADDRESS_FIELDS = "block bigint, keys array<bigint>, document array<smallint>"
_POSTINGS_SCHEMA = f"cell int, {_ADDRESS_FIELDS}, {_TRIGRAM_FIELDS}"
_SCORED_POSTINGS_SCHEMA = f"{_ADDRESS_FIELDS}, n array<int>, cost array<bigint>"
_COSTS_SCHEMA = "key bigint, n bigint, cost bigint"

_BLOCK_BYTES = 8 << 20
_BLOCK_DOCUMENTS = np.iinfo(np.int16).max
# Approximate number of trigrams per row of counts and per lookup batch.
_ROW_TRIGRAMS, _LOOKUP_TRIGRAMS = 1 << 12, 1 << 16
# Minimum number of occurrences to buffer before merging them into the running counts.
_PENDING_TRIGRAMS = 1 << 21
# Token IDs are ascending or close together, so they compress well with Parquet v2 delta encoding.
_COUNTS_WRITE_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}
# Arrays are this many times denser than the rows that shuffle partitions are sized for, so they need fewer tasks.
_PACKING_GAIN = 4
# Shards are scored in this many rounds. Each rereads the texts and keeps only its own postings and scores on disk.
_SCORING_ROUNDS = 6
# Log probabilities are summed as fixed-point integers, so the result does not depend on summation order.
_UNITS_PER_NAT = 1e9


@dataclass(frozen=True)
class ShardedVocabulary:
    """A vocabulary whose tokens are hash-partitioned into shards. Trigrams are sharded by their middle token."""

    vocabulary: Vocabulary
    n_shards: int

    @cached_property
    def token_shards(self) -> np.ndarray:
        tokens = np.arange(self.vocabulary.token_bounds[-1])
        return (splitmix64(tokens) % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )


@dataclass(frozen=True)
class NgramModel:
    """An interpolated modified Kneser-Ney model for each of the ``languages``.

    Each row of ``counts`` holds a chunk of the ``NgramCounts`` for one shard and language. Per-word data is
    broadcast, so it is stored once and indexed per worker rather than per task.
    """

    languages: list[str]
    vocabulary: Vocabulary
    sharding: Broadcast[ShardedVocabulary]
    smoothing: Broadcast[SmoothingParams]
    counts: DataFrame
    shard_tokens: np.ndarray

    @classmethod
    def train(cls, trusted: DataFrame, shard_text_bytes: int = 12 << 20) -> Self:
        """Train on all (``text``, ``lang``) rows, with one shard of trigram counts per ``shard_text_bytes`` of text.

        Each language's vocabulary contains every word that occurs more than once in its texts. A null
        language is treated as ``und`` and a null text as empty. Rows are not deduplicated.
        """
        trusted = trusted.select(
            language_or_undetermined(), sanitize_text("text").alias("text")
        )
        size_observation = Observation()
        languages = collect_languages(trusted)
        texts = trusted.select(language_index(languages), "text")
        observed_texts = texts.observe(
            size_observation, F.sum(F.octet_length("text")).alias("n_bytes")
        )
        vocabulary = learn_vocabulary(observed_texts, len(languages))
        n_shards = (
            max(1, ceil(size_observation.get["n_bytes"] / shard_text_bytes))
            if len(vocabulary.keys)
            else 1
        )

        spark = trusted.sparkSession
        sharding = broadcast_with_code(spark, ShardedVocabulary(vocabulary, n_shards))
        counts = (
            texts.mapInArrow(
                partial(_extract_training_trigrams, sharding), _OCCURRENCES_SCHEMA
            )
            .repartitionById(n_shards, "shard")
            .groupBy("shard", "language")
            .applyInArrow(_count_trigrams, _COUNTS_SCHEMA)
        )
        counts = write_and_read_back(
            counts, new_scratch_path(spark, "counts"), _COUNTS_WRITE_OPTIONS
        )

        smoothing = SmoothingParams.from_summary(
            compute_global_statistics(counts).toArrow(), vocabulary.token_bounds
        )
        totals = dict(counts.groupBy("shard").agg(F.sum("n_tokens")).collect())
        shard_tokens = np.array([totals.get(shard, 0) for shard in range(n_shards)])
        return cls(
            languages,
            vocabulary,
            sharding,
            broadcast_with_code(spark, smoothing),
            counts,
            shard_tokens,
        )

    def log_perplexities(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens`` and ``log_perplexity`` (in nats) per key for (``key``, ``text``, ``lang``) rows.

        Tokens are the words plus an end-of-text marker. Texts with no words or no model for their language
        are omitted, and rows that share a key are scored as one text. Keys are 64-bit and should be hashes.
        """
        texts = documents.select(
            F.col("key").cast("bigint"),
            language_or_undetermined(),
            sanitize_text("text").alias("text"),
        )
        texts = texts.select("key", "text", language_index(self.languages)).filter(
            F.col("language") >= 0
        )
        # Scores refer to documents by their index in a block, so a retried task must produce the same blocks.
        texts = ensure_deterministic_order(texts)
        shards_by_round = np.array_split(
            np.arange(len(self.shard_tokens)), _SCORING_ROUNDS
        )
        round_costs = [
            materialize(self._costs(texts, shards))
            for shards in shards_by_round
            if len(shards)
        ]
        partial_costs = reduce(lambda acc, df: acc.union(df), round_costs)
        mean_cost = F.sum("cost") / F.sum("n") / _UNITS_PER_NAT
        return partial_costs.groupBy("key").agg(
            F.sum("n").alias("n_tokens"), mean_cost.alias("log_perplexity")
        )

    def _costs(self, texts: DataFrame, shards: np.ndarray) -> DataFrame:
        """Return each text's ``key``, trigram count ``n`` and total ``cost`` for a contiguous range of shards."""
        # Replicate each shard across tasks in proportion to its token count, to reduce skew from very frequent words.
        shard_weights = self.shard_tokens / max(self.shard_tokens.sum(), 1)
        n_tasks = get_shuffle_partitions(texts.sparkSession) / _PACKING_GAIN
        cell_bounds = sizes_to_bounds(
            np.maximum(np.round(shard_weights * n_tasks), 1)
            * np.isin(np.arange(len(shard_weights)), shards)
        )
        first_cell, end_cell = (
            F.get(F.lit(cell_bounds), F.col("shard") + offset) for offset in (0, 1)
        )

        min_shard = int(shards[0])
        max_shard = int(shards[-1])
        counts = self.counts.filter(
            F.col("shard").between(min_shard, max_shard)
        ).select("shard", *NgramCounts._fields)
        # Add a placeholder row per shard, so shards without counts still score by backing off to unigrams.
        placeholders = texts.sparkSession.range(
            min_shard, max_shard + 1, numPartitions=1
        ).selectExpr("int(id) AS shard")
        counts = counts.unionByName(placeholders, allowMissingColumns=True)
        replicated_counts = counts.withColumn(
            "cell", F.explode(F.sequence(first_cell, end_cell - 1))
        )
        postings = texts.mapInArrow(
            partial(_build_postings, self.sharding, cell_bounds), _POSTINGS_SCHEMA
        )
        n_cells = int(cell_bounds[-1])
        scores = probe_cells(
            replicated_counts,
            postings,
            n_cells,
            partial(_score_postings, self.smoothing),
            _SCORED_POSTINGS_SCHEMA,
        )
        return scores.groupBy("block").applyInArrow(_sum_document_costs, _COSTS_SCHEMA)


def language_or_undetermined() -> Column:
    """Return the ``lang`` column with nulls replaced by ``und``."""
    return F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")


def _to_list_columns(
    bounds: np.ndarray, **arrays: np.ndarray
) -> dict[str, pa.ListArray]:
    """Convert equal-length flat arrays to list columns, using ``bounds`` as the row offsets."""
    return {name: list_array(values, bounds) for name, values in arrays.items()}


def _dealt(
    group_ids: np.ndarray, trigrams: np.ndarray, **extra_columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Group trigrams and extra columns by ID, returning the distinct IDs and list columns with one row per ID."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(group_ids[order])
    arrays = {
        name: values[order]
        for name, values in (extra_columns | dict(zip(TRIGRAM_PARTS, trigrams))).items()
    }
    return group_ids[order[bounds[:-1]]].astype(np.int32), _to_list_columns(
        bounds, **arrays
    )


def _flatten_column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy()


def _flatten_trigrams(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([_flatten_column(rows, part) for part in TRIGRAM_PARTS])


def _iter_block_trigrams(
    vocabulary: Vocabulary,
    token_filter: Callable[[np.ndarray], np.ndarray],
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block, its trigrams (filtered on the middle token and sorted by bigram) and their row indices."""
    for batch in batches:
        for rows in block_slices(batch["text"], _BLOCK_BYTES, _BLOCK_DOCUMENTS):
            block, chunks = batch[rows], []
            for chunk_slice in block_slices(block["text"]):
                languages = block["language"][chunk_slice].to_numpy()
                trigrams, row_indices = vocabulary.trigrams(
                    block["text"][chunk_slice], languages, token_filter
                )
                chunks.append((trigrams, row_indices + chunk_slice.start))
            trigrams, row_indices = map(np.hstack, zip(*chunks))
            order = np.argsort(pair_keys(*trigrams[1:]))
            yield block, trigrams.take(order, axis=1), row_indices[order]
    release_memory()


def _extract_training_trigrams(
    sharding: Broadcast[ShardedVocabulary], batches: Batches
) -> Batches:
    """Yield training trigrams, dropping those ending in ``STUTTER`` so long runs of one word do not score best."""
    vocabulary = sharding.value.vocabulary
    token_shards = sharding.value.token_shards
    n_shards = sharding.value.n_shards
    for _, trigrams, _ in _iter_block_trigrams(
        vocabulary, partial(np.ones_like, dtype=bool), batches
    ):
        languages, last = split_tokens(trigrams[2], vocabulary.token_bounds)
        trigrams = trigrams.compress(last != STUTTER, axis=1)
        languages = languages[last != STUTTER]
        group_ids, arrays = _dealt(
            languages * n_shards + token_shards[trigrams[1]], trigrams
        )
        yield pa.record_batch(
            {"shard": group_ids % n_shards, "language": group_ids // n_shards} | arrays
        )


def _sum_trigram_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (trigrams, counts) pairs into distinct trigrams and their total counts, sorted by bigram."""
    trigrams, n = map(np.hstack, zip(*partial_counts))
    order = np.argsort(keys := pair_keys(*trigrams[1:]), kind="stable")
    keys = pair_keys(bounds_to_row_indices(run_bounds(keys[order])), trigrams[0][order])
    secondary_order = np.argsort(keys, kind="stable")
    order = order[secondary_order]
    bounds = run_bounds(keys[secondary_order])
    return trigrams.take(order[bounds[:-1]], axis=1), row_sums(n[order], bounds)


def _count_trigrams(
    group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the trigrams of one shard and language. Memory scales with distinct trigrams, not occurrences."""
    partial_counts, n_distinct, n_pending = [], 0, 0
    for trigrams in map(_flatten_trigrams, batches):
        partial_counts.append(
            (trigrams, np.broadcast_to(np.int64(1), trigrams.shape[1]))
        )
        n_pending += trigrams.shape[1]
        if n_pending >= max(n_distinct, _PENDING_TRIGRAMS):
            partial_counts = [_sum_trigram_counts(partial_counts)]
            n_distinct = len(partial_counts[0][1])
            n_pending = 0
    (first, middle, last), n = _sum_trigram_counts(partial_counts)

    bigram_bounds = run_bounds(pair_keys(middle, last))
    starts = bigram_bounds[:-1]
    n_firsts = np.diff(bigram_bounds).astype(np.int32)
    row_bounds = run_bounds(starts // _ROW_TRIGRAMS)
    shard, language = (pa.repeat(value, len(row_bounds) - 1) for value in group)
    yield from pa.table(
        {
            "shard": shard,
            "language": language,
            "n_tokens": row_sums(n, bigram_bounds[row_bounds]),
        }
        | _to_list_columns(
            row_bounds, middle=middle[starts], last=last[starts], n_firsts=n_firsts
        )
        | _to_list_columns(bigram_bounds[row_bounds], first=first, n=n)
    ).to_batches(max_chunksize=_LOOKUP_TRIGRAMS // _ROW_TRIGRAMS)


def _build_postings(
    sharding: Broadcast[ShardedVocabulary], cell_bounds: np.ndarray, batches: Batches
) -> Batches:
    """Partition postings into this round's cells by trigram and document key only, so retries are deterministic."""
    n_cells = np.diff(cell_bounds)
    token_shards = sharding.value.token_shards

    def has_cells(tokens: np.ndarray) -> np.ndarray:
        return (n_cells > 0).take(token_shards.take(tokens))

    blocks = _iter_block_trigrams(sharding.value.vocabulary, has_cells, batches)
    for block_id, (block, trigrams, row_indices) in enumerate(
        blocks, TaskContext.get().partitionId() << 32
    ):
        keys = block["key"].to_numpy()
        shards = token_shards[trigrams[1]]
        cells = cell_bounds[shards] + keys[row_indices] % n_cells[shards]
        cells, arrays = _dealt(cells, trigrams, document=row_indices.astype(np.int16))
        keys_in_first_row = list_array(
            keys, np.append(0, np.full(len(cells), len(keys)))
        )
        yield pa.record_batch(
            {
                "cell": cells,
                "block": np.full(len(cells), block_id),
                "keys": keys_in_first_row,
            }
            | arrays
        )


def _score_postings(
    smoothing: Broadcast[SmoothingParams], counts: pa.Table, batches: Batches
) -> Batches:
    """Score one cell's postings, replacing the trigrams with per-document costs (negative log probabilities)."""
    # Memory peaks while building the model, so release unused memory both before and after.
    release_memory()
    model = ShardModel(
        NgramCounts(*(_flatten_column(counts, name) for name in NgramCounts._fields)),
        smoothing.value,
    )
    release_memory()
    for batch in batches:
        starts = sizes_to_bounds(pc.list_value_length(batch["document"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_bounds(starts // _LOOKUP_TRIGRAMS)):
            trigrams = _flatten_trigrams(postings := batch[start:end])
            n_words = words_per_token(
                split_tokens(trigrams[2], smoothing.value.token_bounds)[1]
            )
            costs = np.rint(
                np.log(n_words / model.probabilities(trigrams)) * _UNITS_PER_NAT
            )
            yield _aggregate_by_document(postings, costs.astype(np.int64))


def _aggregate_by_document(
    postings: pa.RecordBatch, costs: np.ndarray
) -> pa.RecordBatch:
    """Aggregate each row's postings by document into a posting count ``n`` and a total ``cost``."""
    documents = _flatten_column(postings, "document")
    row_indices = bounds_to_row_indices(
        sizes_to_bounds(pc.list_value_length(postings["document"]).to_numpy())
    )
    order = np.lexsort(
        [documents, row_indices.astype(np.min_scalar_type(postings.num_rows))]
    )
    bounds = run_bounds(pair_keys(row_indices, documents[order]))
    aggregates = _to_list_columns(
        run_bounds(row_indices[bounds[:-1]]),
        document=documents[order[bounds[:-1]]],
        n=np.diff(bounds).astype(np.int32),
        cost=row_sums(costs[order], bounds),
    )
    return pa.record_batch(
        {"block": postings["block"], "keys": postings["keys"]} | aggregates
    )


def _sum_document_costs(answers: pa.Table) -> pa.Table:
    """Return the number of scored trigrams and their total cost for each document in a block."""
    keys = _flatten_column(answers, "keys")
    documents = _flatten_column(answers, "document")
    n, total_costs = np.zeros((2, len(keys)), np.int64)
    np.add.at(n, documents, _flatten_column(answers, "n").astype(np.int64))
    np.add.at(total_costs, documents, _flatten_column(answers, "cost"))
    return pa.table({"key": keys, "n": n, "cost": total_costs}).filter(n > 0)
