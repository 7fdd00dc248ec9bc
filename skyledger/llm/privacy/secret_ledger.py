"""Incremental secret scanning backed by a ledger of content-addressed blobs.

A blob is a text identified by its SHA-256 hash. The ledger records which rule versions have scanned
each blob and their findings, so regexes only run for new content or changed rules.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.common.frames import bloom_join, unique_column_name
from skyledger.llm.common.texts import map_texts, sanitize_text
from skyledger.llm.privacy.secret_rules import SECRET_RULES
from skyledger.llm.privacy.spans import (
    SPANS_TYPE,
    SpanRule,
    find_spans,
    redact_spans,
    spans_array,
)
from skyledger.operators.joins import join_on_key
from skyledger.sinks.filesystem import list_child_names, publish_once
from skyledger.sinks.scratch import materialize

SECRET_MASK = "[SECRET]"

# In the ledger, a finding's kind field stores the version of the rule that produced it.
ENTRY_SCHEMA = f"blob binary, rule_versions array<string>, findings {SPANS_TYPE}"


def content_hash(text: Column | str) -> Column:
    """Return the SHA-256 hash used as the text's ledger key. Null is hashed as an empty string."""
    return F.unhex(F.sha2(sanitize_text(text), 256))


@dataclass(frozen=True)
class SecretLedger:
    """A single-writer ledger stored in ``folder``. Each scan is committed atomically as a new subfolder."""

    spark: SparkSession
    folder: str
    rules: Sequence[SpanRule] = SECRET_RULES

    def entries(self) -> DataFrame:
        """Read the entries from all previous scans as rows of ``ENTRY_SCHEMA``."""
        scan_paths = [
            f"{self.folder}/{name}"
            for name in list_child_names(self.spark, self.folder)
        ]
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(*scan_paths)

    def scan(self, df: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan for secrets and return each row's ``id_cols`` (e.g. path and revision), ``blob`` and ``spans``.

        Spans come from applying the current rules to the full ``text``, sorted by start and then rule.
        Null or empty text yields no spans. Duplicate rows and null IDs are preserved, extra columns
        are ignored, and empty input leaves the ledger unchanged.
        """
        hashed_df = df.select(
            F.struct(*id_cols).alias("identity"),
            content_hash("text").alias("blob"),
            F.xxhash64(*id_cols).alias("copy"),
            "text",
        )
        manifest_df = materialize(hashed_df.drop("text"))
        self._scan_unseen(hashed_df.drop("identity"), manifest_df.drop("identity"))
        joined_df = join_on_key(
            manifest_df, materialize(self._current_findings()), "blob", "left"
        )
        return joined_df.select(
            "identity.*",
            "blob",
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        )

    def redact(self, df: DataFrame, id_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Replace ``scan`` findings in ``text`` with ``[SECRET]``, preserving all rows, columns and nulls."""
        blob_col, copy_col, spans_col = (
            unique_column_name(df, name) for name in ("blob", "copy", "spans")
        )
        findings_df = (
            self.scan(df, id_cols)
            .filter(F.size("spans") > 0)
            .select(
                F.col("blob").alias(blob_col),
                F.xxhash64(*id_cols).alias(copy_col),
                F.col("spans").alias(spans_col),
            )
            .distinct()
        )
        hashed_df = df.withColumns(
            {blob_col: content_hash("text"), copy_col: F.xxhash64(*id_cols)}
        )
        joined_df = bloom_join(
            hashed_df, materialize(findings_df), [blob_col, copy_col], "left"
        )
        return joined_df.withColumn(
            "text", redact_spans(F.col("text"), F.col(spans_col), SECRET_MASK)
        ).drop(blob_col, copy_col, spans_col)

    def _scan_unseen(self, hashed_df: DataFrame, manifest_df: DataFrame) -> None:
        """Scan one copy of each blob with its pending rule versions and append the results to the ledger."""
        current_versions = F.lit([rule.version for rule in self.rules]).cast(
            "array<string>"
        )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        pending_df = materialize(
            manifest_df.groupBy("blob")
            .agg(F.min("copy").alias("copy"))
            .join(scanned_df, "blob", "left")
            .select(
                "blob",
                "copy",
                F.coalesce(
                    F.array_except(current_versions, "seen"), current_versions
                ).alias("due"),
            )
            .filter(F.size("due") > 0)
        )
        join_keys = ["blob", "copy"]
        n_rows = manifest_df.count()
        scan_dfs = []
        # New blobs form one group. Previously scanned blobs are grouped by the rule versions they still need.
        for pending_versions, n_blobs in pending_df.groupBy("due").count().collect():
            keys_df = pending_df.filter(F.col("due") == F.lit(pending_versions)).select(
                join_keys
            )
            # Join on the smaller of the included and excluded key sets to avoid shuffling most texts.
            if 2 * n_blobs < n_rows:
                blobs_df = bloom_join(hashed_df, keys_df, join_keys, "left_semi")
            else:
                blobs_df = bloom_join(
                    hashed_df,
                    materialize(manifest_df.join(keys_df, join_keys, "left_anti")),
                    join_keys,
                    "left_anti",
                )
            scan_dfs.append(self._scanned(blobs_df, pending_versions))
        if scan_dfs:
            entries_df = reduce(DataFrame.unionByName, scan_dfs).distinct()
            publish_once(
                self.spark,
                f"{self.folder}/scan-{uuid4().hex}",
                entries_df.write.parquet,
            )

    def _scanned(self, blobs_df: DataFrame, rule_versions: list[str]) -> DataFrame:
        rules = [
            replace(rule, kind=rule.version)
            for rule in self.rules
            if rule.version in rule_versions
        ]
        findings = map_texts(
            "text",
            lambda texts: spans_array(find_spans(texts, rules)),
            SPANS_TYPE,
            8 << 20,
        )
        return blobs_df.select(
            "blob",
            F.lit(rule_versions).alias("rule_versions"),
            findings.alias("findings"),
        )

    def _current_findings(self) -> DataFrame:
        """Return the ``spans`` of each ``blob`` that has findings under the current rule versions."""
        versions = F.lit([rule.version for rule in self.rules]).cast("array<string>")
        kinds = F.lit([rule.kind for rule in self.rules]).cast("array<string>")
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        spans = F.transform(
            sorted_spans,
            lambda span: F.struct(
                F.get(kinds, span["rule"]), span["start"], span["end"]
            ),
        )
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule", F.array_position(versions, F.col("kind")).cast("int") - 1
            )
            .filter(F.col("rule") >= 0)
            .groupBy("blob")
            .agg(spans.cast(SPANS_TYPE).alias("spans"))
        )
