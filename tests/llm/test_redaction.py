from random import Random

from pyspark.sql import functions as F

from skyledger.llm.privacy.secret_ledger import SecretLedger
from skyledger.llm.privacy.spans import SPANS_TYPE, redact_spans


def reference_redact(text, spans):
    redacted, position = "", 0
    for _, start, end in sorted(spans):
        if start >= position:
            redacted += text[position:start] + "#"
        position = max(position, end)
    return redacted + text[position:]


def test_malformed_utf8_does_not_shift_redaction_offsets(spark, output):
    # The password and the truncated UTF-8 sequences before it are synthetic test data.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, concat(string(X'F0202020E2202020'), 'password=hunter2222 and on') AS text"
    )
    assert (
        SecretLedger(spark, output).redact(docs_df).first().text
        == "\ufffd   \ufffd   password=[SECRET] and on"
    )


def test_redacts_nested_adjacent_and_overlapping_spans_in_unicode_text(spark):
    rng, cases = Random(0), []
    for _ in range(300):
        text = "".join(rng.choices("ab \0é\ufeff\ufffe\U0001f9d1", k=30))
        starts = sorted(rng.choices(range(30), k=rng.randrange(6)))
        cases.append(
            (
                text,
                [
                    ("any", start, min(start + rng.randrange(1, 9), 30))
                    for start in starts
                ],
            )
        )
    df = spark.createDataFrame(
        [*cases, (None, []), ("", []), ("plain", None)],
        f"text string, spans {SPANS_TYPE}",
    )
    actual = [
        row[0]
        for row in df.select(redact_spans(F.col("text"), F.col("spans"), "#")).collect()
    ]
    assert actual == [*(reference_redact(*case) for case in cases), None, "", "plain"]


def test_redacts_long_log_with_a_secret_on_every_line(spark, output):
    # The secret key is synthetic test data.
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit(f"é {'0f' * 16}\n"), 20_000).alias("text"),
    )
    assert (
        SecretLedger(spark, output).redact(docs_df).first().text
        == "é [SECRET]\n" * 20_000
    )
