"""Quality rules for documents and for the hosts that they come from.

Every document is measured and held against fixed rules. The failures are summed for each host, and
each host's failure rates are shrunk towards those of all hosts by a beta prior fitted to the hosts
themselves, so that a host with three documents isn't judged by them alone. A host whose shrunk rate
exceeds the limit in any rule is rejected with all its documents.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.storage import saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# A host goes when more than this share of its documents breaks one and the same rule.
HOST_LIMIT = 0.6

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

# Rules counted by host, each a condition that holds where a document fails.
RULES = {
    "failed_short": f"n_words < {MIN_WORDS}",
    "failed_repetitive": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "failed_symbols": "2 * n_symbols > word_chars",
    "failed_lines": "3 * n_dup_lines > n_words",
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = counted_to = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            total += start + 3 - max(start, counted_to)
            counted_to = start + 3
    return total


def measure(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The measures of one text, in the order of ``MEASURES``. No text counts as an empty one."""
    text = text or b""
    words = text.split()
    white = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - white,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measured(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` plus the columns of ``MEASURES`` and ``base_failed``; without ``text`` if not wanted."""

    def compute(batch: pa.RecordBatch):
        return map(measure, utf8(batch.column("text")))

    out = with_columns(docs, MEASURES, compute, drop=() if keep_text else ("text",))
    failed = F.expr(f"({RULES['failed_short']}) or ({RULES['failed_repetitive']})")
    return out.withColumn("base_failed", failed)


def host_verdicts(measures: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """One row per host (``source``, null included): its documents, shrunk failure rates, and ``host_rejected``.

    The prior of each rule has the mean of the hosts' rates and their variance beyond what chance
    gives to hosts of their size. Hosts that don't differ beyond chance all get nearly the mean.
    """
    hosts = measures.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_docs"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    )
    rate = {name: F.col(name) / F.col("n_docs") for name in RULES}
    moments = hosts.agg(
        *[F.avg(rate[name]).alias(f"{name}_mean") for name in RULES],
        *[F.var_pop(rate[name]).alias(f"{name}_var") for name in RULES],
        *[F.avg(rate[name] * (1 - rate[name]) / F.col("n_docs")).alias(f"{name}_chance") for name in RULES],
    ).first()
    shrunk = []
    for name in RULES:
        mean = moments[f"{name}_mean"] or 0.0
        spread = max((moments[f"{name}_var"] or 0.0) - (moments[f"{name}_chance"] or 0.0), 1e-6)
        weight = max(mean * (1 - mean) / spread - 1, 1.0)
        shrunk.append(((F.col(name) + mean * weight) / (F.col("n_docs") + weight)).alias(name.replace("failed", "rate")))
    rated = hosts.select("source", "n_docs", *shrunk)
    worst = F.greatest(*[F.col(name.replace("failed", "rate")) for name in RULES])
    return rated.withColumn("host_rejected", worst > limit)


def judged(measures: DataFrame, hosts: DataFrame) -> DataFrame:
    """``measures`` plus ``host_rejected`` and ``kept``: true if neither the document nor its host is rejected."""
    verdicts = hosts.select(F.col("source").alias("_host"), F.col("host_rejected").alias("_rejected"))
    joined = measures.drop("host_rejected", "kept").join(verdicts, F.col("source").eqNullSafe(F.col("_host")), "left")
    rejected = F.coalesce("_rejected", F.lit(False))
    return joined.withColumns({"host_rejected": rejected, "kept": ~F.col("base_failed") & ~rejected}).drop("_host", "_rejected")


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that neither break a rule themselves nor come from a rejected host.

    The documents are measured twice, once to judge the hosts and once on the way through, so that their
    texts need not be moved or stored.
    """
    hosts = saved(host_verdicts(measured(docs.select("source", "text"), keep_text=False)), "hosts")
    return judged(measured(docs), hosts).filter("kept").select(docs.columns)
