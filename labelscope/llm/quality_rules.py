"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per rule, so a policy (a versioned set of rules) is applied, and
rules are compared, by bitwise operations on a column, without reading a text
again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.sources.tables import read_table

WINDOW = 5

# Bit number, name and condition of failure over the measurements.
RULES = (
    (0, "few_words", "n_words < 10"),
    (1, "repeated_words", "100 * n_repeat_words > 20 * n_words"),
    (2, "symbols", "100 * n_symbols > 10 * n_words"),
    (3, "exclamations", "100 * n_exclamations > 50 * n_words"),
    (4, "capitals", "n_letters >= 50 and 100 * n_capitals > 60 * n_letters"),
    (5, "duplicate_lines", "n_dup_lines >= 10 and 100 * n_dup_lines > 60 * n_lines"),
    (6, "word_length", "word_chars > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document that fails any of them is dropped."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << bit for bit, name, _ in RULES}
        return sum(bits[name] for name in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_words"))
STRICT = Policy("strict-1", tuple(name for _, name, _ in RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_exclamations", "n_letters", "n_capitals")
_SPACES = " \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))


def repeated_words(words: list) -> int:
    """How many of ``words`` lie in a window of five consecutive words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def measure_text(text: str | None) -> tuple:
    """The measurements of one whole text, in the order of the ledger's columns."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # of bytes: splits at exactly the six ASCII white-space characters
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, _SPACES)), sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), text.count("!"),
            len(raw) - len(raw.translate(None, _LETTERS)), len(raw) - len(raw.translate(None, _UPPER)))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements of ``text`` and the bitmask ``failures``.

    A null text is measured as an empty one.  Columns of ``docs`` that have the
    name of a measurement are replaced.  Repeated rows are measured alike.
    """
    measured = docs.withColumn("_m", _measures.asNondeterministic()(F.col(text)))
    measured = measured.withColumns({name: F.col(f"_m.{name}") for name in MEASURES}).drop("_m")
    failures = F.lit(0).cast("long")
    for bit, _, condition in RULES:
        failures = failures.bitwiseOR(F.when(F.expr(condition), 1 << bit).otherwise(0).cast("long"))
    return measured.withColumn("failures", failures)


def fails(policy: Policy):
    """Whether a row of a ledger breaks any rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it drops."""
    patterns = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits"))
                .agg(F.count("*").alias("docs")))
    rules = [(1 << bit, name) for bit, name, _ in RULES if name in policy.rules]
    sums = patterns.select(*[
        F.struct(F.lit(name).alias("rule"),
                 F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit)) != 0, F.col("docs"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("docs"))), F.lit(0)).alias("failed_alone")).alias(name)
        for bit, name in rules])
    return sums.select(F.explode(F.array(*[F.col(name) for _, name in rules])).alias("r")).select("r.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of every document under the strict policy."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails(BASE).alias("base_failed"),
                         (~fails(BASE) & ~fails(STRICT)).alias("kept"),
                         "failures", F.lit(STRICT.version).alias("policy"))
