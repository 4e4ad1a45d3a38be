"""Quality rules as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule. A policy is a set of rules under a version; since
it is only a mask over the bits, old and new versions can be applied, compared
and ablated without reading a text again. Everything here is built-in column
expressions: no Python runs on the executors.

Words are runs of characters other than space and tab to carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = " \t\n\x0b\x0c\r"
WORD = f"[^{SEPARATORS}]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named test over the measured columns; true means that the document fails."""

    name: str
    fails: str


# The position of a rule is its bit; append new rules at the end.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("short_words", "n_words > 0 AND word_chars < 2 * n_words"),
    Rule("long_words", "n_words > 0 AND word_chars > 20 * n_words"),
    Rule("exclamations", "10 * n_exclamations > 3 * n_words"),
)

POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "repeated_lines", "short_words", "long_words", "exclamations"),
}
LATEST_POLICY = 2


def policy_mask(version: int, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in POLICIES[version])


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text.

    Windows are hashed and sorted with their positions, which puts equal ones
    side by side. Each repeated window then adds the words that the previous
    one, in text order, does not cover yet.
    """

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = F.aggregate(
            starts,
            zero,
            lambda acc, s: F.struct(
                (acc["n"] + s + WINDOW - F.greatest(acc["end"], s)).cast("int").alias("n"),
                (s + WINDOW).cast("int").alias("end"),
            ),
        )
        return add["n"]

    def repeats(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(
            pairs,
            lambda p: F.filter(
                F.transform(
                    p,
                    lambda x, k: F.when(
                        (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(F.array_sort(starts))).otherwise(0)

    def pair_up(hashes: Column, distance: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))

    def windows(hashes: Column) -> Column:
        two_words = _let(hashes, lambda h: pair_up(h, 1))
        four_words = _let(two_words, lambda h: pair_up(h, 2))
        eight_words = _let(four_words, lambda h: pair_up(h, 4))
        return F.slice(eight_words, F.lit(1), F.size(hashes) - (WINDOW - 1))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(_let(hashes, windows), repeats)).otherwise(0)


def measure(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules look at, per row; a null or empty text measures 0 everywhere."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def measured(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.char_length(F.regexp_replace(text, r"[^!]+", "")).cast("long").alias("n_exclamations"),
        )

    inner = F.btrim(text, F.lit(SEPARATORS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SEPARATORS}]+", -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    found = _let(words, lambda w: _let(lines, lambda x: measured(w, x)))
    return df.select(F.col(id_col), found.alias("_m")).select(id_col, "_m.*")


def ledger(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements with ``failure_bits``: bit i is set if rule i fails."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(0).cast("long"))
    return measured.withColumn("failure_bits", bits)


def apply_policy(entries: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add ``kept``: no rule of the policy version failed."""
    return entries.withColumn("kept", F.col("failure_bits").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablation(entries: DataFrame, version: int = LATEST_POLICY, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that fail nothing else.

    Documents are first counted per distinct pattern of bits, of which there
    are few, so the rules are compared on counts instead of documents.
    """
    mask = policy_mask(version, rules)
    patterns = entries.groupBy(F.col("failure_bits").bitwiseAND(F.lit(mask)).alias("bits")).count()
    used = [(i, r.name) for i, r in enumerate(rules) if mask >> i & 1]
    return (
        patterns.select(
            "bits", "count", F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << i).alias("bit")) for i, n in used])).alias("r")
        )
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_only_this"),
        )
    )
