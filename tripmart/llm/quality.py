"""Rule-based text quality, kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger stores one bit per failed
rule and the measurements behind them.  Policies are versioned sets of rules:
applying another version, or asking what a policy would do without one of its
rules, needs only bit operations on the ledger, never the texts again.

Spark expressions only.  Higher-order functions bind what they reuse to a
lambda variable, so that Spark computes it once per text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = "[\\x09-\\x0D\\x20]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window; a window found again in the same text marks its words as repeated.
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named check with its own bit; ``fails`` takes the measurements and tells whether a text fails."""

    name: str
    bit: int
    fails: Callable[[Column], Column]


#: Bits are stored, so a rule keeps its bit for good and a changed rule gets a new one.
RULES = (
    Rule("few_words", 0, lambda m: m["n_words"] < 20),
    Rule("repeated_windows", 1, lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", 2, lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("words_without_letters", 3, lambda m: 10 * m["n_letter_words"] < 8 * m["n_words"]),
    Rule("word_length", 4, lambda m: ~m["word_chars"].between(3 * m["n_words"], 10 * m["n_words"])),
    Rule("repeated_lines", 5, lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)
BASE_POLICY, LATEST_POLICY = "base", "2"
#: Rules of every policy version.
POLICIES: Mapping[str, Sequence[str]] = {
    BASE_POLICY: ("few_words", "repeated_windows"),
    "1": ("few_words", "repeated_windows", "symbols", "word_length"),
    LATEST_POLICY: tuple(rule.name for rule in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = POLICIES[policy]
    return sum(1 << rule.bit for rule in RULES if rule.name in names)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once; overlapping windows count a word once."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))

    def repeated_starts(s: Column) -> Column:
        def start_if_repeated(w: Column, i: Column) -> Column:
            twin = (w["hash"] == F.get(s, i - 1)["hash"]) | (w["hash"] == F.get(s, i + 1)["hash"])
            return F.when(twin, w["start"])

        return F.array_sort(F.array_compact(F.transform(s, start_if_repeated)))

    def covered(starts: Column) -> Column:
        new_words = F.transform(starts, lambda s, i: F.coalesce(F.least(s - F.get(starts, i - 1), F.lit(WINDOW)),
                                                                F.lit(WINDOW)))
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    return _bind(_bind(by_hash, repeated_starts), covered)


def _repeat_words(words: Column) -> Column:
    """Words in windows found twice or more in the text; windows are compared by 64-bit hashes of their words."""

    def of_hashes(h: Column) -> Column:
        windows = F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                              lambda _, i: F.xxhash64(*[F.get(h, i + j) for j in range(WINDOW)]))
        return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered_words(w))
                     .otherwise(F.lit(0)))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measurements(text: Column) -> Column:
    """Counts behind the rules, as a struct of longs; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def measured(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x09-\\x0D\\x20]"))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.aggregate(words, F.lit(0), lambda total, w: total + F.length(w)),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_letter_words": F.size(F.filter(words, lambda w: w.rlike("\\p{L}"))),
            "n_repeat_words": _repeat_words(words),
        }
        line_counts = _bind(lines, lambda found: F.struct(
            F.size(found).cast("bigint").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines")))
        return F.struct(*[c.cast("bigint").alias(name) for name, c in counts.items()], line_counts.alias("lines"))

    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    return _bind(words, measured)


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, failed, measured)`` of every document: failure bits of all rules, and the measurements.

    Documents with NULL or empty texts have no words and fail ``few_words``.
    Repeated rows stay; other columns are ignored.
    """
    raw = docs.select(F.col(f"`{id_col}`").alias("id"), measurements(F.col(f"`{text_col}`")).alias("m"))
    names = [f.name for f in raw.schema["m"].dataType.fields if f.name != "lines"]
    rows = raw.select("id", F.struct(*[F.col(f"m.{n}") for n in names], F.col("m.lines.n_lines"),
                                     F.col("m.lines.n_dup_lines")).alias("measured"))
    failed = F.lit(0).cast("bigint")
    for rule in RULES:
        failed = failed.bitwiseOR(F.when(rule.fails(F.col("measured")), F.lit(1 << rule.bit)).otherwise(F.lit(0)))
    return rows.select("id", failed.alias("failed"), "measured")


def passes(failed: Column, policy: str = LATEST_POLICY) -> Column:
    """Whether a text with these failure bits is kept under a policy."""
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame) -> DataFrame:
    """For every policy and each of its rules: texts dropped, failed by the rule, and kept again without it.

    The ledger is first counted by its bits, so the work beyond that does not grow with the texts.
    """
    patterns = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("texts"))
    cases = [F.struct(F.lit(policy).alias("policy"), F.lit(policy_mask(policy)).cast("bigint").alias("mask"),
                      F.lit(rule.name).alias("rule"), F.lit(1 << rule.bit).cast("bigint").alias("bit"))
             for policy, names in POLICIES.items() for rule in RULES if rule.name in names]
    each = patterns.select("failed", "texts", F.inline(F.array(*cases)))
    hit = F.col("failed").bitwiseAND(F.col("mask"))

    def texts_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("texts"))), F.lit(0))

    return each.groupBy("policy", "rule").agg(
        texts_where(hit != 0).alias("dropped"),
        texts_where(hit.bitwiseAND(F.col("bit")) != 0).alias("failed_rule"),
        texts_where(hit == F.col("bit")).alias("dropped_by_rule_alone"))
