"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document; the ledger keeps the measurements
and one bit per failed rule.  A policy is a named, versioned set of rules, so
applying another policy, or asking what one rule costs, reads the ledger and
never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import column, with_once

WINDOW_WORDS = 8
_BLANK, _SYMBOL = r"[\x20\x09-\x0D]+", r"[#*$%&|<>]"

# Rule name and the condition, over the measurements, under which a text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "few_distinct_words": "5 * n_distinct_words < n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "prose-1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _next(values: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places on, where there is one."""
    later = F.slice(values, step + 1, F.greatest(F.size(values) - step, F.lit(0)))
    earlier = F.slice(values, 1, F.greatest(F.size(values) - step, F.lit(0)))
    return F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once in ``windows``."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    count = F.size(windows)

    def shared(ordered: Column) -> Column:
        # Neighbours in hash order: an element is repeated if it equals the one before or after.
        before = F.concat(F.array(F.lit(None).cast("long")), F.slice(ordered["h"], 1, count - 1))
        after = F.concat(F.slice(ordered["h"], 2, count), F.array(F.lit(None).cast("long")))
        same = F.zip_with(before, after, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        tagged = F.zip_with(ordered, same, lambda x, s: F.when(
            s["a"].eqNullSafe(x["h"]) | s["b"].eqNullSafe(x["h"]), x["i"]))
        return F.sort_array(F.filter(tagged, lambda i: i.isNotNull()))

    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        F.flatten(F.transform(F.array(placed), shared)), start,
        lambda s, i: F.struct(
            (s["words"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("words"), i.alias("last")),
        lambda s: s["words"])


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_distinct_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words)``.

    A null text measures like an empty one.  Lines count only if they hold a
    word.  ``n_repeat_words`` counts the words inside 8-word windows that occur
    at least twice in the text.  Rows are neither merged nor dropped.
    """
    rows = docs.select(column(key).alias(key),
                       F.coalesce(column(text).cast("string"), F.lit("")).alias("_text"))
    rows = with_once(rows, _words=F.filter(F.split("_text", _BLANK), lambda w: w != ""))
    pairs = _next(F.transform("_words", lambda w: F.xxhash64(w)), 1)
    rows = with_once(rows, _pairs=pairs)
    rows = with_once(rows, _fours=_next(F.col("_pairs"), 2))
    rows = with_once(rows, _windows=_next(F.col("_fours"), 4), _lines=F.filter(
        F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    return rows.select(
        column(key), F.size("_words").cast("long").alias("n_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(F.col("_windows"))).otherwise(F.lit(0)).cast("long")
        .alias("n_repeat_words"))


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of every document and ``failures``, one bit per failed rule of ``RULES``."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, key, text).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """True where a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that only it rejects.

    Documents are first counted by their combination of failure bits, so the
    ledger is read once and what follows has at most one row per combination.
    """
    mask = policy_mask(policy)
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                               for rule in POLICIES[policy]]))
    return counts.select("bits", "count", rules).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_by_it"))
