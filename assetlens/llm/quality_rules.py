"""Rule-based text quality: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over one row, so scoring a corpus
is a single scan without shuffles or Python. Words are runs of characters
other than space and the ASCII controls ``\\t`` to ``\\r``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]"
NOT_BLANK = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3

#: Frequent function words of English, French, German and Spanish, lower case.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "was", "on", "be", "are",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "qui", "du", "en", "est", "dans",
    "der", "die", "das", "und", "ist", "ein", "den", "von", "zu", "mit", "sich", "nicht",
    "el", "los", "las", "y", "una", "es", "por", "con", "del", "se",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= numerator / denominator <= high``."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


#: The default thresholds. Clean prose in the four languages lies well inside all of them.
RULES = (
    Rule("word_length", "word_chars", "n_words", 3.0, 10.0),
    Rule("symbol_ratio", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.06, 1.0),
    Rule("dup_line_ratio", "n_dup_lines", "n_lines", 0.0, 0.4),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in the array ``windows``.

    Equal windows become neighbours in a sort; the covered words are then
    summed over the positions in ascending order, overlaps counted once.
    """
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    equal = lambda a, b: F.coalesce(a == b, F.lit(False))
    positions = lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, j: equal(x["h"], F.get(s, j - 1)["h"]) | equal(x["h"], F.get(s, j + 1)["h"])),
        lambda x: x["i"],
    ))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    covered = F.aggregate(
        # a one-element transform binds the sorted array once
        F.flatten(F.transform(F.array(ranked), positions)),
        start,
        lambda acc, p: F.struct(p.alias("last"), (acc["total"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("total")),
        lambda acc: acc["total"],
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def text_measures(docs: DataFrame, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with the measures of each text; a null text counts as empty.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_stop_words`` (whole lower-case words), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of those, repeats of an earlier line) and
    ``n_repeat_words`` (words in three-word windows found at least twice;
    windows are compared by a 64-bit hash).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        *keep,
        body.alias("_body"),
        F.array_remove(F.split(body, BLANKS + "+"), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(NOT_BLANK)).alias("_lines"),
    )
    words = F.col("_words")
    # the last two windows are shorter than all others, so they never repeat one
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    kept = [c for c in split.columns if c not in ("_body", "_words", "_lines")]
    body = F.col("_body")
    measured = split.select(
        *kept,
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        hashed.alias("_windows"),
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines"]
    repeats = _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words")
    # a generated row keeps later filters from being moved below and evaluating the measures many times
    return measured.select(
        *kept, F.explode_outer(F.array(F.struct(*counts, repeats))).alias("_measures")
    ).select(*kept, "_measures.*")


def base_failed() -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression; a rule with a zero denominator passes."""
    verdict = F.lit(True)
    for rule in rules:
        top, bottom = F.col(rule.numerator), F.col(rule.denominator)
        verdict = verdict & (top >= rule.low * bottom) & (top <= rule.high * bottom)
    return verdict


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document with its measures and verdict; repeated rows stay repeated."""
    measured = text_measures(docs, [F.col("doc_id")])
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & passes(rules)).alias("kept"),
        "n_stop_words", "n_lines",
    )


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with the columns they came with, whatever their names."""
    measured = text_measures(docs.select(F.struct("*").alias("row"), "text"), [F.col("row")])
    return measured.filter(~base_failed() & passes(rules)).select("row.*")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
