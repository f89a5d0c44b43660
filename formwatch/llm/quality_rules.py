"""Quality rules: a threshold table compiled into one Spark projection.

Every measure is an expression of built-in functions over the text and every
rule a comparison of one measure with its limits, so the filter runs inside the
scan without user functions, shuffles or a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.llm.batches import beside_own, read_table, words_of

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8  # a power of two

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for on was with be as by this are at from or an "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les du un une que est pour dans qui en des sur pas "
    "el los se del las por con no su para es al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A text fails when ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Ratios are per word or per line; see ``measure`` for their exact meaning.
DEFAULT_RULES = (
    Rule("too_few_words", "n_words", low=20),
    Rule("repeated_passages", "repeat_word_ratio", high=0.3),
    Rule("word_length", "mean_word_length", low=2.0, high=15.0),
    Rule("symbols", "symbol_ratio", high=0.25),
    Rule("stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "dup_line_ratio", high=0.4),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines",
            "n_repeat_words", "mean_word_length", "symbol_ratio", "stop_word_ratio",
            "dup_line_ratio", "repeat_word_ratio")
BASE_RULES = ("too_few_words", "repeated_passages")


def _join_runs(shift: int):
    return lambda first, second: first.bitwiseXOR(F.shiftleft(second, shift))


def _repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 8-word windows seen twice or more.

    Windows are compared by 64-bit hash. Only texts with a repeated hash sort
    their windows; the covered words are then the gaps between the repeated
    windows' positions, each counted up to the window length.
    """
    h, s, p = F.col("__hash"), F.col("__sorted"), F.col("__at")
    df = df.withColumn("__hash", F.transform("__words", lambda w: F.xxhash64(w)))
    # Joining each run with the one after it doubles the run's length; a word's
    # place in the window is the number of bits its hash is shifted by.
    run, length = h, 1
    while length < REPEAT_WINDOW:
        run = F.zip_with(run, F.slice(run, length + 1, F.size(h)), _join_runs(length))
        length *= 2
        df = df.withColumn(f"__run{length}", run)
        run = F.col(f"__run{length}")
    df = df.withColumn("__windows", F.when(
        F.size(h) > REPEAT_WINDOW, F.slice(run, 1, F.size(h) - (REPEAT_WINDOW - 1))))
    windows = F.col("__windows")
    df = df.withColumn("__sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
    df = df.withColumn("__at", F.sort_array(F.transform(
        F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"])
                 | ((i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.transform(p, lambda x, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(REPEAT_WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def measure(docs: DataFrame, text_col: str = "text", stop_words=STOP_WORDS) -> DataFrame:
    """Add the measures that rules refer to.

    A NULL or empty text has no words and zero for every measure. Existing
    columns with a measure's name are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.withColumn("__words", words_of(F.col(text_col)))
    words = F.col("__words")
    spellings = sorted({*stop_words, *(w.capitalize() for w in stop_words)})
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumns({
        "__lines": lines,
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_stop_words": F.size(F.filter(
            words, lambda w: w.isin(spellings))).cast("long"),
    })
    df = df.withColumns({
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    })
    df = _repeat_words(df)

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)).cast("double"), F.lit(0.0))

    df = df.withColumns({
        "mean_word_length": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
    })
    # Unpacked from a generator, the measures are computed once per row: filters
    # on them are not rewritten into repeated copies of their expressions.
    packed = F.explode(F.array(F.struct(*MEASURES))).alias("__measured")
    return (df.select(*[c for c in docs.columns if c not in MEASURES], packed)
            .select(*[c for c in docs.columns if c not in MEASURES], "__measured.*"))


def broken(rule: Rule) -> Column:
    """The condition under which a text breaks ``rule``."""
    value = F.col(rule.measure)
    limits = [value < rule.low] if rule.low is not None else []
    limits += [value > rule.high] if rule.high is not None else []
    if not limits:
        raise ValueError(f"rule {rule.name} has no limit")
    return limits[0] | limits[1] if len(limits) > 1 else limits[0]


def apply_rules(docs: DataFrame, rules=DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """Measure every text and add ``failed_rules`` (names) and ``kept``."""
    failed = F.filter(F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules]),
                      lambda name: name.isNotNull())
    return (measure(docs, text_col).withColumn("failed_rules", failed)
            .withColumn("kept", F.size("failed_rules") == 0))


def rate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    rated = apply_rules(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    base = F.arrays_overlap("failed_rules", F.array(*map(F.lit, BASE_RULES)))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed_rules", "stop_word_ratio")


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that break a rule."""
    return beside_own(docs, [*MEASURES, "failed_rules", "kept"], lambda d: apply_rules(d).where("kept"))
