"""Quality rules whose thresholds follow each language and source.

Fixed rules drop texts that are too short or mostly repeat themselves. Beyond
them, every measured share is compared with a fence taken from a quantile
sketch of the texts of the same language and source, so that a source with
naturally long words or many list symbols is judged by its own habits.
A sketch counts values in bins of equal ratio. Such counts merge by addition,
so a source holding a third of all rows is summed up in every task before
anything is shuffled, and the fences are the same in every run, however the
rows are dealt. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotmap.llm.tables import join_summary, read, stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Bins of a sketch between a value and its e-fold; a quantile is off by at most a 2,000th of its value.
BINS = 1000
FENCE_WIDTH = 6.0
#: The shares judged by an adaptive fence, each with the least distance from the median at which a text can fail.
FENCES = {"symbol_share": 0.05, "duplicate_line_share": 0.6, "repeated_word_share": 0.4, "mean_word_chars": 2.5}


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str, instead: str = "") -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def repeated_words(words: Column) -> Column:
    """Number of words lying in a three-word window that occurs at least twice among ``words``.

    Windows are compared by a 64-bit hash of their words. Where only a few
    windows repeat, each window is looked up among those; otherwise windows
    are sorted by hash and compared with their neighbours.
    """

    def covered(starts: Column) -> Column:
        step = lambda a, at: F.struct(
            (a.getField("n") + 3 - F.greatest(F.lit(0), a.getField("end") - at)).alias("n"), (at + 3).alias("end")
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda a: a.getField("n"))

    def among_many(hashes: Column) -> Column:
        same = lambda other, pair: F.coalesce(other.getField("h") == pair.getField("h"), F.lit(False))
        repeats = lambda pairs: F.filter(pairs, lambda pair, i: same(F.get(pairs, i + 1), pair) | same(F.get(pairs, i - 1), pair))
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.sort_array(F.transform(_let(pairs, repeats), lambda pair: pair.getField("i")))

    def among_few(hashes: Column, again: Column) -> Column:
        return F.array_compact(F.transform(hashes, lambda h, i: F.when(F.array_contains(again, h), i)))

    def count(hashes: Column) -> Column:
        again = _let(F.sort_array(hashes), lambda order: F.array_distinct(F.filter(order, lambda h, i: h == F.get(order, i + 1))))
        return _let(again, lambda again: F.when(F.size(again) == 0, 0).otherwise(
            covered(F.when(F.size(again) <= 16, among_few(hashes, again)).otherwise(among_many(hashes)))
        ))

    windows = lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _let(_let(words, windows), count)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``measured``: counts and shares of each whole text.

    Words are runs of characters other than ASCII white space; a null text has
    none. A line is a duplicate if it holds a word and equals an earlier line.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = _without(text, WHITE_SPACE[1:], " ")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return docs.withColumn("measured", _let(F.array_remove(F.split(spaced, " "), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(_without(spaced, " ")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("all"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("again")
        )).alias("lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    )))


def _shares() -> dict[str, Column]:
    of = lambda name: F.col(f"measured.{name}").cast("double")
    return {
        "symbol_share": F.try_divide(of("n_symbols"), of("word_chars")),
        "duplicate_line_share": F.try_divide(of("lines.again"), of("lines.all")),
        "repeated_word_share": F.try_divide(of("n_repeat_words"), of("n_words")),
        "mean_word_chars": F.try_divide(of("word_chars"), of("n_words")),
    }


def _fences(measured: DataFrame, shares: dict[str, Column]) -> DataFrame:
    """For each language and source the highest value of every share that still passes."""
    bins = F.array(*[F.struct(F.lit(n).alias("share"), F.round(F.ln(c) * BINS).cast("int").alias("bin")) for n, c in shares.items()])
    group = ["lang", "source", "share"]
    counts = measured.filter("measured.n_words > 0").select("lang", "source", F.inline(bins)).groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("bin")) / F.sum("n").over(Window.partitionBy(*group))
    ranked = counts.select(*group, F.coalesce(F.exp(F.col("bin") / BINS), F.lit(0.0)).alias("value"), upto.alias("upto"))
    quantile = lambda name, q: F.min(F.when((F.col("share") == name) & (F.col("upto") >= q), F.col("value")))
    return ranked.groupBy("lang", "source").agg(F.struct(*[
        (quantile(n, 0.5) + F.greatest(F.lit(least), FENCE_WIDTH * (quantile(n, 0.75) - quantile(n, 0.25)))).alias(n)
        for n, least in FENCES.items()
    ]).alias("_fence"))


def judge(measured: DataFrame) -> DataFrame:
    """Measured documents with the added columns ``base_failed``, ``failed_fences`` and ``kept``.

    A text fails the fixed rules below ``MIN_WORDS`` words or when over half of
    its words repeat. It fails a fence when a share lies further above the
    median of its language and source than ``FENCE_WIDTH`` times the distance
    between the quartiles, and further than the least distance in ``FENCES``.
    Null languages and sources form groups of their own, and repeated rows
    count each time and get equal verdicts. The rows are read
    twice, for the sketches and for the verdicts; store them first if measuring
    them again costs more.
    """
    shares = _shares()
    failed = F.array_compact(F.array(*[F.when(c > F.col(f"_fence.{n}"), F.lit(n)) for n, c in shares.items()]))
    base = (F.col("measured.n_words") < MIN_WORDS) | (
        F.col("measured.n_repeat_words") > MAX_REPEATED_SHARE * F.col("measured.n_words")
    )
    return (
        join_summary(measured, _fences(measured, shares), ["lang", "source"])
        .withColumns({"base_failed": base, "failed_fences": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_fences") == 0))
        .drop("_fence")
    )


def judge_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    judged = judge(stored(measure(docs).drop("text"), "measures"))
    return judged.select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols",
        F.col("measured.lines.again").alias("n_dup_lines"), "measured.n_repeat_words",
        "base_failed", "kept", "failed_fences",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    own = docs.select("lang", "source", "text", F.struct(*docs.columns).alias("document"))
    return judge(stored(measure(own).drop("text"), "measures")).filter("kept").select("document.*")
