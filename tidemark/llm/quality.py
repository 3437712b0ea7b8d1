"""Quality rules: basic word and line counts, and how far a text's histograms lie from its language.

A document's shares of character classes and of common words are compared with the reference of its
language by Jensen-Shannon distance (0 for equal distributions, 1 for disjoint ones).  A reference
is a median over sources, taken over all distinct texts of the language that pass the basic rules, so
neither a text that is copied often nor a source full of junk moves it.  All steps are SQL functions;
a text is read once, and only its counts go further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
# The most common words of each language; documents of other or unknown languages use all of them.
COMMON = {
    "de": ["das", "den", "der", "die", "ein", "eine", "ist", "mit", "und", "von", "zu"],
    "en": ["and", "for", "in", "is", "of", "on", "that", "the", "this", "to", "with"],
    "es": ["con", "de", "el", "en", "la", "las", "los", "por", "que", "un", "y"],
    "fr": ["de", "des", "est", "et", "la", "le", "les", "pour", "que", "un", "une"],
}
ALL_COMMON = sorted({w for words in COMMON.values() for w in words})
# Codes that say that the language isn't known, as null does.
UNKNOWN = ("", "und")
# Character classes; what none of them matches is the last class.
CLASSES = {"upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "stop": r"[.,;:!?]+", "symbol": r"[^\p{L}\p{Nd}\s.,;:!?]+", "accent": r"[\p{Ll}&&[^a-z]]+"}

# Sources are dealt into so many groups at most, and small groups are joined until they hold so many texts.
SOURCE_GROUPS, LEAST_TEXTS = 1024, 20


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def matched(text: Column, pattern: str) -> Column:
    """The number of characters in matches of a pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """The number of words in three-word windows that occur at least twice.

    Windows are compared by 64-bit hashes.  Sorting (hash, position) pairs puts equal windows side by
    side, so the work does not grow with the square of a text's length.
    """
    window = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.struct(F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)).alias("h"), i.alias("i")))
    twice = lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]))
    covered = lambda s: F.size(F.array_distinct(F.flatten(F.transform(twice(s), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    return F.when(F.size(words) < 4, 0).otherwise(let(F.sort_array(window(words)), covered))


def text_counts(df: DataFrame, columns: tuple[str, ...], text: str, lang: str, source: str | None) -> DataFrame:
    """The counts that the rules use, one row for each document, beside its ``columns`` in ``row``."""
    common = F.when(F.lit(False), F.array(F.lit("")))
    for name, words in COMMON.items():
        common = common.when(F.col("lang") == name, F.array(*map(F.lit, words)))
    common = common.otherwise(F.array(*map(F.lit, ALL_COMMON)))
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    group = F.pmod(F.xxhash64(source), F.lit(SOURCE_GROUPS)) if source else F.lit(0).cast("long")
    rows = df.select(F.struct(*columns).alias("row"), F.col(lang).alias("lang"), group.alias("source"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("*", words.alias("words"), lines.alias("lines"), common.alias("common"))
    known = lambda w, c: let(F.filter(w, lambda x: F.array_contains(c, x)), lambda k: F.transform(c, lambda x: F.size(F.filter(k, lambda y: y == x))))
    classes = [matched(F.col("text"), p) for p in CLASSES.values()]
    return rows.select(
        "row",
        F.when(~F.col("lang").isin(*UNKNOWN), F.col("lang")).alias("lang"),
        "source",
        F.xxhash64("text").alias("print"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        matched(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length("text").alias("n_chars"),
        F.array(*classes).alias("classes"),
        known(F.transform("words", F.lower), F.col("common")).alias("common"),
    )


def shares(counts: Column, total: Column) -> Column:
    """A histogram with a last bin for the rest, as shares of the total."""
    rest = total - F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    return F.transform(F.concat(counts, F.array(rest)), lambda x: x / F.greatest(total, F.lit(1)))


def distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two distributions over the same bins."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def readings(counts: Column, total: Column) -> Column:
    """The shares of common words, by the languages that a text may be in.

    A known language has one reading.  Otherwise there is one for each language of COMMON, by its own
    words, and a last one for all others.
    """
    read = lambda name, counts: F.struct(name.cast("string").alias("lang"), shares(counts, total).alias("common"))
    listed = (read(F.lit(name), F.array(*(F.get(counts, F.lit(ALL_COMMON.index(w))) for w in words))) for name, words in COMMON.items())
    return F.when(F.col("lang").isNotNull(), F.array(read(F.col("lang"), counts))).otherwise(F.array(*listed, read(F.lit(None), counts)))


def references(passed: DataFrame) -> DataFrame:
    """Each language's reference: ``lang``, ``n`` (its texts), ``classes`` and ``common``.

    A text of unknown language counts for the language of COMMON whose words make up most of it.

    Every distinct text counts once, in one of its sources.  Texts are averaged by source, and each bin
    is the median of these averages, scaled so that all bins add up to 1.
    """
    sizes = {"classes": len(CLASSES) + 1, "common": len(ALL_COMMON) + 1}
    rest = lambda x: F.struct(F.element_at(x["common"], -1).alias("rest"), x.alias("reading"))
    likely = F.array_min(F.transform(F.slice("readings", 1, len(COMMON)), rest))
    passed = passed.select("print", "source", "classes", F.col("lang").isNull().alias("guessed"), likely.alias("likely"))
    passed = passed.where("NOT guessed OR likely.rest < 1").select("print", "source", "classes", "likely.reading.*")
    texts = passed.groupBy("lang", "print", *sizes).agg(F.min("source").alias("source"))
    sums = [F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size))).alias(name) for name, size in sizes.items()]
    groups = texts.groupBy("lang", "source").agg(F.count("*").alias("n"), *sums)
    # At most SOURCE_GROUPS rows for each language from here on.
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("n", "source")) - F.col("n")
    groups = groups.withColumn("part", F.floor(before / LEAST_TEXTS))
    means = [F.array(*(F.sum(F.get(name, F.lit(i))) / F.sum("n") for i in range(size))).alias(name) for name, size in sizes.items()]
    medians = [F.array_compact(F.array(*(F.median(F.get(name, F.lit(i))) for i in range(size)))).alias(name) for name, size in sizes.items()]
    found = groups.groupBy("lang", "part").agg(F.sum("n").alias("n"), *means).groupBy("lang").agg(F.sum("n").alias("n"), *medians)
    scaled = lambda name: let(F.aggregate(name, F.lit(0.0), lambda a, x: a + x), lambda total: F.transform(name, lambda x: x / total))
    return found.select("lang", "n", scaled("classes").alias("classes"), scaled("common").alias("common"))


def judge(df: DataFrame, class_limit: float = 0.2, word_limit: float = 0.25, min_words: int = 50, word_guard: int = 100, columns: tuple[str, ...] = ("doc_id",), text: str = "text", lang: str = "lang", source: str | None = None) -> DataFrame:
    """Judge every whole text: ``columns`` of each row, the counts, ``base_failed``, ``kept`` and both
    distances.

    ``base_failed``: under ``min_words`` words, or over half of the words in repeated three-word
    windows.  Otherwise a document is kept if its character classes lie within ``class_limit`` of its
    language's, and, from ``word_guard`` words on, its common words within ``word_limit``: shorter
    texts hold too few of them to tell.  Null texts count as empty.  A document of unknown language
    is kept if it fits any one, and gets the distances to the one that it fits best.  Without a
    reference to compare with there are no distances.
    ``source`` names the column that says where a text is from; without it, all are from one source.
    """
    counts = text_counts(df, columns, text, lang, source)
    measured = counts.withColumn("base_failed", (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    measured = measured.withColumns({"classes": shares(F.col("classes"), F.col("n_chars")), "readings": readings(F.col("common"), F.col("n_words").cast("int"))})
    measured = cut_lineage(measured.drop("n_chars", "common"), "text-counts")
    reference = cut_lineage(references(measured.where(~F.col("base_failed"))), "references")
    # One row for each language code, and one with all languages that texts of unknown language may be in.
    one = F.struct("lang", "classes", "common")
    anyone = reference.where(F.col("lang").isin(*COMMON) | (F.col("n") >= LEAST_TEXTS)).agg(F.collect_list(one).alias("near"))
    near = reference.select("lang", F.array(one).alias("near")).union(anyone.select(F.lit(None).cast("string"), "near"))
    judged = measured.join(F.broadcast(near.withColumnRenamed("lang", "near_lang")), F.col("lang").eqNullSafe(F.col("near_lang")), "left")

    def compare(to: Column) -> Column:
        reading = F.coalesce(F.get(F.filter("readings", lambda x: x["lang"] == to["lang"]), F.lit(0)), F.element_at("readings", -1))
        found = F.struct(distance(reading["common"], to["common"]).alias("word"), distance(F.col("classes"), to["classes"]).alias("class"))
        close = lambda x: (x["class"] <= class_limit) & ((F.col("n_words") < word_guard) | (x["word"] <= word_limit))
        return let(found, lambda x: F.struct((~close(x)).alias("far"), x["word"].alias("word"), x["class"].alias("class")))

    judged = judged.withColumn("best", F.array_min(F.transform("near", compare)))
    return judged.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(~F.col("best.far"), F.lit(True))).alias("kept"),
        F.col("best.class").alias("class_distance"), F.col("best.word").alias("word_distance"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), source="source")
