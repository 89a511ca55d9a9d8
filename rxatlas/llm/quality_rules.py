"""Heuristic quality rules and divergence from language profiles.

Besides counts of words, symbols and repetitions, a document's character
classes and words (each common word, and all others together) are compared with
the profile of each language by the Jensen-Shannon distance.  Common words are
learned from the documents of each language.  A document far from every profile
is rejected, unless it is too short for its histogram to mean anything.  All of
it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.common import SPACES, stored

SYMBOLS = r"[#*$%&|<>]+"
CHARACTER_CLASSES = (r"\p{Lu}+", r"[0-9]+", r"[.,;:'\"()-]+", r"[!?]+")

COMMON_WORDS = 12  # of each language
MIN_WORDS = 50
MIN_CHARACTERS = 200  # below, character classes are not judged
MIN_PROFILE_WORDS = 200  # below, the shares of common words are not judged
MAX_CHARACTER_DISTANCE = 0.35
MAX_OTHER_WORDS = 0.95  # a language with more other words than this is none of those above
MAX_WORD_DISTANCE = 0.22  # good texts stay below 0.2; texts without any common word are at about 0.3


def _matched(text: Column, pattern: str) -> Column:
    """Characters of ``text`` inside matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text has at least twice.

    Windows are sorted by a hash of their words, so equal ones are neighbours; the
    places of those are sorted again and the words under them counted once.
    """
    none = F.lit(0).cast("long")

    def counted(w: Column) -> Column:
        size = F.size(w)
        hashed = F.transform(F.slice(w, 1, size - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

        def covered(k: Column) -> Column:
            again = F.filter(k, lambda x, i: (x["hash"] == F.get(k, i + 1)["hash"]) | (x["hash"] == F.get(k, i - 1)["hash"]))

            def total(s: Column) -> Column:
                own = F.transform(s, lambda x, i: F.least(F.coalesce(F.get(s, i + 1), size + 3) - x, F.lit(3)))
                return F.aggregate(own, none, lambda a, b: a + b)

            return _bound(F.sort_array(F.transform(again, lambda x: x["place"])), total)

        def windows(h: Column) -> Column:
            keys = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
            # Most texts repeat no window, which the count of distinct hashes shows.
            return F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(_bound(keys, covered))

        return F.when(size < 4, none).otherwise(_bound(hashed, windows))

    return _bound(words, counted)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def common_words(docs: DataFrame, each: int = COMMON_WORDS) -> list[str]:
    """The words that most documents of a language have, ``each`` for every language.

    Words without a letter do not count; ties go to the smaller word.  Counting
    documents keeps one long text from deciding what is common.
    """
    own = F.array_distinct(F.split("text", SPACES))
    words = docs.where("lang is not null").select("lang", F.explode(own).alias("word")).where(F.col("word").rlike(r"\p{L}"))
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    found = words.groupBy("lang", "word").count().withColumn("place", F.row_number().over(most)).where(F.col("place") <= each)
    return sorted(r["word"] for r in found.select("word").distinct().collect())


def rule_counts(docs: DataFrame, words: list[str]) -> DataFrame:
    """Counts and histograms of every document.

    Returns ``doc_id, lang``, the counts of :func:`judge_quality` and the
    histograms ``classes`` of characters and ``common`` of ``words``.
    """
    words = words or [""]  # no text has the empty word
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Common words as marks, in one string whose characters are then counted by mark.
    letters = [chr(0x4E00 + i) for i in range(len(words))]
    marks = F.create_map(*[F.lit(x) for pair in zip(words, letters) for x in pair])
    common = F.filter("words", lambda w: w.isin(words))
    return (
        docs.select(F.col("doc_id").cast("long"), "lang", text.alias("text"))
        .withColumn("words", F.array_remove(F.split("text", SPACES), ""))
        .withColumn("lines", lines)
        .withColumn("marked", F.array_join(F.transform(common, lambda w: F.element_at(marks, w)), ""))
        .select(
            "doc_id",
            "lang",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            _matched(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"),
            F.array(*[_matched(F.col("text"), p) for p in CHARACTER_CLASSES]).alias("classes"),
            F.transform(F.lit(letters), lambda m: F.length("marked") - F.length(F.replace("marked", m, F.lit("")))).alias("common"),
        )
        .withColumn("classes", F.concat(F.col("classes"), F.array(F.col("n_symbols").cast("int"))))
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two distributions."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(a * 2 / (a + b))).otherwise(0.0)

    halves = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(_total(halves) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Quality counts and verdict for every document.

    ``docs`` needs ``doc_id, text, lang``; null texts count as empty.  Returns
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed`` (too short, or mostly repeated), the distances to the
    nearest language profile (null where the text is too short to judge) and
    ``kept``.  Profiles are mean histograms over all documents of each language,
    one small row for each language on the driver, as are its common words.  A language without common
    words gives no word profile, and its own documents are not judged by their words.
    """
    words = common_words(docs)
    counts = stored(rule_counts(docs, words), "quality-counts")
    letters = F.greatest(F.col("word_chars") - _total(F.col("classes").cast("array<double>")), F.lit(0.0))
    total = F.col("word_chars").cast("double")
    shares = counts.withColumn("characters", _shares(F.concat(F.col("classes").cast("array<double>"), F.array(letters)), total))
    others = F.col("n_words") - _total(F.col("common").cast("array<double>"))
    shares = shares.withColumn("common", _shares(F.concat(F.col("common").cast("array<double>"), F.array(others)), F.col("n_words")))
    judged_characters, judged_common = total >= MIN_CHARACTERS, F.col("n_words") >= MIN_PROFILE_WORDS
    wide, many = len(CHARACTER_CLASSES) + 2, max(len(words), 1) + 1
    profiles = (
        shares.where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(
            *[F.avg(F.when(judged_characters, F.col("characters")[i])).alias(f"c{i}") for i in range(wide)],
            *[F.avg(F.when(judged_common, F.col("common")[i])).alias(f"w{i}") for i in range(many)],
        )
        .collect()
    )

    known = [r for r in profiles if r[f"w{many - 1}"] is not None and r[f"w{many - 1}"] <= MAX_OTHER_WORDS]
    judged_common &= F.col("lang").isNull() | F.col("lang").isin([r["lang"] for r in known])

    def nearest(column: str, found: list[list[float]]) -> Column:
        """Distance to the nearest of the ``found`` profiles, null if there is none."""
        return F.array_min(F.transform(F.lit(found), lambda q: _distance(F.col(column), q))) if found else F.lit(None).cast("double")

    by_characters = [[float(r[f"c{i}"]) for i in range(wide)] for r in profiles if r["c0"] is not None]
    by_words = [[float(r[f"w{i}"]) for i in range(many)] for r in known]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE
    )
    return (
        shares.withColumn("character_distance", F.when(judged_characters, nearest("characters", by_characters)))
        .withColumn("word_distance", F.when(judged_common, nearest("common", by_words)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~far)
        .select(
            *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"),
            *("character_distance", "word_distance"),
        )
    )
