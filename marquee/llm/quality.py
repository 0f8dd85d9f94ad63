"""Quality rules that need nothing but column expressions.

Counts of a text's words, symbols and repetitions give plain limits; a
divergence test then compares how a text is written with how its language is
written. Both histograms of a text, its character classes and the most frequent
words of each language, are held against the histograms of the languages in the
corpus by Jensen-Shannon distance, and the nearest language counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .documents import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words of each language, the most frequent ones of the corpus without marks, that the word histogram tells apart.
COMMON_WORDS = 25
#: A language with less text says nothing about how it is written.
MIN_REFERENCE_DOCS = 20
MIN_REFERENCE_WORDS = 5_000
#: Share of common words below which a language resembles any text without common words.
MIN_COMMON_SHARE = 0.2
#: Counted per text; white space is left out, as prose and tables differ in it by layout only.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "symbol": rf"[{SYMBOLS}]", "mark": r"[\p{P}\p{S}&&[^#*$%&|<>]]"}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Mean of both distances above which a text is not written like any language of the corpus (1 is no overlap at all).
MAX_DISTANCE = 0.24
#: Texts with fewer words than this are judged by their characters alone, with fewer characters not at all.
MIN_WORDS_COMPARED = 50
MIN_CHARS_COMPARED = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def count_of(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` are in a class."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]+" if not pattern.startswith("[") else f"[^{pattern[1:]}+", ""))


def unusual(text: Column) -> Column:
    """``text`` without lower-case letters and white space: short, and all that the classes count."""
    return F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")


def repeated_words(words: Column) -> Column:
    """Words inside any 3-word window that occurs twice or more.

    Windows are sorted by hash with their position, so equal ones stand
    together; the work stays in proportion to the text (times its logarithm).
    Texts whose windows all differ are recognised first.
    """
    n = F.size(words)

    def covered(windows: Column) -> Column:
        last = F.size(windows)
        same = lambda i, j: F.element_at(windows, i)["h"] == F.element_at(windows, j)["h"]
        twice = F.filter(
            F.sequence(F.lit(1), last),
            lambda i: ((i > 1) & same(F.greatest(i - 1, F.lit(1)), i)) | ((i < last) & same(i, F.least(i + 1, last))),
        )
        starts = F.array_sort(F.transform(twice, lambda i: F.element_at(windows, i)["i"]))
        # Each window adds the words that the one before it doesn't cover.
        step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["at"])).alias("n"), i.alias("at"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")), step, lambda acc: acc["n"])

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.array_sort(placed), covered))

    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda w: F.transform(F.slice(w, 1, F.greatest(n - 2, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(n < 4, 0).otherwise(let(let(word_hashes, windows), count))


def common_counts(words: Column, common: list[str]) -> Column:
    """(word, n) for each of the ``common`` words in a text."""
    found = F.filter(F.transform(words, F.lower), lambda w: w.isin(common))
    count = lambda w, all_words: F.struct(w.alias("word"), F.size(F.filter(all_words, lambda x: x == w)).alias("n"))
    return let(found, lambda ws: F.transform(F.array_distinct(ws), lambda w: count(w, ws)))


def measures(docs: DataFrame, common: list[str], text_col: str = "text") -> DataFrame:
    """``docs`` with one struct column ``m``: the counts that the rules use. A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    counts = let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            common_counts(w, common).alias("common"),
        ),
    )
    return docs.withColumn(
        "m",
        F.struct(
            counts.alias("counts"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            let(unusual(text), lambda rest: F.struct(*[count_of(rest, pattern).cast("long").alias(name) for name, pattern in CLASSES.items()])).alias("classes"),
        ),
    )


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per language that has enough text, with its character classes and most frequent words over all its texts.

    ``telling`` is false for languages with few common words, such as those written without spaces.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("language"), F.col(text_col).alias("body"))
    word = labelled.select("language", F.explode(F.split(F.lower("body"), SPACES)).alias("word"))
    by_word = word.where("word != ''").groupBy("language", "word").agg(F.count("*").alias("n"))
    totals = by_word.groupBy("language").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_REFERENCE_WORDS)
    # Sorted last instead of left out before, so that both uses of the counts share one shuffle.
    plain = F.col("word").rlike(r"^[\p{L}\p{M}]+$")
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("plain"), F.desc("n"), "word"))
    most = by_word.withColumn("plain", plain).withColumn("place", place).where((F.col("place") <= COMMON_WORDS) & F.col("plain"))
    words = most.groupBy("language").agg(F.sum("n").alias("n_common"), F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("words"))
    sums = labelled.withColumn("rest", unusual(F.col("body"))).groupBy("language").agg(
        F.count("body").alias("n_docs"),
        F.sum(F.length(F.regexp_replace("body", SPACES, ""))).alias("chars"),
        *[F.sum(count_of(F.col("rest"), pattern)).alias(name) for name, pattern in CLASSES.items()],
    )
    known = sums.where(F.col("n_docs") >= MIN_REFERENCE_DOCS).join(totals, "language").join(words, "language")
    return known.withColumn("telling", F.col("n_common") >= MIN_COMMON_SHARE * F.col("total"))


def entropy_term(p: Column, q: Column) -> Column:
    """What one bin with shares p and q adds to the Jensen-Shannon divergence, in bits."""
    half = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return (half(p, q) + half(q, p)) / 2


def with_distances(measured: DataFrame, reference: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Adds ``class_distance`` and ``word_distance``, each to the nearest language.

    Words are not compared where a text's own language has no reference, and a
    language that isn't telling is no measure for texts of another one.
    ``reference`` has one row per language, so it travels as one small array.
    """
    fields = ["language", "chars", "total", "n_common", "words", "telling", *CLASSES]
    known = reference.agg(F.collect_list(F.struct(*fields)).alias("known"))
    m = F.col("m")
    chars = F.greatest(m["counts"]["word_chars"], F.lit(1))
    rest = lambda row, total: total - sum((row[c] for c in CLASSES), F.lit(0))

    def class_distance(r: Column) -> Column:
        total = F.greatest(r["chars"], F.lit(1))
        bins = [entropy_term(m["classes"][c] / chars, r[c] / total) for c in CLASSES]
        bins.append(entropy_term(rest(m["classes"], chars) / chars, rest(r, total) / total))
        return F.sqrt(F.greatest(sum(bins, F.lit(0.0)), F.lit(0.0)))

    common = m["counts"]["common"]
    n_words = F.greatest(m["counts"]["n_words"], F.lit(1))
    own = F.col(lang_col)

    def word_distance(r: Column) -> Column:
        # Bins that the text lacks add half their share, so only its own words are visited.
        added = lambda n, q: entropy_term(n / n_words, q) - q / 2
        start = F.struct(F.lit(0.5).cast("double").alias("sum"), n_words.alias("others"))

        def step(acc: Column, x: Column) -> Column:
            more = lambda n: F.struct((acc["sum"] + added(x["n"], n / r["total"])).alias("sum"), (acc["others"] - x["n"]).alias("others"))
            return let(F.element_at(r["words"], x["word"]), lambda n: F.when(n.isNull(), acc).otherwise(more(n)))

        whole = lambda acc: acc["sum"] + added(acc["others"], 1 - r["n_common"] / r["total"])
        return F.sqrt(F.greatest(F.aggregate(common, start, step, whole), F.lit(0.0)))

    nearest = lambda f, known: F.array_min(F.transform(known, f))
    comparable = F.filter("known", lambda r: r["telling"] | own.isNull() | (r["language"] == own))
    has_reference = own.isNull() | F.exists("known", lambda r: r["language"] == own)
    return (
        measured.join(F.broadcast(known))
        .withColumn("class_distance", F.when(chars >= MIN_CHARS_COMPARED, nearest(class_distance, F.col("known"))))
        .withColumn("word_distance", F.when((n_words >= MIN_WORDS_COMPARED) & has_reference, nearest(word_distance, comparable)))
        .drop("known")
    )


def quality_rules(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with the counts, both distances, ``base_failed`` and ``kept``.

    A text fails the base rules when it has fewer than 50 words or more than
    half of its words are in repeated 3-word windows; null and empty texts
    fail. Others are kept unless their mean distance is above its limit. Without any
    language that has enough text there is nothing to diverge from, and all of them stay.
    Other columns may have any names; one named like a result stands beside it.
    """
    docs = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    reference = saved(references(docs, "text", "lang"))
    common = sorted(r.word for r in reference.select(F.explode(F.map_keys("words")).alias("word")).distinct().collect())
    measured = with_distances(measures(docs, common, "text"), reference, "lang")
    m, counts = F.col("m"), F.col("m")["counts"]
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
    strange = F.coalesce("class_distance", F.lit(0.0)) + F.coalesce("word_distance", "class_distance", F.lit(0.0)) > 2 * MAX_DISTANCE
    return measured.select(
        "row.*",
        counts["n_words"].alias("n_words"),
        counts["word_chars"].alias("word_chars"),
        m["classes"]["symbol"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"),
        counts["n_repeat_words"].alias("n_repeat_words"),
        "class_distance",
        "word_distance",
        failed.alias("base_failed"),
        (~failed & ~strange).alias("kept"),
    )
