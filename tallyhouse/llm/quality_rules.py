"""Quality rules: repetition limits, and how far a document's make-up is from its language's.

Two histograms describe a document: the classes of its characters, and its
share of each of the commonest words of its language. They are compared, by
Jensen-Shannon distance, with the mean histograms of all documents in the
language. Short documents have noisy histograms and are not judged by them.
Everything is a built-in column function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import checkpointed

WINDOW = 8
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
SPACE = "[ \\t\\n\\x0B\\f\\r]+"

# Characters are sorted into the first class they fit; what is left over forms one more.
CLASSES = ["\\p{Ll}", "\\p{Lu}", "\\p{L}|\\p{M}", "\\p{N}", "[.,;:!?'\"()-]"]
# The fifteen commonest words of each language; other languages have characters alone.
COMMON_WORDS = {
    "en": "the of and to in is that for it was with as on be by",
    "de": "der die und in den von zu das mit sich des auf für ist im",
    "fr": "de la le et les des en un du une que est pour qui dans",
    "es": "de la que el en y a los se del las un por con una",
}
# Documents with fewer words than these are not judged by that histogram.
MIN_WORDS_FOR_CHARACTERS = 40
MIN_WORDS_FOR_COMMON = 80
FARTHEST_CHARACTERS = 0.2
FARTHEST_COMMON = 0.27


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(parts: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the same text holds twice or more."""
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def twice(prints: Column) -> Column:
        def shared(pairs: Column) -> Column:
            same = lambda x, i: ((F.get(pairs, i + 1)["print"] == x["print"]) | (F.get(pairs, i - 1)["print"] == x["print"]))
            return F.sort_array(F.transform(F.filter(pairs, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

        pairs = F.sort_array(F.transform(prints, lambda p, i: F.struct(p.alias("print"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(prints)) == F.size(prints), 0).otherwise(bind(bind(pairs, shared), covered))

    windows = lambda hashes: F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, window)))
    return F.when(F.size(parts) <= window, 0).otherwise(
        bind(bind(F.transform(parts, lambda w: F.xxhash64(w)), windows), twice))


def _shares(counts: Column) -> Column:
    return bind(counts, lambda c: F.transform(c, lambda x: x / F.greatest(F.lit(1), F.aggregate(c, F.lit(0), lambda a, b: a + b))))


def character_histogram(text: Column) -> Column:
    """Share of each class among the characters that aren't white space."""
    left = F.regexp_replace(text, SPACE, "")
    sizes = F.array(F.length(left))
    # Each step takes one class away, so later steps see shorter texts.
    state = F.struct(left.alias("left"), sizes.alias("sizes"))
    def without(kind: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(F.regexp_replace(s["left"], f"(?:{kind})+", "").alias("left"), s["sizes"].alias("sizes"))

    for kind in CLASSES:
        state = bind(bind(state, without(kind)),
                     lambda s: F.struct(s["left"].alias("left"), F.concat(s["sizes"], F.array(F.length(s["left"]))).alias("sizes")))
    return _shares(bind(state["sizes"], lambda s: F.transform(s, lambda x, i: x - F.coalesce(F.get(s, i + 1), F.lit(0)))))


def common_word_histogram(parts: Column, lang: Column) -> Column:
    """Share of each of the language's common words among all words, and of all others; null for other languages."""
    def histogram(listed: list[str]) -> Column:
        own = F.filter(parts, lambda w: F.lower(w).isin(listed))
        names = F.array(*map(F.lit, listed))
        return _shares(bind(own, lambda f: F.concat(
            F.transform(names, lambda k: F.size(F.filter(f, lambda w: F.lower(w) == k))), F.array(F.size(parts) - F.size(f)))))

    found = F.lit(None).cast("array<double>")
    for name, known in COMMON_WORDS.items():
        found = F.when(lang == name, histogram(known.split())).otherwise(found)
    return found


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (nothing in common)."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang) its counts, distances and verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that stand earlier too) and
    ``n_repeat_words`` count over the whole text; a null text has none.
    ``base_failed`` marks too few words or too much repetition. ``kept`` is
    false for those and for documents too far from their language in
    characters or common words. A null language is one of its own. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "lang", text.alias("text")).withColumn("parts", F.array_remove(F.split("text", SPACE), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t\\x0B\\f\\r]"))
    counted = checkpointed(split.select(
        "doc_id", "lang", F.size("parts").cast("long").alias("n_words"),
        F.length(F.array_join("parts", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("parts")).cast("long").alias("n_repeat_words"),
        character_histogram(F.col("text")).alias("characters"),
        common_word_histogram(F.col("parts"), F.col("lang")).alias("common")))
    width = {"characters": len(CLASSES) + 1, "common": 16}
    usual = counted.filter("n_words > 0").groupBy(F.col("lang").alias("language")).agg(
        *(F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(n))).alias(f"usual_{name}") for name, n in width.items()))
    judged = counted.join(usual, F.col("lang").eqNullSafe(F.col("language")), "left").withColumns({
        "character_distance": F.when(F.col("n_words") >= MIN_WORDS_FOR_CHARACTERS, distance(F.col("characters"), F.col("usual_characters"))),
        "common_distance": F.when(F.col("n_words") >= MIN_WORDS_FOR_COMMON, distance(F.col("common"), F.col("usual_common"))),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))})
    far = (F.coalesce(F.col("character_distance") > FARTHEST_CHARACTERS, F.lit(False))
           | F.coalesce(F.col("common_distance") > FARTHEST_COMMON, F.lit(False)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~far).alias("kept"), "character_distance", "common_distance")
