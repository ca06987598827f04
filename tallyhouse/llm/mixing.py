"""Mixing documents so that domains reach target shares of all tokens.

A document need not belong to one domain. A naive Bayes classifier, counted
from a table of labelled documents over a fixed vocabulary, gives its
probability for each domain. Each document then gets a rate, how often to take
it: rates are fitted by projected gradient descent so that the expected tokens
of each domain come as near to the targets as rates of zero or more allow.
The gradient is a sum over all documents, taken by Spark in every step; only
one number per domain reaches the driver. Tokens are words here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import checkpointed
from tallyhouse.llm.quality_rules import COMMON_WORDS, SPACE, bind

VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
STEPS = 60
TOLERANCE = 1e-3


def known_words(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) as doc_id, number of words, and those of its words that the vocabulary has."""
    parts = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")
    return docs.select("*", bind(parts, lambda p: F.struct(
        F.size(p).cast("long").alias("tokens"), F.filter(F.transform(p, F.lower), lambda w: w.isin(VOCABULARY)).alias("words"))).alias("_known"))


def classifier(labelled: DataFrame, domains: list[str]) -> dict[str, dict[str, float]]:
    """Log probability of each vocabulary word, and at ``""`` of the domain itself, from (domain, words) rows.

    Counts are smoothed by one; rows of other domains or with a null are ignored.
    """
    rows = labelled.filter(F.col("domain").isin(domains)).select("domain", F.explode(F.concat(F.array(F.lit("")), F.array_distinct("words"))).alias("word"))
    counts = {(r.domain, r.word): r["count"] for r in rows.groupBy("domain", "word").count().collect()}
    sizes = {d: counts.get((d, ""), 0) for d in domains}
    total = sum(sizes.values())
    return {d: {"": math.log((sizes[d] + 1) / (total + len(domains)))}
            | {w: math.log((counts.get((d, w), 0) + 1) / (sizes[d] + 2)) for w in VOCABULARY} for d in domains}


def posteriors(words: Column, table: dict[str, dict[str, float]]) -> Column:
    """Probability of each domain of ``table``, in its order, given a document's vocabulary words."""
    def logit(own: dict[str, float]) -> Column:
        weights = F.create_map(*(F.lit(x) for w in VOCABULARY for x in (w, own[w])))
        return F.aggregate(F.array_distinct(words), F.lit(own[""]), lambda a, w: a + F.element_at(weights, w))

    def softmax(logits: Column) -> Column:
        return bind(bind(F.array_max(logits), lambda top: F.transform(logits, lambda x: F.exp(x - top))),
                    lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))

    return bind(F.array(*(logit(own) for own in table.values())), softmax)


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """A document's rate after the given steps down the gradient, each kept at zero or more."""
    if not steps:
        return F.lit(1.0)
    slopes = F.array(*(F.array(*map(F.lit, step)) for step in steps))
    dot = lambda s: F.aggregate(F.zip_with(posterior, s, lambda p, c: p * c), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(slopes, F.lit(1.0), lambda x, s: F.greatest(F.lit(0.0), x - dot(s)))


def rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its tokens, ``posterior`` by domain of ``targets``, and ``rate``.

    ``labels`` holds doc_id and domain of documents whose domain is known;
    ``targets`` are weights, scaled to the tokens that ``docs`` has. Texts that
    are null or without words have no tokens. A target for a domain that no
    document can belong to is met as nearly as possible. Other columns are ignored.
    """
    domains = list(targets)
    known = known_words(docs.select("doc_id", "text")).select("doc_id", "_known.tokens", "_known.words")
    table = classifier(known.join(labels.select("doc_id", "domain"), "doc_id"), domains)
    soft = checkpointed(known.select("doc_id", "tokens", posteriors(F.col("words"), table).alias("posterior")))

    def totals(steps: list[list[float]]) -> list[float]:
        taken = soft.select((F.col("tokens") * _rate(F.col("posterior"), steps)).alias("taken"), "posterior")
        row = taken.agg(*(F.sum(F.col("taken") * F.get("posterior", F.lit(i))) for i in range(len(domains)))).first()
        return [x or 0.0 for x in row]

    first = now = totals([])
    whole = sum(first)
    aims = [whole * w / sum(targets.values()) for w in targets.values()]
    steps: list[list[float]] = []
    while len(steps) < STEPS and whole and max(abs(n - a) for n, a in zip(now, aims, strict=True)) > TOLERANCE * whole / len(domains):
        # With errors weighted by what a domain had at first, a step of length one never overshoots.
        steps.append([(n - a) / max(f, 1e-9 * whole) for n, a, f in zip(now, aims, first, strict=True)])
        now = totals(steps)
    return soft.withColumn("rate", _rate(F.col("posterior"), steps))


def take(docs: DataFrame, rated: DataFrame) -> DataFrame:
    """``docs`` with each row repeated by its rate; the fraction left is taken by chance, from a hash of the id.

    Rows without an id, and those that ``rated`` lacks, are taken once.
    """
    chance = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("take")), F.lit(1_000_000)) / 1_000_000
    times = rated.select("doc_id", F.floor(F.col("rate") + chance).cast("int").alias("_times")).dropDuplicates(["doc_id"])
    repeated = docs.join(times, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)))))
    return repeated.select(*docs.columns)
