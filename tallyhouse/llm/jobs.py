"""The operators applied to a folder of tables (``<root>/documents.parquet`` and so on).

Each job takes (spark, root) and returns the whole result; the digest columns
(checksums, counts) let two runs be compared without comparing texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import alignment, main_text, mixing, near_duplicates, neighbours, packing, passages, pieces, quality_rules, reputation, toxicity

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]

# Target share of each language among all tokens.
DOMAIN_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into windows of 1,024 ids; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(read(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def remove_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words or more that stand earlier; a digest of the words left."""
    kept = passages.remove_repeated_passages(read(spark, root, "documents"))
    joined = F.trim(F.regexp_replace("text", "[ \\t\\n\\x0B\\f\\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(joined, F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near-duplicates, named by the smallest id in it."""
    return near_duplicates.classes(read(spark, root, "documents"))


def held_out(column: str = "doc_id") -> Column:
    """Whether a row belongs to the third of all rows whose labels are kept for measuring."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a model that saw no label of the held-out third."""
    docs = read(spark, root, "documents")
    model = toxicity.fit(docs, read(spark, root, "labels").filter(~held_out()))
    scored = toxicity.score(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def judge_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url judged by rule or by host; a page's outcome is the label of its id (bad: toxic or of low quality)."""
    pages = read(spark, root, "pages").select("page_id", "url")
    labels = read(spark, root, "labels").select(F.col("doc_id").alias("page_id"), F.greatest("toxic", 1 - F.col("quality")).alias("bad"))
    outcomes = pages.join(labels, "page_id").select(reputation.host_of(F.col("url")).alias("host"), "bad")
    return reputation.judge(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def main_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its number of characters."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's repetition counts and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(read(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def language_mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that the languages reach their shares of all tokens."""
    docs = read(spark, root, "documents")
    rated = mixing.rates(docs, docs.select("doc_id", F.col("lang").alias("domain")), DOMAIN_WEIGHTS)
    return rated.select("doc_id", "tokens", "posterior", "rate")


def piece_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to pieces and decoded again; digests of its ids and of the decoded text."""
    decoded = pieces.decode(pieces.encode(read(spark, root, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def align_tokenizers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens by two vocabularies, aligned, and how common its links are in the corpus; a digest of its groups."""
    aligned = alignment.align(read(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
