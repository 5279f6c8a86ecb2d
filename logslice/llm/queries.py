"""The corpus operators applied to a folder of stored tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs
(``<tables_dir>/<name>.parquet``: ``documents``, ``benchmark``, ``pages``)
and returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logslice.llm.components import stored
from logslice.llm.decontaminate import find_contamination
from logslice.llm.hard_negatives import mine_hard_negatives
from logslice.llm.language import identify_language, train_languages
from logslice.llm.language_model import score_texts, train_model
from logslice.llm.main_text import extract_main_text
from logslice.llm.mixing import plan_mix
from logslice.llm.near_duplicates import near_duplicate_groups
from logslice.llm.personal_data import KINDS, personal_data, train_detector
from logslice.llm.quality import judge_quality
from logslice.llm.repeated_passages import repeated_passages
from logslice.llm.token_alignment import align_tokens, linked_ids, weigh_links
from logslice.llm.token_counts import count_tokens

#: Tokens that fit the context of a small model.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each text; a fifth of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("p"))
    return predicted.select("doc_id", "held_out", "p.*")


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages of 50 words or more that each document shares with another or repeats; only documents that have some."""
    spans = repeated_passages(table(spark, tables_dir, "documents"))
    span = F.struct("first", "last", F.col("other").alias("other_doc_id"))
    return spans.groupBy("doc_id").agg(F.array_sort(F.collect_list(span)).alias("passages"))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page and its length in characters."""
    pages = extract_main_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 1, 2, 3 takes."""
    plan = plan_mix(table(spark, tables_dir, "documents"))
    return plan.select(F.col("key").alias("doc_id"), "size", "source", "source_size", "target", "taken")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each text, whether it fails the two basic limits, and whether it is kept.

    The limits are at least 20 words, and at most 30 % of the words in passages that repeat.
    """
    judged = judge_quality(table(spark, tables_dir, "documents")).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "votes", "p_good",
    )


def language_model_scores_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each text is to a model of the corpus; a fifth of the documents is held out from counting."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = train_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_texts(F.col("text"), model).alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score"
    )


def token_counts_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each text, and whether it is longer than a context of 1,024 tokens."""
    counted = count_tokens(table(spark, tables_dir, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def contamination_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each document that lie in passages shared with benchmark items, and a digest of those items."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    leaks = found.select("doc_id", "leaks.*")
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by sets of two-word shingles, and which document stays."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_alignment_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each text, with a digest of the groups, and how usual its links are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs).select("doc_id", "tokens.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    linked = stored(linked_ids(aligned), "linked-tokens")
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    return weigh_links(aligned.withColumn("n_links", n_links), linked).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def hard_negatives_of_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, by whole-number scores.

    Components are rounded down to 256ths, so that scores are exact. Every
    seventh vector takes the next label, as if it had been labelled wrongly.
    """
    vectors = table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")))
    vectors = vectors.select("vec_id", label.alias("label"), whole.alias("embedding"))
    found = mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("negative_score").cast("long").alias("negative_score"),
    )


def personal_data_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each text has personal data: exact matches with their number and a digest, and all spans found."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), train_detector(docs)).alias("found"))
    exact = F.filter("found", lambda s: s["exact"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k) for k in KINDS if k != "secret"]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
