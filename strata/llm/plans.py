"""The corpus operators over the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_leaks
from strata.llm.language import fit_profiles, identify_language
from strata.llm.lexical_search import best_documents
from strata.llm.mixing import count_tokens, fit_bit_model, score_texts
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import pack_documents, read_vocabulary
from strata.llm.quality import ablations, passes, quality_ledger
from strata.llm.repeated_bytes import remove_repeated_bytes
from strata.llm.repeated_windows import remove_repeated_windows
from strata.llm.secrets import find_secrets
from strata.llm.stages import save
from strata.llm.toxicity import fit_toxicity, toxic_passages
from strata.llm.warc import assemble_captures, read_records, write_captures
from strata.llm.whitening import fit_whitening, identity_error, whiten
from strata.sources.tables import read_table, spread


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(_documents(spark, tables_dir))


def _held_out(parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labels of four fifths of them."""
    docs = _documents(spark, tables_dir)
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~_held_out(5, 0)))
    return toxic_passages(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item's place in it."""
    return benchmark_leaks(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where all of them are."""
    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(_documents(spark, tables_dir)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(_documents(spark, tables_dir), read_vocabulary(tokenizer_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether the current policy keeps it.

    ``n_only_<rule>`` tells how many documents of the whole table that policy drops for this rule alone.
    """
    ledger = save(quality_ledger(_documents(spark, tables_dir)), "ledger")
    costs = [F.lit(r.n_only).cast("long").alias(f"n_only_{r.rule}") for r in ablations(ledger, "v1").orderBy("rule").collect()]
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "n_lines", "failed", *costs)


def archived_pages(spark: SparkSession, tables_dir: str, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Every page as it comes back from web archives that hold equal payloads once."""
    folder = write_captures(read_table(spark, tables_dir, "pages"), captured_at)
    captures = assemble_captures(read_records(spark, folder))

    def page(text: Column) -> Column:
        return F.regexp_extract(text, r"(\d+|-\d+)", 1).try_cast("long")

    return captures.select(
        page(F.element_at("metadata", 1).cast("string")).alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document has as well."""
    return remove_repeated_windows(_documents(spark, tables_dir), with_text=False)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    docs = _documents(spark, tables_dir)
    counts = count_tokens(docs.where(~_held_out(7, 2)))
    return score_texts(docs, counts, fit_bit_model(counts)).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(counts.total).cast("long").alias("train_tokens"),
        "base_score", "score", "n_bytes")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    return remove_repeated_bytes(_documents(spark, tables_dir), with_text=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles of three quarters of them."""
    docs = _documents(spark, tables_dir)
    found = identify_language(docs, fit_profiles(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finite embedding in up to 32 uncorrelated components of variance 1.

    Entries are rounded down to 64ths, which makes the means and deviations exact.  Entries
    beyond 10^10 count as that much, so that sums fit a long.
    """
    finite = "embedding is not null and forall(embedding, c -> coalesce(abs(c) < double('infinity'), false))"
    entry = F.transform("embedding", lambda c: F.floor(F.greatest(F.lit(-1e10), F.least(F.lit(1e10), c.cast("double"))) * 64) + 1_000_000)
    vectors = save(read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", entry.alias("vector")), "vectors")
    model = fit_whitening(vectors)
    error = identity_error(vectors, model)
    return whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return best_documents(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
