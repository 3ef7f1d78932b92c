"""The corpus operators over the ``documents`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import fingerprints, quality
from quayside.llm.bpe import encoded, tokenizer_file
from quayside.llm.language import fit_languages, predict_languages
from quayside.llm.licences import licence_scan
from quayside.llm.mixing import words_taken
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.ordering import successors
from quayside.llm.ranked_search import ranked_documents
from quayside.llm.repeated_passages import without_repeated_passages
from quayside.llm.storage import new_folder, saved
from quayside.llm.text import words
from quayside.llm.token_totals import KEYS, TokenTotals
from quayside.llm.url_rules import with_verdicts
from quayside.llm.whitening import whitened


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles."""
    return near_duplicates(_documents(spark, folder), length=4, percent=80)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed per document as part of a passage of 35 words or more that
    the corpus holds elsewhere too, with a digest of the words that stay."""
    cut = without_repeated_passages(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the basic quality rules per document, and the verdict."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = quality.with_measures(_documents(spark, folder).select("doc_id", "text"), counts)
    failed = F.lit(False)
    for rule in quality.BASE_RULES:
        failed = failed | rule.rejects(F.col)
    return quality.with_verdict(docs, measured=counts).select(
        "doc_id", *counts, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The edit puts the start of the next document, by descending doc_id, in place
    of the last third of the text.  Where a doc_id stands on several rows, the
    smallest of their starts is taken.
    """
    docs = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A key that is never null lets both joins below read the same shuffled texts.
    lanes = fingerprints.with_fingerprint(docs.withColumns({
        "n_chars": F.length("text").cast("long"), "key": F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))}))
    sizes = docs.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.length("text")).alias("size"))
    linked = successors(docs.select(F.col("doc_id").alias("id"))).join(sizes, "id")
    starts = (lanes.join(linked.select(F.col("id").alias("before"), "next_id", "size"),
                         F.col("key") == F.col("next_id"))
              .select("before", F.expr("left(text, least(size div 3, n_chars))").alias("start"), F.col("fingerprint").alias("next"), "doc_id")
              .groupBy("before").agg(F.min(F.struct("start", "next", "doc_id")).alias("following")))
    kept = F.expr("left(text, n_chars - n_chars div 3)")
    start = F.expr("left(coalesce(following.start, ''), n_chars div 3)")
    edited = lanes.join(starts, F.col("key") == F.col("before"), "left").select(
        "doc_id", "n_chars", "fingerprint", F.coalesce("following.next", fingerprints.fingerprint(F.lit(""))).alias("next"),
        F.concat(kept, start).alias("edited"))
    edited = edited.withColumn("changed", fingerprints.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return words_taken(_documents(spark, folder))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and tags per document."""
    docs = _documents(spark, folder).select("doc_id", licence_scan(F.col("text")).alias("found"))
    return docs.select("doc_id", "found.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per document, with digests of the ids and of the text they decode to."""
    rows = encoded(_documents(spark, folder).select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"), decode=True)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document; a fifth of the documents, chosen by a
    checksum of their id, is held out of training to measure accuracy."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = fit_languages(docs, ~held_out)
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source and language, with and without exact copies.

    ``documents`` and ``tokens`` count every row.  The columns ``distinct_`` leave
    out texts that stand under a smaller doc_id too; null texts are no copies.
    All documents are loaded as one batch of inserts; a second batch deletes the
    copies, and a third inserts them again.
    """
    name = "byte_bpe_50k.json"
    text_key = [F.when(F.col("text").isNotNull(), F.xxhash64(F.lit(seed), "text")).alias(key)
                for seed, key in enumerate(["key", "key2"])]
    rows = encoded(_documents(spark, folder).select("doc_id", "source", "lang", "text"), tokenizer_file(name))
    counted = saved(rows.select("doc_id", "source", "lang", F.lit(name).alias("tokenizer"), *text_key,
                                F.size("ids").cast("long").alias("n_tokens")), "counted")
    first = counted.groupBy("key", "key2").agg(F.min("doc_id").alias("first_id"))
    copies = counted.join(first, ["key", "key2"]).where("doc_id > first_id")
    copies = saved(copies.select(*KEYS, "n_tokens"), "copies")
    none = F.lit(None).cast("long")
    inserted = {"old_tokens": none, "new_tokens": F.col("n_tokens")}
    totals = TokenTotals(spark, new_folder(spark, "token_totals"))
    totals.commit("load", counted.withColumns(inserted))
    totals.commit("without copies", copies.withColumns({"old_tokens": F.col("n_tokens"), "new_tokens": none}))
    distinct = saved(totals.totals(), "distinct").alias("distinct")
    totals.commit("with copies", copies.withColumns(inserted))
    every = totals.totals().alias("every")
    same = [F.col(f"every.{key}").eqNullSafe(F.col(f"distinct.{key}")) for key in KEYS]
    return every.join(distinct, same, "left").select(
        "every.*", *[F.coalesce(f"distinct.{count}", F.lit(0)).alias(f"distinct_{count}") for count in ("documents", "tokens")])


def ranked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return ranked_documents(_documents(spark, folder), items)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, with measures of the fit."""
    return whitened(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


#: Top-level domains and language sections that a crawl leaves out or keeps.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return with_verdicts(pages, rules).drop("url")
