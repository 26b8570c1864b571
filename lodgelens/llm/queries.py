"""Corpus queries over a directory containing the `documents`, `labels`, `pages` and `embeddings` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import (
    line_dedup,
    neighbours,
    quality,
    recipe,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from lodgelens.llm.expressions import word_count
from lodgelens.llm.frames import materialize
from lodgelens.sources.scratch import new_scratch_path
from lodgelens.sources.tables import read_table_as_stored

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table_as_stored(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, then read them back and summarise them."""
    records = warc.build_page_records(read_table_as_stored(spark, data_dir, "pages"))
    return warc.summarise_archived_pages(
        warc.read_archives(warc.write_archives(records, new_scratch_path(spark)))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    return recipe.plan_training_mix(doc_sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and the encoded and decoded digests."""
    encoded = recipe.tokenize(_read_documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials and random-looking strings in each document without exposing their values."""
    docs = _read_documents(spark, data_dir)
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.RandomnessModel.fit(secret_scan.build_training_strings(docs))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return line_dedup.dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained without the holdout labels."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity.score(docs, recipe.fit_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    docs_with_counts = token_counts.with_token_count(
        _read_documents(spark, data_dir), recipe.load_unigram_vocabulary()
    )
    return docs_with_counts.select("doc_id", "n_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    assessed = quality.assess(_read_documents(spark, data_dir).select("doc_id", "text"))
    return assessed.select("doc_id", *quality.REPORTED_METRICS, "base_failed", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_as_stored(spark, data_dir, "documents")
