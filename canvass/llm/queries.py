"""Queries that run each corpus operator on a full table in a data directory and report per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm import recipe
from canvass.llm.exact_dedup import find_exact_duplicates
from canvass.llm.html_extraction import extract_main_text
from canvass.llm.line_dedup import deduplicate_lines
from canvass.llm.permutation_index import PermutationIndex
from canvass.llm.recipe import read_table
from canvass.llm.resharding import ShardSet, row_size
from canvass.llm.secret_scan import RULES, scan_secrets
from canvass.llm.simhash import find_near_duplicates
from canvass.llm.texts import sanitized_text
from canvass.llm.toxicity import THRESHOLD
from canvass.workspace import scratch_folder


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each stored web page, removing boilerplate and markup."""
    pages = extract_main_text(read_table(spark, data_dir, "pages", "page_id"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings", "vec_id")
    queries = embeddings.filter(F.col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0)
    return PermutationIndex.build(embeddings).search(queries)


def resharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reshard the documents into eight equal shards and return each document's shard and slot."""
    input_shards = ShardSet.from_table(spark, f"{data_dir}/documents.parquet")
    capacities = input_shards.capacities([1] * recipe.NUM_SHARDS)
    output_shards = input_shards.reshard(
        capacities, output or scratch_folder(spark, "shards")
    )
    return output_shards.read().select(
        "doc_id",
        row_size().alias("size"),
        F.crc32(sanitized_text()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the weighted mix, with its source's target."""
    plan = recipe.build_mix_plan(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each tokenized document piece."""
    return recipe.build_packing_layout(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext findings, plus all findings' spans."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_plaintext_findings(kind: str) -> Column:
        return F.size(F.filter("plain", lambda f: f["kind"] == kind)).cast("long")

    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    plaintext_findings = F.filter(
        "secrets", lambda finding: F.size(finding["route"]) == 0
    )
    return scanned.withColumn("plain", plaintext_findings).select(
        "doc_id",
        *(
            count_plaintext_findings(rule.kind).alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(format_spans(F.col("plain")), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model without the held-out labels, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = recipe.fit_toxicity_model(docs, data_dir).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the remaining text."""
    deduplicated = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
