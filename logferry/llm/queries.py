"""Entry points that run each corpus operator with its production settings, given (spark, folder).

The folder holds the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm.corpus import doc_id, text
from logferry.llm.decontamination import contamination_report, find_leaks
from logferry.llm.embedding_dedup import find_near_duplicate_vectors
from logferry.llm.line_dedup import delete_runs, find_repeated_runs
from logferry.llm.mixing import assign_weights_round_robin, plan_mix
from logferry.llm.near_dedup import near_duplicates
from logferry.llm.quality import compute_document_statistics, fit_quality_model
from logferry.llm.sharding import shard_documents, stored_size
from logferry.llm.sketches import SimilarityConfig
from logferry.llm.token_counts import count_tokens
from logferry.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from logferry.llm.warc import read_archives, write_archives
from logferry.sources.scratch import new_scratch_path

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# The fold held out from each classifier's training, as (number of folds, fold index).
QUALITY_HOLDOUT, TOXICITY_HOLDOUT = (3, 1), (5, 0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and its worst leak."""
    docs = read_table(spark, folder, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    checksum = F.crc32(text().cast("binary")).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    sized_docs = docs.select(doc_id(), text(), stored_size().alias("size"), checksum)
    return shard_documents(sized_docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    The tokenizer is loaded from `tokenizer_dir`, or else the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to `output_dir` or shared scratch storage, and read the records back."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_dir, datetime.now(UTC))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_archives(spark, archive_dir).select(*columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout."""
    doc_stats = compute_document_statistics(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(*QUALITY_HOLDOUT))
    return _select_predictions(
        fit_quality_model(doc_stats, labels).score(doc_stats), QUALITY_HOLDOUT
    )


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at Jaccard similarity >= 0.8 on 4-word shingles, and flag the ones kept."""
    return near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(4, 0.8)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the holdout."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return _select_predictions(scores, TOXICITY_HOLDOUT)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, and report what each document lost.

    Duplicates are removed regardless of length or frequency. Blank lines are removed only as part
    of a run that contains text.
    """
    docs = read_table(spark, folder, "documents").select(doc_id(), text())
    n_deleted = F.aggregate(
        "deleted_runs.n_lines", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    runs = find_repeated_runs(docs, min_chars=1)
    return delete_runs(docs, runs).withColumn("n_deleted_lines", n_deleted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words of each document go into a corpus-sized mix, over up to three epochs."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on the folder's labelled documents, excluding the holdout."""
    labels = read_table(spark, folder, "labels").filter(
        ~_is_held_out(*TOXICITY_HOLDOUT)
    )
    return fit_toxicity_model(read_table(spark, folder, "documents"), labels)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to the fold. False for a null id, which has no label."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _select_predictions(scores: DataFrame, holdout: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(*holdout).alias("held_out"), "score", predicted
    )
