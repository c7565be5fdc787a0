"""Queries that run the corpus operators on a data directory's tables with production settings."""

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.lexicon_learning import fit_lexicon
from tallyhouse.llm.mixing import allocate_word_budget, assign_cyclic_weights
from tallyhouse.llm.piece_model import PieceModel, load_piece_model
from tallyhouse.llm.quality_classifier import fit_quality_classifier, score_quality
from tallyhouse.llm.quality_rules import evaluate_quality
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokenization import encode_and_decode
from tallyhouse.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from tallyhouse.llm.training import is_held_out, filter_training_labels
from tallyhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tallyhouse.llm.warc import read_archives, write_archives
from tallyhouse.sources.workspace import new_scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
GOOD_QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
# Placeholder value, as the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix of at most three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return allocate_word_budget(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    network = fit_quality_classifier(docs, load_training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, network), GOOD_QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the weighted quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality(docs, keep_text=False).documents.drop("votes")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory and read back the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME
    )
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(docs, load_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, lexicon), TOXICITY_THRESHOLD)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(docs, load_tokenizer(tokenizer_dir)).select(
        "doc_id", *build_token_digest_columns()
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL or an alias."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles; cluster at Hamming distance <= 2."""
    return cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels from a data directory, excluding the 20% held-out split."""
    return filter_training_labels(read_corpus_table(spark, data_dir, "labels"))


def load_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer model from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_piece_model(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def build_token_digest_columns() -> list[Column]:
    """Build the token count and checksum columns from ``token_ids`` and ``decoded``."""
    ids_csv = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
