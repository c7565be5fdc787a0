"""Build a tokenized training mix from raw documents.

The pipeline filters out toxic and low-quality documents, removes near-duplicates, mixes sources by
weight, and tokenizes the result. Each stage is materialized to Parquet and read back by the next,
so losing an executor never triggers recomputation of an earlier stage.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Stages process
the full text regardless of length and return empty output for empty input. All but the last
preserve the input columns and their nulls, including extra columns with arbitrary names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.columns import pack_columns, unpack_columns
from tallyhouse.llm.lexicon_learning import fit_lexicon
from tallyhouse.llm.mixing import assign_cyclic_weights, mix_documents
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokenization import encode_and_decode
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session
from tallyhouse.sources.workspace import new_scratch_path, materialize_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a lexicon on the labelled documents and drop all documents it classifies as toxic.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Documents scoring
    exactly 0.5 are dropped.
    """
    return drop_toxic(
        docs, fit_lexicon(docs, queries.load_training_labels(spark, sf_dir))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or fail the weighted quality rules.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together. Documents with a
    probability of exactly 0.5 are kept.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicate fingerprints.

    Null and empty texts form one cluster. Null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch that includes it, truncating sources at their word budget.

    Null and empty texts are dropped, and a null source is treated as its own source. Duplicate rows
    all count, and share the remaining budget if the cutoff falls on them. ``n_chars`` is recomputed
    for truncated texts.
    """
    packed_df = pack_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "source")}
    )
    mixed_df = mix_documents(
        packed_df, assign_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    )
    is_full_text = F.octet_length("text") == F.octet_length("row.text")
    n_chars = F.when(is_full_text, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_columns(mixed_df, text=F.col("text"), n_chars=n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, with digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are preserved. Extra columns are ignored.
    """
    encoded_df = encode_and_decode(docs, queries.load_tokenizer())
    return encoded_df.select(
        "doc_id", *queries.build_token_digest_columns(), "source", "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each result under a new ``output_dir``."""
    base_path = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{base_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenized training mix."
    )
    parser.add_argument("data", help="the folder of the tables documents and labels")
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output_dir)
