"""Checksums and counts computed from formatted conversation text to verify completeness."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.llm.chat_template import parse_instruct, unescape

_ROWS_PER_BATCH = 5_000
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "rewrites_history": pa.bool_(),
}


def compute_conversation_digests(
    formatted_df: DataFrame, id_col: str = "conv_id"
) -> DataFrame:
    """Return one row of digests and counts per conversation.

    Expects the output of ``format_conversations`` with its default template. ``turns_sha256``
    hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text included in the loss. Hashing is sequential, so all chunks of a split
    conversation stream through one task. Unsplit conversations are hashed map-side, so their
    digests are shuffled instead of their text.
    """
    input_schema = to_arrow_schema(formatted_df.schema)
    shuffle_schema = input_schema.append(pa.field("figures", pa.struct(_DIGEST_FIELDS)))
    output_schema = pa.schema(
        {id_col: input_schema.field(id_col).type, **_DIGEST_FIELDS}
    )
    return (
        formatted_df.mapInArrow(
            partial(_digest_whole_conversations, schema=shuffle_schema),
            from_arrow_schema(shuffle_schema),
        )
        .repartition(id_col)
        .sortWithinPartitions(id_col, "first_turn")
        .mapInArrow(
            partial(_digest_batches, schema=output_schema),
            from_arrow_schema(output_schema),
        )
    )


def _digest_whole_conversations(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = batch.to_pylist()
        for chunk in chunks:
            if chunk["is_whole"]:
                chunk.update(figures=_compute_digest_fields([chunk]), text="", spans=[])
        yield pa.RecordBatch.from_pylist(chunks, schema)


def _digest_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    id_col = schema.names[0]
    chunks = (chunk.as_py() for batch in batches for chunk in batch.to_struct_array())
    by_conversation = groupby(chunks, lambda chunk: chunk[id_col])
    rows = (
        {id_col: key, **_compute_digest_fields(group)} for key, group in by_conversation
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _compute_digest_fields(chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    stats = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for chunk in chunks:
        if chunk.get("figures"):
            return chunk["figures"]
        text = chunk["text"]
        turns = parse_instruct(text)
        loss_spans = (span for span in chunk["spans"] if span["in_loss"])
        loss_text = "".join(
            unescape(text[span["text_start"] : span["text_end"]]) for span in loss_spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        stats["n_turns"] += len(turns)
        stats["loss_chars"] += len(loss_text)
        stats["formatted_chars"] += len(text)
        stats["rewrites_history"] |= chunk["rewrites_history"]
    return {
        **stats,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
