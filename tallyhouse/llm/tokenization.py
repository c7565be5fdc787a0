"""SentencePiece encoding and decoding of DataFrames, in one pass without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Converter, map_arrow_slices
from tallyhouse.llm.columns import named, pack_columns, sanitize_text, unpack_columns
from tallyhouse.llm.piece_codec import PieceDecoder, PieceEncoder
from tallyhouse.llm.piece_model import PieceModel


def encode_texts(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation and add the result as ``token_ids``.

    Null or empty text gives an empty array. Strings such as ``<s>`` are treated as ordinary text,
    and merges with equal scores are applied left to right. Each row is encoded independently,
    including duplicates. An existing ``token_ids`` column is replaced and other columns are
    preserved. Empty input gives empty output.
    """
    ids = map_arrow_slices(
        sanitize_text(text_col), lambda: PieceEncoder(model).encode, "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def decode_ids(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids and add the text as ``decoded``.

    A null array decodes to an empty string, and null ids are skipped. An out-of-vocabulary id
    fails the job, since it means the ids came from a different model.
    """
    ids = F.coalesce(F.array_compact(named(ids_col)), F.array()).cast("array<int>")
    return df.withColumn(
        "decoded", map_arrow_slices(ids, lambda: PieceDecoder(model).decode, "string")
    )


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in a single round trip to Python."""

    def make_converter() -> Converter:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

        return round_trip

    result = map_arrow_slices(
        sanitize_text(text_col), make_converter, "ids array<int>, decoded string"
    )
    return unpack_columns(
        pack_columns(docs, both=result),
        token_ids=F.col("both.ids"),
        decoded=F.col("both.decoded"),
    )
