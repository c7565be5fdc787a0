import hashlib
import os
import random
from itertools import pairwise, product

import pyarrow as pa
import pytest
import sentencepiece

from tallyhouse.llm import queries
from tallyhouse.llm.piece_codec import PieceDecoder, PieceEncoder
from tallyhouse.llm.piece_model import NORMAL, PieceModel, load_piece_model
from tallyhouse.llm.tables import read_corpus_table
from tallyhouse.llm.tokenization import decode_ids, encode_and_decode, encode_texts
from tests.llm.samples import (
    TEXT_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\r\n\tb\n\n",
    "▁marked▁ ▁",
    "<s></s><unk><0x41>",
]
EDGE_CASE_TEXTS += [
    "日本語 😀𝔘 \x00\ufeff\u0301",
    " " * 1_000 + "x",
    "ab" * 20_000,
    generate_prose(1, 30_000),
]


@pytest.fixture(scope="module")
def model():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    path = f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    return sentencepiece.SentencePieceProcessor(model_file=path)


def reference_bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    tokens = list(text)
    while candidates := [
        i for i, (a, b) in enumerate(pairwise(tokens)) if a + b in scores
    ]:
        i = max(candidates, key=lambda i: scores[tokens[i] + tokens[i + 1]])
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_encoding_random_piece_sequences_matches_sentencepiece(model, library):
    rng = random.Random(1)
    pools = [
        model.pieces,
        model.pieces[259:600],
        [" ", "  ", "\n", "\r", "the", "-", "=", "▁"],
    ]
    texts = [
        "".join(rng.choice(rng.choice(pools)) for _ in range(n % 12))
        for n in range(20_000)
    ]
    texts += [" " * n + word for n in range(70) for word in ("", "the", "\r")]
    assert PieceEncoder(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_backtracking_matches_reference_bpe_with_ties_and_unreachable_pieces():
    rng = random.Random(2)
    candidates = [
        "".join(letters) for n in (2, 3, 4, 5) for letters in product("ab", repeat=n)
    ]
    for _ in range(200):
        scores = {
            piece: -rng.randrange(4)
            for piece in ["a", "b", *rng.sample(candidates, 25)]
        }
        piece_types = (NORMAL,) * len(scores)
        encoder = PieceEncoder(
            PieceModel(tuple(scores), tuple(scores.values()), piece_types)
        )
        for n in range(1, 30, 3):
            text = "".join(rng.choices("ab", k=n))
            assert encoder.tokens(text) == reference_bpe_merge(text, scores)


def test_pretokenization_preserves_pieces_spanning_whitespace_and_punctuation():
    rng = random.Random(4)
    alphabet = "a é.日\n"
    candidates = [
        "".join(letters) for n in (2, 3) for letters in product(alphabet, repeat=n)
    ]
    for n_merges in range(60):
        scores = {
            piece: -rng.randrange(4)
            for piece in [*alphabet, *rng.sample(candidates, n_merges)]
        }
        model = PieceModel(
            tuple(scores), tuple(scores.values()), (NORMAL,) * len(scores), False
        )
        texts = ["".join(rng.choices(alphabet, k=n)) for n in (0, 1, 40, 0, 0, 200, 0)]
        for text, ids in zip(
            texts, PieceEncoder(model).encode(pa.array(texts)).to_pylist()
        ):
            assert [model.pieces[token_id] for token_id in ids] == reference_bpe_merge(
                text, scores
            )


def test_batch_of_empty_texts_encodes_to_empty_lists(model):
    assert PieceEncoder(model).encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(3)
    pools = [
        range(3),
        range(3, 259),
        range(259, 400),
        range(32_000),
        [28705, 35, 229, 153, 132],
    ]
    id_lists = [
        [rng.choice(rng.choice(pools)) for _ in range(n % 7)] for n in range(20_000)
    ]
    decoded = PieceDecoder(model).decode(pa.array(id_lists, pa.list_(pa.int32()))[5:])
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists[5:]]


def test_edge_case_rows_round_trip_without_truncation(frame, model, library):
    docs = with_conflicting_columns(
        frame(
            TEXT_SCHEMA,
            [(None, text) for text in EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:4]],
        )
    )
    round_trip_df = encode_and_decode(docs, model)
    rows = round_trip_df.collect()
    assert rows == decode_ids(encode_texts(docs, model), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 4 and preserves_conflicting_columns(rows)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert get_executed_plan(round_trip_df).count("ArrowEvalPython") == 1


def test_null_ids_and_empty_input_decode_to_empty_output(frame, model):
    ids = frame("token_ids array<int>", [(None,), ([None],), ([],)])
    assert collect_rows(decode_ids(ids, model), "decoded") == [("",)] * 3
    assert encode_and_decode(frame(TEXT_SCHEMA, []), model).count() == 0


def test_token_digests_match_sentencepiece_on_sample_data(spark, small_dir, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode(text)
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = collect_rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    actual = collect_rows(queries.token_digests(spark, small_dir))
    assert sorted(actual) == sorted(build_expected_row(*doc) for doc in docs)


def test_rejects_non_bpe_model(tmp_path):
    # Minimal synthetic model file that only sets the model type to 1 (unigram).
    (path := tmp_path / "unigram.model").write_bytes(bytes([0x12, 2, 0x18, 1]))
    with pytest.raises(ValueError, match="not of the merge type"):
        load_piece_model(str(path))
