import zlib

from pyspark.sql import functions as F

from tallyhouse.llm.training import SampleLimit, is_held_out, sample_labelled_documents
from tests.llm.samples import TEXT_SCHEMA
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_holds_out_one_fifth_by_crc32_of_id(frame):
    ids = [None, -7, 2**40, *range(50)]
    df = frame("doc_id bigint", [(n,) for n in ids]).select(
        "*", is_held_out(F.col("doc_id"))
    )
    expected = {n: n is not None and zlib.crc32(str(n).encode()) % 5 == 0 for n in ids}
    assert dict(collect_rows(df)) == expected


def test_sample_respects_count_and_size_limits_regardless_of_partitioning(frame):
    docs = frame(TEXT_SCHEMA, [(n, f"{n:010d}") for n in range(100)])
    labels = frame(LABEL_SCHEMA, [(n, n % 2) for n in range(500)])
    count_limited = sample_labelled_documents(
        docs, labels, "quality", SampleLimit(30, 10_000)
    )
    size_limited = sample_labelled_documents(
        docs.repartition(7), labels, "quality", SampleLimit(30, 125)
    )
    assert count_limited.count() == 30
    assert (
        sorted(collect_rows(size_limited)) == sorted(collect_rows(count_limited))[:12]
    )


def test_sample_ignores_invalid_labels_and_deduplicates_ids(frame):
    docs = frame(
        TEXT_SCHEMA,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")],
    )
    labels = frame(
        LABEL_SCHEMA,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (None, 1)],
    )
    sample = sample_labelled_documents(docs, labels, "quality", SampleLimit(30, 100))
    assert sorted(collect_rows(sample, "text", "label")) == [("", 0), ("a", 1)]
