from pyspark.sql import functions as F

from tallyhouse.functions.names import tokenize_name


def test_tokenize_name_ignores_case_accents_punctuation_and_legal_forms(frame):
    # Synthetic company names.
    spellings = [
        "Große Peña & Co., Ltd.",
        "  GROSSE  PENA",
        'The "Große Peña"\nc/o Somebody',
    ]
    names = frame("name string", [(name,) for name in spellings])
    for (tokens,) in names.select(tokenize_name(F.col("name"))).collect():
        assert tokens == ["grosse", "pena"]
