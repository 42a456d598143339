import hashlib

from pyspark.sql import functions as F
from pitlake.functions.text import cleaned, terms, estimate_tokens, word_count
from pitlake.models.stand_ins import split_terms
from tests.support import assert_rows, create_df


def assert_maps(spark, column_fn, expected):
    df = create_df(spark, [(text,) for text in expected], "text string")
    assert_rows(df.select("text", column_fn(F.col("text"))), expected.items())


def test_cleaning_only_normalizes_whitespace(spark):
    expected = {
        "a\r\nb": "a\nb",
        "a\xa0b": "a b",
        "a \t\xa0 b": "a b",
        "a \n \n\t\n\n\n b": "a\n\nb",
        "  Padded 　\n": "Padded",
        "inner space\rstays": "inner space\rstays",
        " \n ": "",
        None: None,
    }
    assert_maps(spark, cleaned, expected)


def test_estimates_tokens_from_word_count(spark):
    expected = {
        "": 0,
        " \n": 0,
        "one": 1,
        "one two three": 4,
        "one two\nthree  four": 5,
    }
    assert_maps(spark, lambda text: estimate_tokens(word_count(text)), expected)


def test_spark_and_model_tokenization_match(spark):
    texts = ["Über-Fahrer's 2nd lap_time: 1:36.7", "🏁", "", "ÉTÉ été ete"]
    assert split_terms(texts[0]) == [
        "über",
        "fahrer",
        "s",
        "2nd",
        "lap",
        "time",
        "1",
        "36",
        "7",
    ]
    assert_maps(spark, terms, {text: split_terms(text) for text in texts})
