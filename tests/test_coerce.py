import pytest
from pyspark.sql import functions as F

from postpulse.functions import coerce as C


def read(spark, text, column):
    return spark.createDataFrame([(text,)], "text string").select(C.whole_json("text").alias("v")).select(column(F.col("v"))).first()[0]


@pytest.mark.parametrize("text", ['{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1}] [', '{"a": 1}]', "", "not", None])
def test_text_around_json_is_refused(spark, text):
    assert read(spark, text, C.as_text) is None


def test_whole_values_and_repeated_keys(spark):
    assert read(spark, ' {"a": [1, 2]} ', C.as_text) == '{"a":[1,2]}'
    assert read(spark, '{"a": 1, "a": 2}', C.as_text) == '{"a":2}'


@pytest.mark.parametrize("text, number", [('"1d"', None), ('"1.5"', 1.5), ("2", 2.0), ('" 1e2 "', 100.0), ('"x"', None)])
def test_numeric_text(spark, text, number):
    assert read(spark, text, C.loose_double) == number
