"""How estimates of small groups grow into their own.  All vectors here are made up for the tests."""

import random

import pytest

from loomwork.llm import quality


def _rows(size, source, words, draw):
    """Statistics of texts with about ``words`` characters a word."""
    return [("en", source, (200, int(200 * draw.gauss(words, 0.2)), 0, 0, 5, 0)) for _ in range(size)]


@pytest.mark.parametrize("size", [99, 400])
def test_one_more_vector_hardly_moves_an_estimate(spark, size):
    draw = random.Random(size)
    large, small = _rows(500, "large", 5, draw), _rows(size + 1, "small", 7, draw)
    schema = "lang string, source string, stats struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_lines:long,n_repeat_words:long>"
    at = quality.NAMES.index("word_length")

    def centre(rows):
        return quality.fit(spark.createDataFrame(rows, schema)).where("source = 'small'").first()[f"m_{at}"]

    before, after, wide = centre(large + small[:-1]), centre(large + small), centre(large + small[:1])
    assert abs(after - before) < 0.02 and wide < before
