"""Filters that need the words of a message would clean and score it once more, so plans have none."""

import pytest

from murmur.plans import sentiment


@pytest.mark.parametrize("plan", [
    sentiment.sentiment_turning_points,
    sentiment.top_lexicon_words_by_label,
    sentiment.lexicon_coverage,
    sentiment.stop_word_label_changes,
    sentiment.vocabulary_lemmas,
])
def test_no_filter_cleans_the_messages_again(spark, small_tables, plan):
    optimized = plan(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" in optimized
    assert not [line for line in optimized.split("\n") if line.lstrip(" :|+-").startswith("Filter") and "regexp_extract_all" in line]
