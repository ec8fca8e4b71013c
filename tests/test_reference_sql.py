"""Plans compared with their reference SQL, run by DuckDB over the same tables."""

import datetime
import os

import duckdb
import pandas as pd
import pytest

from murmur.plans import records

TABLES = ["feed_records", "annotations"]


def _normal(df: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
            return None
        if isinstance(v, pd.Timestamp):
            return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
            return pd.Timestamp(v)
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        return v

    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=repr)


SCORING_TABLES = ["feed_records", "lexicon", "modifiers", "nouns", "noun_exceptions", "stop_words"]


def _duck(tables):
    con = duckdb.connect()
    for t in SCORING_TABLES + ["annotations"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_labels_and_compounds_match_reference_sql(spark, data_dir, folder):
    from murmur.plans import reference_scoring as RS
    from murmur.plans import sentiment

    tables = os.path.join(data_dir, folder)
    con = _duck(tables)
    want = {(r[0], r[1], r[2]): r[3] for r in con.execute(RS.LABELS_SQL).fetchall()}
    got = {(r.topic, r.partition, r.offset): r.PolarityScore for r in sentiment.polarity_label(spark, tables).collect()}
    assert got == want
    want_c = {(r[0], r[1], r[2]): r[3] for r in con.execute(RS.COMPOUND_SQL).fetchall()}
    got_c = {(r.topic, r.partition, r.offset): r.Compound for r in sentiment.compound_score(spark, tables).collect()}
    assert got_c.keys() == want_c.keys()
    for k, v in want_c.items():
        assert (v is None and got_c[k] is None) or abs(v - got_c[k]) <= 1e-4 + 1e-12, k


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_counts_match_reference_sql(spark, data_dir, folder):
    from murmur.plans import reference_scoring as RS
    from murmur.plans import sentiment

    tables = os.path.join(data_dir, folder)
    con = _duck(tables)
    for plan, sql in [
        (sentiment.sentiment_counts_end_to_end, RS.SENTIMENT_COUNTS_SQL),
        (sentiment.label_counts, RS.HOURLY_COUNTS_SQL),
        (sentiment.deduped_label_counts, RS.DEDUPED_COUNTS_SQL),
    ]:
        want = sorted((r[0], r[1]["start"], r[2]) for r in con.execute(sql).fetchall())
        got = sorted((r.PolarityScore, r.window.start, r["count"]) for r in plan(spark, tables).collect())
        assert got == want, plan.__name__


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_record_summaries_match_reference_sql(spark, data_dir, folder):
    from murmur.plans import reference_scoring as RS
    from murmur.plans import sentiment

    tables = os.path.join(data_dir, folder)
    con = _duck(tables)
    for plan, sql in [
        (sentiment.author_label_counts, RS.AUTHOR_COUNTS_SQL),
        (sentiment.top_negative_authors, RS.TOP_NEGATIVE_AUTHORS_SQL),
        (sentiment.mention_label_counts, RS.MENTION_COUNTS_SQL),
        (sentiment.retweet_label_counts, RS.RETWEET_COUNTS_SQL),
        (sentiment.token_frequencies, RS.TOKEN_FREQUENCIES_SQL),
        (sentiment.hourly_author_activity, RS.HOURLY_AUTHOR_ACTIVITY_SQL),
        (sentiment.compound_stats_by_window, RS.COMPOUND_STATS_SQL),
        (sentiment.positive_share_by_window, RS.POSITIVE_SHARE_SQL),
    ]:
        want = _normal(con.execute(sql).df())
        got = _normal(plan(spark, tables).toPandas())
        assert len(got) == len(want), plan.__name__
        assert got == want, plan.__name__
