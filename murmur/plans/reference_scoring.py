"""Reference SQL (DuckDB dialect) for the scoring plans.

An independent statement of the cleaning and scoring, used by the tests to
check the Spark expressions: tokens are exploded with their positions, the
look-back rules use ``lag`` windows, lemmas come from joining candidate
forms to the noun list, and valences are decimals.  Tables are views under
their names.

Two approximations of the JVM behaviour, both outside the scored words in
practice: accents are removed with ``strip_accents`` after a space is
appended to every non-ASCII character (the Spark side uses full canonical
decomposition), and bytes that are not valid UTF-8 become spaces.
"""

from __future__ import annotations

from murmur.functions.lemmas import NOUN_SUFFIX_RULES
from murmur.functions.text import FUSED_WORDS

_SUFFIX_CANDIDATES = ", ".join(
    f"CASE WHEN suffix(tok, '{s}') THEN left(tok, length(tok) - {len(s)}) || '{b}' END"
    for s, b in NOUN_SUFFIX_RULES
)
_FUSED = ", ".join(f"'{w}'" for w in FUSED_WORDS)

SCORED_RECORDS_CTE = f"""
recs AS (
  SELECT row_number() OVER () AS rid, topic, partition, "offset", key, value,
         timezone('UTC', "timestamp") AS ts
  FROM feed_records),
decoded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 ELSE coalesce(try(decode(value)), regexp_replace(value::VARCHAR, '\\\\x[0-9A-F]{{2}}', ' ', 'g'))
            END AS tweets
  FROM recs),
cleaned AS (
  SELECT *, regexp_extract_all(
      regexp_replace(regexp_replace(regexp_replace(
          lower(strip_accents(regexp_replace(tweets, '([^\\x00-\\x7F])', '\\1 ', 'g'))),
          '[^\\x00-\\x7F]', ' ', 'g'), '@\\w+ *', ' ', 'g'), 'https?://[^ \\t\\n\\x0B\\f\\r]+', ' ', 'g'),
      '[a-z]{{3,}}') AS words
  FROM decoded),
stop AS (SELECT list(DISTINCT lower(word)) AS words FROM stop_words),
kept AS (
  SELECT c.*, CASE WHEN c.words IS NULL THEN NULL
                   ELSE list_filter(c.words, lambda w: NOT list_contains(stop.words, w)) END AS kept
  FROM cleaned c, stop),
prepared AS (
  SELECT *, array_to_string(kept, ' ') AS cleaned_tweets,
         flatten(list_transform(kept, lambda w: CASE WHEN w IN ({_FUSED}) THEN [w[1:3], w[4:5]] ELSE [w] END)) AS tokens
  FROM kept),
toks AS (
  SELECT rid, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM prepared),
distinct_toks AS (SELECT DISTINCT tok FROM toks),
cands AS (
  SELECT tok, tok AS cand FROM distinct_toks
  UNION ALL
  SELECT d.tok, e.lemma FROM distinct_toks d JOIN noun_exceptions e ON e.form = d.tok
  UNION ALL
  SELECT tok, cand FROM (
    SELECT tok, unnest([{_SUFFIX_CANDIDATES}]) AS cand
    FROM distinct_toks WHERE tok NOT IN (SELECT form FROM noun_exceptions))
  WHERE cand IS NOT NULL),
lemmas AS (
  SELECT d.tok, coalesce(b.lemma, d.tok) AS lemma
  FROM distinct_toks d LEFT JOIN (
    SELECT tok, arg_min(cand, length(cand)::VARCHAR || ':' || cand) AS lemma FROM (
      SELECT tok, cand, min(length(cand)) OVER (PARTITION BY tok) AS best FROM cands
      WHERE cand IN (SELECT lemma FROM nouns))
    WHERE length(cand) = best GROUP BY tok) b ON b.tok = d.tok),
info AS (
  SELECT t.rid, t.pos, l.lemma, lx.valence IS NOT NULL AS lex, m.kind,
         CASE WHEN lx.valence IS NOT NULL AND coalesce(m.kind, '') NOT IN ('booster', 'dampener')
              THEN lx.valence ELSE 0 END::DECIMAL(18, 9) AS v0,
         lx.valence IS NOT NULL AND coalesce(m.kind, '') NOT IN ('booster', 'dampener') AS scored
  FROM toks t JOIN lemmas l ON l.tok = t.tok
  LEFT JOIN lexicon lx ON lx.word = l.lemma
  LEFT JOIN modifiers m ON m.word = l.lemma),
looked AS (
  SELECT *,
    lag(lex, 1) OVER w AS lex1, lag(kind, 1) OVER w AS kind1,
    lag(lex, 2) OVER w AS lex2, lag(kind, 2) OVER w AS kind2,
    lag(lex, 3) OVER w AS lex3, lag(kind, 3) OVER w AS kind3
  FROM info WINDOW w AS (PARTITION BY rid ORDER BY pos)),
step1 AS (
  SELECT *, CASE WHEN scored AND pos > 1 AND NOT lex1 THEN
      CASE coalesce(kind1, '')
        WHEN 'booster' THEN v0 + CASE WHEN v0 >= 0 THEN 0.293 ELSE -0.293 END
        WHEN 'dampener' THEN v0 - CASE WHEN v0 >= 0 THEN 0.293 ELSE -0.293 END
        WHEN 'negator' THEN v0 * -0.74 ELSE v0 END
    ELSE v0 END::DECIMAL(18, 9) AS v1 FROM looked),
step2 AS (
  SELECT *, CASE WHEN scored AND pos > 2 AND NOT lex2 THEN
      CASE coalesce(kind2, '')
        WHEN 'booster' THEN v1 + CASE WHEN v1 >= 0 THEN 0.27835 ELSE -0.27835 END
        WHEN 'dampener' THEN v1 - CASE WHEN v1 >= 0 THEN 0.27835 ELSE -0.27835 END
        WHEN 'negator' THEN v1 * -0.74 ELSE v1 END
    ELSE v1 END::DECIMAL(18, 9) AS v2 FROM step1),
step3 AS (
  SELECT *, CASE WHEN scored AND pos > 3 AND NOT lex3 THEN
      CASE coalesce(kind3, '')
        WHEN 'booster' THEN v2 + CASE WHEN v2 >= 0 THEN 0.2637 ELSE -0.2637 END
        WHEN 'dampener' THEN v2 - CASE WHEN v2 >= 0 THEN 0.2637 ELSE -0.2637 END
        WHEN 'negator' THEN v2 * -0.74 ELSE v2 END
    ELSE v2 END::DECIMAL(18, 9) AS v FROM step2),
sums AS (
  SELECT rid, sum(v) AS total,
         coalesce(sum(v + 1) FILTER (WHERE v > 0), 0) AS pos_mass,
         coalesce(sum(1 - v) FILTER (WHERE v < 0), 0) AS neg_mass,
         count(*) FILTER (WHERE v = 0) AS zeros
  FROM step3 GROUP BY rid),
scored AS (
  SELECT p.rid, p.topic, p.partition, p."offset", p.key, p.value, p.ts AS "Time", p.tweets AS "Tweets",
         p.cleaned_tweets AS "CleanedTweets",
         CASE WHEN p.tweets IS NULL THEN NULL
              ELSE round(coalesce(s.total, 0)::DOUBLE / sqrt(coalesce(s.total, 0)::DOUBLE ^ 2 + 15), 4) END AS compound
  FROM prepared p LEFT JOIN sums s ON s.rid = p.rid)
"""


def _with(body: str) -> str:
    return "WITH " + SCORED_RECORDS_CTE.strip() + "\n" + body


def _label_expr() -> str:
    return "CASE WHEN compound IS NULL THEN NULL WHEN compound >= 0 THEN 'Positive' ELSE 'Negative' END"


LABELS_SQL = _with(f'SELECT topic, partition, "offset", {_label_expr()} AS "PolarityScore" FROM scored')

COMPOUND_SQL = _with('SELECT topic, partition, "offset", compound AS "Compound" FROM scored')

SENTIMENT_COUNTS_SQL = _with(f"""
SELECT label AS "PolarityScore",
       struct_pack(start := time_bucket(INTERVAL 5 MINUTE, "Time"),
                   "end" := time_bucket(INTERVAL 5 MINUTE, "Time") + INTERVAL 5 MINUTE) AS "window",
       count(*) AS "count"
FROM (SELECT *, {_label_expr()} AS label FROM scored) WHERE label IS NOT NULL
GROUP BY ALL
""")

HOURLY_COUNTS_SQL = _with(f"""
SELECT label AS "PolarityScore",
       struct_pack(start := time_bucket(INTERVAL 1 HOUR, "Time"),
                   "end" := time_bucket(INTERVAL 1 HOUR, "Time") + INTERVAL 1 HOUR) AS "window",
       count(*) AS "count"
FROM (SELECT *, {_label_expr()} AS label FROM scored) WHERE label IS NOT NULL
GROUP BY ALL
""")

POSITIVE_SHARE_SQL = _with(f"""
SELECT time_bucket(INTERVAL 5 MINUTE, "Time") AS window_start,
       count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Negative') AS negative,
       (count(*) FILTER (WHERE label = 'Positive'))::DOUBLE / count(*) AS positive_share
FROM (SELECT *, {_label_expr()} AS label FROM scored) WHERE label IS NOT NULL
GROUP BY ALL
""")

COMPOUND_STATS_SQL = _with("""
SELECT time_bucket(INTERVAL 1 HOUR, "Time") AS window_start, count(*) AS messages,
       avg(compound) AS mean_compound, min(compound) AS min_compound, max(compound) AS max_compound
FROM scored WHERE compound IS NOT NULL
GROUP BY ALL
""")

DEDUPED_COUNTS_SQL = _with(f"""
SELECT label AS "PolarityScore",
       struct_pack(start := time_bucket(INTERVAL 5 MINUTE, "Time"),
                   "end" := time_bucket(INTERVAL 5 MINUTE, "Time") + INTERVAL 5 MINUTE) AS "window",
       count(DISTINCT (topic, partition, "offset")) AS "count"
FROM (SELECT *, {_label_expr()} AS label FROM scored) WHERE label IS NOT NULL
GROUP BY ALL
""")

CLEANED_SQL = _with('SELECT "CleanedTweets", "Tweets", "Time" FROM scored')

_UNIQUE = f""",
labelled AS (SELECT *, {_label_expr()} AS label FROM scored),
uniq AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY rid) AS rn
                 FROM labelled)
  WHERE rn = 1)
"""

def _with_unique(body: str) -> str:
    return "WITH " + SCORED_RECORDS_CTE.strip() + _UNIQUE + body


AUTHOR_COUNTS_SQL = _with_unique("""
SELECT any_value(decode(key)) AS author,
       count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Negative') AS negative,
       count(*) FILTER (WHERE label IS NULL) AS unlabelled,
       count(*) AS messages
FROM uniq GROUP BY key
""")

TOP_NEGATIVE_AUTHORS_SQL = _with_unique("""
SELECT (row_number() OVER (ORDER BY negative DESC, author))::INT AS rank, author, negative, messages
FROM (SELECT decode(key) AS author,
             count(*) FILTER (WHERE label = 'Negative') AS negative, count(*) AS messages
      FROM uniq WHERE key IS NOT NULL GROUP BY key)
WHERE negative > 0
ORDER BY rank LIMIT 10
""")

MENTION_COUNTS_SQL = _with_unique("""
SELECT handle, count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Negative') AS negative
FROM (SELECT label, unnest(list_distinct(list_transform(regexp_extract_all("Tweets", '@(\\w+)', 1),
                                                         lambda h: lower(h)))) AS handle
      FROM uniq WHERE label IS NOT NULL)
GROUP BY handle
""")

RETWEET_COUNTS_SQL = _with_unique("""
SELECT CAST("Time" AS DATE) AS day, coalesce(starts_with("Tweets", 'RT @'), false) AS is_retweet,
       label AS "PolarityScore", count(*) AS "count"
FROM uniq WHERE label IS NOT NULL GROUP BY ALL
""")

TOKEN_FREQUENCIES_SQL = _with_unique("""
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS messages
FROM (SELECT rid, unnest(string_split("CleanedTweets", ' ')) AS word FROM uniq WHERE "CleanedTweets" <> '')
GROUP BY word
""")

HOURLY_AUTHOR_ACTIVITY_SQL = _with_unique("""
SELECT time_bucket(INTERVAL 1 HOUR, "Time") AS window_start, decode(key) AS author, count(*) AS records,
       count(*) FILTER (WHERE label = 'Positive') AS positive,
       count(*) FILTER (WHERE label = 'Negative') AS negative
FROM uniq GROUP BY time_bucket(INTERVAL 1 HOUR, "Time"), key
""")
