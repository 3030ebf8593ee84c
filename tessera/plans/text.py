"""Tokenizing, segmenting and cleaning jobs over the text tables.

Inputs come from ``tables_dir``: ``corpus_lines`` (one text line per row),
``articles`` (one whole file per row), ``lexicon``, ``user_words`` and
``stop_words``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import segment as S
from tessera.operators.new_words import new_words
from tessera.operators.posts import split_posts
from tessera.operators.search import term_positions, write_index
from tessera.plans.outputs import output_dir
from tessera.session import cut_lineage, read_table

# Example blanking patterns: HTML tags, then braces and brackets.
DEFAULT_PATTERNS = ("<[^>]*>", r"[{}\[\]]")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles")


def filter_nonempty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with at least one character, whitespace-only lines included: ``(line_id, value)``."""
    return corpus_lines(spark, tables_dir).where(F.length("value") > 0).select("line_id", "value")


def _line_tokens(spark: SparkSession, tables_dir: str, tokens) -> DataFrame:
    return corpus_lines(spark, tables_dir).select("line_id", tokens.alias("tokens"))


def tokenize_english(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase ASCII letter-and-digit runs per line: ``(line_id, tokens)``."""
    return _line_tokens(spark, tables_dir, T.english_tokens("value"))


def tokenize_simple(spark: SparkSession, tables_dir: str, keep_empty: bool = False) -> DataFrame:
    """Space-split tokens after deleting '.' and ',', case kept: ``(line_id, tokens)``."""
    return _line_tokens(spark, tables_dir, T.simple_tokens("value", keep_empty))


def tokenize_keep_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase Latin tokens keeping inner ``@#%.&+``: ``(line_id, tokens)``."""
    return _line_tokens(spark, tables_dir, T.punctuated_tokens("value"))


def split_compound_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuation-keeping tokens plus the letter and digit parts of mixed tokens."""
    return _line_tokens(spark, tables_dir, T.split_compound(T.punctuated_tokens("value")))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English tokens per line without stop-list words, order and repeats kept."""
    tokens = tokenize_english(spark, tables_dir)
    return S.remove_stopwords(tokens, "tokens", read_table(spark, tables_dir, "stop_words"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per English token: ``occurrences`` (all) and ``lines`` (lines holding it)."""
    return token_count_table(tokenize_english(spark, tables_dir), "tokens")


def token_count_table(df: DataFrame, tokens_col: str) -> DataFrame:
    """``(token, occurrences, lines)`` from a column of token arrays.

    Each row's tokens are sorted in place so the first of equal tokens marks
    the row once; one partial aggregation then counts both figures.
    """
    ordered = F.col("_sorted")
    marked = F.transform(
        ordered,
        lambda t, i: F.struct(
            t.alias("token"),
            F.when((i == 0) | (F.element_at(ordered, F.greatest(i, F.lit(1))) != t), 1)
            .otherwise(0)
            .alias("first"),
        ),
    )
    return (
        df.select(F.array_sort(tokens_col).alias("_sorted"))
        .select(F.explode(marked).alias("_t"))
        .groupBy(F.col("_t.token").alias("token"))
        .agg(F.count("*").alias("occurrences"), F.sum("_t.first").cast("long").alias("lines"))
    )


# ---------------------------------------------------------------------------
# Lexicon segmentation
# ---------------------------------------------------------------------------


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def segment_complex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk-rule segmentation of every Han run: ``(line_id, pos, start, word)``."""
    return S.segment_words(corpus_lines(spark, tables_dir), lexicon(spark, tables_dir), "complex")


def segment_smart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest-match segmentation of every Han run: ``(line_id, pos, start, word)``."""
    return S.segment_words(corpus_lines(spark, tables_dir), lexicon(spark, tables_dir), "smart")


def segment_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lexicon occurrence plus uncovered characters: ``(line_id, pos, start, word)``."""
    return S.segment_words(corpus_lines(spark, tables_dir), lexicon(spark, tables_dir), "fine")


def tokenize_chinese(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Han text only, cut by the chunk rules: ``(line_id, tokens)``; no Han text gives ``[]``."""
    return S.segment_tokens(corpus_lines(spark, tables_dir), lexicon(spark, tables_dir), "complex")


def tokenize_with_patterns(
    spark: SparkSession, tables_dir: str, patterns: Sequence[str] = DEFAULT_PATTERNS
) -> DataFrame:
    """Blank each pattern in order, then mixed Han/Latin tokens: ``(line_id, tokens)``."""
    lines = corpus_lines(spark, tables_dir).select(
        "line_id", T.blank_patterns("value", patterns).alias("value")
    )
    return S.mixed_tokens(lines, lexicon(spark, tables_dir))


def tokenize_articles(
    spark: SparkSession,
    tables_dir: str,
    patterns: Sequence[str] = (),
    newline: str = "",
) -> DataFrame:
    """Whole articles, line feeds deleted, optional patterns blanked, mixed tokens: ``(path, tokens)``."""
    docs = articles(spark, tables_dir).select(
        "path", T.blank_patterns(T.delete_newlines("content", newline), patterns).alias("text")
    )
    return S.mixed_tokens(docs, lexicon(spark, tables_dir), id_col="path", text_col="text")


def article_tokens_by_script(docs: DataFrame, lexicon_df: DataFrame, script: str) -> DataFrame:
    """``(path, tokens)`` of articles with LF deleted, by the 'en' or 'zh' preset."""
    cleaned = docs.select("path", T.delete_newlines("content").alias("text"))
    if script == "en":
        return cleaned.select("path", T.english_tokens("text").alias("tokens"))
    if script == "zh":
        return S.segment_tokens(cleaned, lexicon_df, "complex", id_col="path", text_col="text")
    raise ValueError(f"script must be 'en' or 'zh', got {script!r}")


def tokenize_articles_by_script(spark: SparkSession, tables_dir: str, script: str = "en") -> DataFrame:
    """Whole articles with LF deleted, tokenized by the English or Chinese preset."""
    return article_tokens_by_script(articles(spark, tables_dir), lexicon(spark, tables_dir), script)


def extend_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base lexicon plus user dictionary, one row per word, user entries winning."""
    return S.extend_lexicon(lexicon(spark, tables_dir), read_table(spark, tables_dir, "user_words"))


def recognize_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk-rule words of each line, marked when the lexicon lists the word as a personal name.

    Output ``(line_id, pos, start, word, is_name)``. The lexicon's ``entity``
    column carries the name tag (``person.*``); a word with several lexicon
    rows is a name when any of them carries it.
    """
    lex = lexicon(spark, tables_dir)
    words = S.segment_words(corpus_lines(spark, tables_dir), lex, "complex")
    names = lex.where(F.col("entity").startswith("person")).select("word").distinct()
    return S.mark_words(words, names, "is_name").select("line_id", "pos", "start", "word", "is_name")


def chinese_numerals_to_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk-rule words of each line, with numbers in Chinese numerals joined and rewritten.

    Output ``(line_id, pos, start, word, text)``; ``text`` is the digits for a number and
    the word itself otherwise.
    """
    return S.words_and_numbers(corpus_lines(spark, tables_dir), lexicon(spark, tables_dir))


def segment_smart_by_user_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes cut into the longest words of the base lexicon and the user dictionary.

    Output ``(note_id, pos, start, word, source)``; ``source`` tells which of them lists the
    word, the user dictionary first, and is null for a single character in neither.
    """
    both = extend_lexicon(spark, tables_dir)
    words = S.segment_words(read_table(spark, tables_dir, "field_notes"), both, "smart", "note_id")
    return words.join(both.select("word", "source"), "word", "left").select(
        "note_id", "pos", "start", "word", "source"
    )


def tokens_without_stopwords(spark: SparkSession, tables_dir: str, df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Words of the extended lexicon and Latin tokens of each text, without the stop list: ``(id_col, tokens)``."""
    tokens = S.mixed_tokens(df, extend_lexicon(spark, tables_dir), id_col, text_col, "smart")
    return S.remove_stopwords(tokens, "tokens", read_table(spark, tables_dir, "stop_words"))


def segment_without_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chinese words and Latin tokens of every note, in order, without the stop list."""
    notes = read_table(spark, tables_dir, "field_notes")
    return tokens_without_stopwords(spark, tables_dir, notes, "note_id", "value")


def notes_search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where every term of the specialist notes stands: ``(term, note_id, positions, notes)``.

    The index is written to ``<out>/index``, where ``operators.search.look_up`` finds a term.
    """
    index = term_positions(segment_without_stopwords(spark, tables_dir), "note_id", "tokens", "notes")
    path = write_index(index, f"{output_dir(spark, out_dir, 'notes-index')}/index")
    return spark.read.parquet(path).select(index.columns)


def discover_new_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the specialist notes that the base lexicon lacks: ``(word, freq, cohesion, freedom, listed)``.

    ``listed`` says whether the user dictionary has the word already.
    """
    found = new_words(read_table(spark, tables_dir, "field_notes"), read_table(spark, tables_dir, "lexicon"))
    listed = read_table(spark, tables_dir, "user_words").select("word", F.lit(True).alias("listed")).distinct()
    return found.join(listed, "word", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def clean_news_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields and own text of every article: ``(path, sender, subject, organization, quoted_lines, text)``."""
    return split_posts(read_table(spark, tables_dir, "articles").select("path", "content"))


def article_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of greatest TF-IDF of every article: ``(path, rank, term, tf, tfidf)``.

    Ties, after rounding to 9 decimals, go to the term that sorts first.
    """
    docs = articles(spark, tables_dir)
    counts = cut_lineage(
        tokens_without_stopwords(spark, tables_dir, docs, "path", "content")
        .select("path", F.explode("tokens").alias("term"))
        .groupBy("path", "term")
        .agg(F.count("*").alias("tf"))
    )
    idf = counts.groupBy("term").agg(F.log((F.lit(docs.count()) + 1.0) / (F.count("*") + 1)).alias("idf"))
    best = Window.partitionBy("path").orderBy(F.desc(F.round("tfidf", 9)), "term")
    return (
        counts.join(idf, "term")
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("path", "rank", "term", "tf", "tfidf")
    )


def annotate_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest-match words with lexicon part of speech, entity and synonyms."""
    words = S.segment_words(corpus_lines(spark, tables_dir), lexicon(spark, tables_dir), "smart")
    annotated = S.annotate_words(words.select("line_id", "pos", "word"), lexicon(spark, tables_dir))
    return annotated.select("line_id", "pos", "word", "pos_tag", "entity", "synonyms")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default parameters, used by the tests.
# ---------------------------------------------------------------------------

# Lowercase ASCII letter-and-digit runs of each corpus line.
ENGLISH_TOKENS_EXPR = (
    "list_transform(regexp_extract_all(coalesce(value, ''), '[A-Za-z0-9]+'), lambda t: lower(t))"
)

FILTER_NONEMPTY_LINES_SQL = "SELECT line_id, value FROM corpus_lines WHERE length(value) > 0"

TOKENIZE_ENGLISH_SQL = f"SELECT line_id, {ENGLISH_TOKENS_EXPR} AS tokens FROM corpus_lines"

TOKENIZE_SIMPLE_SQL = """
SELECT line_id,
       list_filter(string_split(regexp_replace(coalesce(value, ''), '[.,]', '', 'g'), ' '), lambda x: x <> '') AS tokens
FROM corpus_lines"""

TOKENIZE_KEEP_PUNCTUATION_SQL = """
SELECT line_id,
       regexp_extract_all(
           translate(coalesce(value, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[a-z0-9]+(?:[@#%.&+]+[a-z0-9]+)*') AS tokens
FROM corpus_lines"""

REMOVE_STOPWORDS_SQL = f"""
WITH stops AS (
    SELECT coalesce(list(DISTINCT w), []::VARCHAR[]) AS s
    FROM (SELECT regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS w FROM stop_words) WHERE w <> ''
)
SELECT line_id, list_filter({ENGLISH_TOKENS_EXPR}, lambda t: NOT list_contains(s, t)) AS tokens
FROM corpus_lines, stops"""

TOKEN_COUNTS_SQL = f"""
WITH t AS (SELECT line_id, unnest({ENGLISH_TOKENS_EXPR}) AS token FROM corpus_lines)
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM t GROUP BY token"""

TOKENIZE_ARTICLES_BY_SCRIPT_SQL = """
SELECT path,
       list_transform(regexp_extract_all(replace(content, chr(10), ''), '[A-Za-z0-9]+'), lambda t: lower(t)) AS tokens
FROM articles"""

SPLIT_COMPOUND_TOKENS_SQL = """
WITH t AS (
    SELECT line_id,
           regexp_extract_all(
               translate(coalesce(value, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[a-z0-9]+(?:[@#%.&+]+[a-z0-9]+)*') AS toks
    FROM corpus_lines
)
SELECT line_id,
       flatten(list_transform(toks, lambda tk:
           CASE WHEN regexp_full_match(tk, '[a-z0-9]*([a-z][0-9]|[0-9][a-z])[a-z0-9]*')
                THEN [tk] || list_filter(regexp_extract_all(tk, '[a-z]+|[0-9]+'), lambda p: length(p) >= 2)
                ELSE [tk] END)) AS tokens
FROM t"""


# Segmentation in SQL: Han runs with offsets, every lexicon occurrence, the
# chosen word length per position, and a recursive walk along each run.
SEGMENT_RUNS_CTE = """
lex AS (SELECT word, max(freq) AS freq FROM lexicon WHERE regexp_full_match(word, '[一-龥]{1,7}') GROUP BY word),
ch AS (SELECT line_id, r.range AS i, substr(value, r.range + 1, 1) AS c FROM corpus_lines, range(length(value)) r),
isl AS (
    SELECT line_id, i, c, i - row_number() OVER (PARTITION BY line_id ORDER BY i) AS g
    FROM ch WHERE regexp_full_match(c, '[一-龥]')
),
runs AS (SELECT line_id, min(i) AS s, max(i) + 1 AS e, string_agg(c, '' ORDER BY i) AS run FROM isl GROUP BY line_id, g)"""

SEGMENT_OCCURRENCES_CTE = """
occ AS (
    SELECT line_id, s + o.range AS start, k.range AS len
    FROM runs, range(e - s) o, range(1, 8) k
    WHERE o.range + k.range <= e - s AND substr(run, o.range + 1, k.range) IN (SELECT word FROM lex)
)"""

# Chunk rules: best first-word length at every position of a run.
SEGMENT_CHUNKS_CTE = """
words AS (SELECT line_id, start, len FROM occ UNION SELECT line_id, i, 1 FROM isl),
single AS (
    SELECT isl.line_id, isl.i AS start, coalesce(CASE WHEN lex.freq > 0 THEN ln(lex.freq) END, 0.0) AS lnf
    FROM isl LEFT JOIN lex ON lex.word = isl.c
),
chunks AS (
    SELECT a.line_id, a.start AS i, a.len AS l1, b.len AS l2, d.len AS l3,
           a.len + coalesce(b.len, 0) + coalesce(d.len, 0) AS total,
           1 + (b.len IS NOT NULL)::INTEGER + (d.len IS NOT NULL)::INTEGER AS n,
           a.len * a.len + coalesce(b.len * b.len, 0) + coalesce(d.len * d.len, 0) AS sumsq,
           (CASE WHEN a.len = 1 THEN sa.lnf ELSE 0.0 END)
             + (CASE WHEN b.len = 1 THEN sb.lnf ELSE 0.0 END)
             + (CASE WHEN d.len = 1 THEN sd.lnf ELSE 0.0 END) AS lnf
    FROM words a
    JOIN single sa ON sa.line_id = a.line_id AND sa.start = a.start
    LEFT JOIN words b ON b.line_id = a.line_id AND b.start = a.start + a.len
    LEFT JOIN single sb ON sb.line_id = a.line_id AND sb.start = a.start + a.len
    LEFT JOIN words d ON d.line_id = a.line_id AND d.start = a.start + a.len + b.len
    LEFT JOIN single sd ON sd.line_id = a.line_id AND sd.start = a.start + a.len + b.len
),
best AS (
    SELECT line_id, i AS start, l1 AS len FROM chunks
    QUALIFY row_number() OVER (PARTITION BY line_id, i ORDER BY total DESC, n ASC, sumsq ASC, lnf DESC, l1 DESC) = 1
)"""

SEGMENT_LONGEST_CTE = """
best AS (SELECT line_id, start, max(len) AS len FROM occ GROUP BY line_id, start)"""

SEGMENT_COMPLEX_SQL = f"""WITH RECURSIVE {SEGMENT_RUNS_CTE},
{SEGMENT_OCCURRENCES_CTE},
{SEGMENT_CHUNKS_CTE},
walk AS (
    SELECT r.line_id, r.s, r.e, r.run, r.s AS p, b.len AS l
    FROM runs r JOIN best b ON b.line_id = r.line_id AND b.start = r.s
    UNION ALL
    SELECT w.line_id, w.s, w.e, w.run, w.p + w.l AS p, b.len AS l
    FROM walk w JOIN best b ON b.line_id = w.line_id AND b.start = w.p + w.l
    WHERE w.p + w.l < w.e
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY p) - 1)::INTEGER AS pos, p::INTEGER AS start,
       substr(run, p - s + 1, l) AS word
FROM walk"""

SEGMENT_SMART_SQL = f"""WITH RECURSIVE {SEGMENT_RUNS_CTE},
{SEGMENT_OCCURRENCES_CTE},
{SEGMENT_LONGEST_CTE},
walk AS (
    SELECT r.line_id, r.s, r.e, r.run, r.s AS p, coalesce(b.len, 1) AS l
    FROM runs r LEFT JOIN best b ON b.line_id = r.line_id AND b.start = r.s
    UNION ALL
    SELECT w.line_id, w.s, w.e, w.run, w.p + w.l AS p, coalesce(b.len, 1) AS l
    FROM walk w LEFT JOIN best b ON b.line_id = w.line_id AND b.start = w.p + w.l
    WHERE w.p + w.l < w.e
)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY p) - 1)::INTEGER AS pos, p::INTEGER AS start,
       substr(run, p - s + 1, l) AS word
FROM walk"""

SEGMENT_FINE_SQL = f"""WITH {SEGMENT_RUNS_CTE},
occ AS (
    SELECT line_id, s + o.range AS start, k.range AS len, substr(run, o.range + 1, k.range) AS word
    FROM runs, range(e - s) o, range(1, 8) k
    WHERE o.range + k.range <= e - s AND substr(run, o.range + 1, k.range) IN (SELECT word FROM lex)
),
lone AS (
    SELECT isl.line_id, isl.i AS start, 1 AS len, isl.c AS word FROM isl
    WHERE NOT EXISTS (SELECT 1 FROM occ WHERE occ.line_id = isl.line_id AND occ.start <= isl.i AND isl.i < occ.start + occ.len)
),
allw AS (SELECT * FROM occ UNION ALL SELECT * FROM lone)
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY start, len) - 1)::INTEGER AS pos, start::INTEGER AS start, word
FROM allw"""

TOKENIZE_CHINESE_SQL = f"""
WITH segmented AS ({SEGMENT_COMPLEX_SQL})
SELECT c.line_id, coalesce(list(s.word ORDER BY s.pos) FILTER (WHERE s.word IS NOT NULL), []::VARCHAR[]) AS tokens
FROM corpus_lines c LEFT JOIN segmented s USING (line_id) GROUP BY c.line_id"""


def _mixed_tokens_sql(source_sql: str, id_col: str) -> str:
    """Mixed Han/Latin tokens of ``source_sql`` (columns ``line_id``, ``value``) as SQL.

    Non-Han gaps give punctuation-keeping tokens, Han runs give chunk-rule
    words; gap j precedes run j in each text.
    """
    runs_cte = SEGMENT_RUNS_CTE.replace("FROM corpus_lines,", "FROM src,")
    return f"""WITH RECURSIVE src AS ({source_sql}), {runs_cte},
{SEGMENT_OCCURRENCES_CTE},
{SEGMENT_CHUNKS_CTE},
walk AS (
    SELECT r.line_id, r.s, r.e, r.run, r.s AS p, b.len AS l
    FROM runs r JOIN best b ON b.line_id = r.line_id AND b.start = r.s
    UNION ALL
    SELECT w.line_id, w.s, w.e, w.run, w.p + w.l AS p, b.len AS l
    FROM walk w JOIN best b ON b.line_id = w.line_id AND b.start = w.p + w.l
    WHERE w.p + w.l < w.e
),
run_order AS (SELECT line_id, s, (dense_rank() OVER (PARTITION BY line_id ORDER BY s) - 1) AS j FROM runs),
han AS (
    SELECT w.line_id, 2 * o.j + 1 AS seg, w.p AS k, substr(w.run, w.p - w.s + 1, w.l) AS tok
    FROM walk w JOIN run_order o ON o.line_id = w.line_id AND o.s = w.s
),
gaps AS (
    SELECT line_id, g.gap, g.j
    FROM src, LATERAL (SELECT unnest(string_split_regex(value, '[一-龥]+')) AS gap,
                              generate_subscripts(string_split_regex(value, '[一-龥]+'), 1) - 1 AS j) g
),
latin AS (
    SELECT line_id, 2 * j AS seg, t.k AS k, t.tok AS tok
    FROM gaps, LATERAL (
        SELECT unnest(x) AS tok, generate_subscripts(x, 1) AS k
        FROM (SELECT regexp_extract_all(
                  translate(gap, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                  '[a-z0-9]+(?:[@#%.&+]+[a-z0-9]+)*') AS x)
    ) t
),
toks AS (SELECT * FROM han UNION ALL SELECT * FROM latin)
SELECT s.line_id AS {id_col}, coalesce(list(t.tok ORDER BY t.seg, t.k) FILTER (WHERE t.tok IS NOT NULL), []::VARCHAR[]) AS tokens
FROM src s LEFT JOIN toks t USING (line_id) GROUP BY s.line_id"""


TOKENIZE_WITH_PATTERNS_SQL = _mixed_tokens_sql(
    r"SELECT line_id, regexp_replace(regexp_replace(coalesce(value, ''), '<[^>]*>', ' ', 'g'), '[{}\[\]]', ' ', 'g')"
    " AS value FROM corpus_lines",
    "line_id",
)

TOKENIZE_ARTICLES_SQL = _mixed_tokens_sql(
    "SELECT path AS line_id, replace(content, chr(10), '') AS value FROM articles", "path"
)

RECOGNIZE_PERSON_NAMES_SQL = f"""
WITH segmented AS ({SEGMENT_COMPLEX_SQL}),
names AS (SELECT DISTINCT word FROM lexicon WHERE starts_with(entity, 'person'))
SELECT s.line_id, s.pos, s.start, s.word, (n.word IS NOT NULL) AS is_name
FROM segmented s LEFT JOIN names n USING (word)"""

# One whole lexicon row per word, picked as the segmenter's jobs pick it:
# largest freq, then pos, entity and synonyms (as text) as tie-breakers.
_ONE_ROW_ORDER = (
    "freq DESC, coalesce(pos, '') DESC, coalesce(entity, '') DESC, "
    "coalesce(array_to_string(synonyms, chr(1)), '') DESC, coalesce(len(synonyms), -1) DESC"
)

EXTEND_LEXICON_SQL = f"""
WITH u AS (
    SELECT word, freq, pos, entity, synonyms FROM user_words
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY {_ONE_ROW_ORDER}) = 1
),
b AS (
    SELECT word, freq, pos, entity, synonyms FROM lexicon
    WHERE word NOT IN (SELECT word FROM user_words)
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY {_ONE_ROW_ORDER}) = 1
)
SELECT word, freq, pos, entity, synonyms, 'user' AS source FROM u
UNION ALL
SELECT word, freq, pos, entity, synonyms, 'base' AS source FROM b"""

ANNOTATE_TOKENS_SQL = f"""
WITH segmented AS ({SEGMENT_SMART_SQL}),
info AS (
    SELECT word, pos AS pos_tag, entity, synonyms FROM lexicon
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY {_ONE_ROW_ORDER}) = 1
)
SELECT s.line_id, s.pos, s.word, i.pos_tag, i.entity, i.synonyms
FROM segmented s LEFT JOIN info i USING (word)"""
