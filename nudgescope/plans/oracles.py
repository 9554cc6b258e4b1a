"""Independent SQL statements of what some jobs return, for DuckDB over the raw tables.

Each statement reads the tables as views under their own names.  Tests run it
and compare the result with the Spark job.  The statements are written from
the definitions of the results, not from the Spark plans: DuckDB's regular
expressions are RE2, so the white-space class is spelled out in full.
"""

# One run of white space as Python's str.split() sees it: ASCII white space,
# the separators U+001C to U+001F, U+0085, no-break space and the other
# Unicode spaces and line separators.
_WS_RUN = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")

# Cell values that CSV exports use for a missing value.
_NULL_TOKENS = "'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'NaN', 'nan', '<NA>', '#N/A'"


def _clean(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{_WS_RUN}', ' ', 'g'))"


def _field(x: str) -> str:
    return f"(CASE WHEN {_clean(x)} IN ({_NULL_TOKENS}) THEN '' ELSE {_clean(x)} END)"


# Primary export: cleaned text, whole-number label, category and source tag.
LOAD_LABELED_SQL = f"""
SELECT line_no, t AS text, TRY_CAST(regexp_extract(l, '^[+-]?[0-9]+', 0) AS INTEGER) AS label,
       c AS category, 'labeled_texts' AS source
FROM (SELECT line_no, {_field("text")} AS t, {_field("label")} AS l,
             {_field("pattern_category")} AS c FROM labeled_texts)
WHERE t <> '' AND regexp_matches(l, '^[+-]?[0-9]+(\\.0*)?$')
  AND TRY_CAST(regexp_extract(l, '^[+-]?[0-9]+', 0) AS INTEGER) IS NOT NULL
"""

# Category export: label 0 only for the exact negative category.
LOAD_CATEGORIZED_SQL = f"""
SELECT line_no, t AS text, CASE WHEN c = 'Not Dark Pattern' THEN 0 ELSE 1 END AS label,
       c AS category, 'category_titles' AS source
FROM (SELECT line_no, {_field("title")} AS t, {_field("category")} AS c FROM category_titles)
WHERE t <> ''
"""


def _annotated(table: str, forced: bool) -> str:
    label = "1" if forced else "CASE WHEN c = 'Not Dark Pattern' THEN 0 ELSE 1 END"
    return f"""
SELECT line_no, t AS text, {label} AS label, c AS category, '{table}' AS source,
       pt AS pattern_type, pl AS page_location, df AS deceptive_flag
FROM (SELECT line_no, {_field("pattern_string")} AS t, {_field("pattern_category")} AS c,
             {_field("pattern_type")} AS pt, {_field("where_in_website")} AS pl,
             {_field("deceptive")} AS df FROM {table})
WHERE t <> ''
"""


# Annotated export with its three metadata columns.
LOAD_ANNOTATED_SQL = _annotated("pattern_catalog", forced=False)

# Deceptive strings: the annotated layout with every label forced to 1.
LOAD_POSITIVES_SQL = _annotated("deceptive_strings", forced=True)

# Numerically classified export; the class names the category.
LOAD_CLASSIFIED_SQL = f"""
SELECT line_no, t AS text, TRY_CAST(classification AS INTEGER) AS label,
       CASE WHEN classification = 0 THEN 'Not Dark Pattern'
            WHEN classification = 1 THEN 'Dark Pattern' END AS category,
       'classified_strings' AS source
FROM (SELECT line_no, {_field("pattern_string")} AS t, classification FROM classified_strings)
WHERE t <> '' AND classification IS NOT NULL
  AND CAST(classification AS VARCHAR) NOT IN ('nan', '-nan')
"""

# Every distinct submission with its white space cleaned.
NORMALIZE_TEXT_SQL = f"""
SELECT DISTINCT text_id, {_clean("text")} AS text FROM submitted_texts
"""

# Submissions that are non-empty once cleaned.
DROP_EMPTY_TEXT_SQL = f"""
SELECT DISTINCT text_id, {_clean("text")} AS text FROM submitted_texts
WHERE {_clean("text")} <> ''
"""

# One row per exact text of the primary corpus: the row with the smallest line_no.
DEDUP_FIRST_SQL = f"""
SELECT line_no, text, label, category, source FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY line_no) AS rn
    FROM ({LOAD_LABELED_SQL}))
WHERE rn = 1
"""

# The first 20 rows of each label of the primary corpus.
HEAD_PER_CLASS_SQL = f"""
SELECT line_no, text, label, category, source FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY line_no) AS rn
    FROM ({LOAD_LABELED_SQL}))
WHERE rn <= 20
"""

# Rows per label name of the primary corpus, both classes always present.
CLASS_BALANCE_SQL = f"""
SELECT g.pos, g.label_name, CAST(count(c.label) AS BIGINT) AS n
FROM (VALUES (1, 'Not Dark Pattern', 0), (2, 'Dark Pattern', 1)) AS g(pos, label_name, label)
LEFT JOIN ({LOAD_LABELED_SQL}) AS c ON c.label = g.label
GROUP BY g.pos, g.label_name
"""

# The three binary sources in precedence order.
_BINARY_UNION = f"""
SELECT 1 AS rk, line_no, text, label, category, source FROM ({LOAD_LABELED_SQL})
UNION ALL
SELECT 2, line_no, text, label, category, source FROM ({LOAD_POSITIVES_SQL})
UNION ALL
SELECT 3, line_no, text, label, category, source FROM ({LOAD_CLASSIFIED_SQL})
"""

# Merged binary sources, one row per exact text, the first row's fields plus the
# sorted distinct sources.
DEDUP_PROVENANCE_SQL = f"""
WITH u AS ({_BINARY_UNION}),
first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY rk, line_no) AS rn
                   FROM u) WHERE rn = 1),
hist AS (
    SELECT text, string_agg(DISTINCT source, '; ' ORDER BY source) AS sources,
           CAST(count(*) AS BIGINT) AS n_rows
    FROM u GROUP BY text)
SELECT f.text, f.line_no, f.label, f.category, h.sources AS source, h.n_rows
FROM first f JOIN hist h USING (text)
"""

# The expanded binary corpus: as above, with the first row's line number.
EXPANDED_CORPUS_SQL = f"""
SELECT text, label, category, source, line_no AS first_line_no FROM ({DEDUP_PROVENANCE_SQL})
"""

# Row counts per label and per source list of the expanded corpus.
VALUE_COUNTS_SQL = f"""
WITH e AS ({EXPANDED_CORPUS_SQL})
SELECT 'label' AS "column", CAST(label AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM e WHERE label IS NOT NULL GROUP BY label
UNION ALL
SELECT 'source', source, CAST(count(*) AS BIGINT) FROM e WHERE source IS NOT NULL GROUP BY source
"""

# Category sources in precedence order, absent columns null; first row per text.
CATEGORY_CORPUS_SQL = f"""
WITH u AS (
    SELECT 1 AS rk, line_no, text, label, category, source, CAST(NULL AS VARCHAR) AS pattern_type,
           CAST(NULL AS VARCHAR) AS page_location, CAST(NULL AS VARCHAR) AS deceptive_flag
    FROM ({LOAD_CATEGORIZED_SQL})
    UNION ALL
    SELECT 2, line_no, text, label, category, source, pattern_type, page_location, deceptive_flag
    FROM ({LOAD_POSITIVES_SQL})
    UNION ALL
    SELECT 3, line_no, text, label, category, source, pattern_type, page_location, deceptive_flag
    FROM ({LOAD_ANNOTATED_SQL}))
SELECT text, label, category, source, pattern_type, page_location, deceptive_flag,
       line_no AS first_line_no
FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY rk, line_no) AS rn FROM u)
WHERE rn = 1
"""

# Positive category rows, filtered after the dedup.
POSITIVE_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_CORPUS_SQL})
WHERE label = 1 AND category <> 'Not Dark Pattern'
"""

# Rows per category of the category corpus, all rows and positive rows only.
CATEGORY_COUNTS_SQL = f"""
WITH c AS ({CATEGORY_CORPUS_SQL})
SELECT 'all' AS scope, category, CAST(count(*) AS BIGINT) AS n FROM c GROUP BY category
UNION ALL
SELECT 'dark', category, CAST(count(*) AS BIGINT) FROM c
WHERE label = 1 AND category <> 'Not Dark Pattern' GROUP BY category
"""

# Total cells, missing cells and percent missing of each raw binary export:
# a cell is missing when null, NaN, empty or one of the null-like tokens.
MISSING_CELLS_SQL = """
WITH tokens(tok) AS (
    VALUES ('NA'), ('N/A'), ('n/a'), ('null'), ('NULL'), ('None'), ('NaN'), ('nan'),
           ('<NA>'), ('#N/A'), ('')
),
labeled AS (
    SELECT 'labeled_texts' AS source, COUNT(*) * 3 AS cells,
           SUM((text IS NULL OR text IN (SELECT tok FROM tokens))::INT
             + (label IS NULL OR label IN (SELECT tok FROM tokens))::INT
             + (pattern_category IS NULL OR pattern_category IN (SELECT tok FROM tokens))::INT)
               AS missing
    FROM labeled_texts
),
deceptive AS (
    SELECT 'deceptive_strings' AS source, COUNT(*) * 5 AS cells,
           SUM((pattern_string IS NULL OR pattern_string IN (SELECT tok FROM tokens))::INT
             + (pattern_category IS NULL OR pattern_category IN (SELECT tok FROM tokens))::INT
             + (pattern_type IS NULL OR pattern_type IN (SELECT tok FROM tokens))::INT
             + (where_in_website IS NULL OR where_in_website IN (SELECT tok FROM tokens))::INT
             + (deceptive IS NULL OR deceptive IN (SELECT tok FROM tokens))::INT) AS missing
    FROM deceptive_strings
),
classified AS (
    SELECT 'classified_strings' AS source, COUNT(*) * 2 AS cells,
           SUM((pattern_string IS NULL OR pattern_string IN (SELECT tok FROM tokens))::INT
             + (classification IS NULL
                OR CAST(classification AS VARCHAR) IN ('nan', '-nan'))::INT) AS missing
    FROM classified_strings
),
all_sources AS (
    SELECT * FROM labeled UNION ALL SELECT * FROM deceptive UNION ALL SELECT * FROM classified
)
SELECT source, CAST(cells AS BIGINT) AS cells, CAST(COALESCE(missing, 0) AS BIGINT) AS missing,
       CASE WHEN cells = 0 THEN 0.0 ELSE 100.0 * COALESCE(missing, 0) / cells END AS pct
FROM all_sources
"""

# Words per primary-corpus text labelled 0 or 1 (its cleaned text is never empty).
_WORDS = f"""
SELECT label, len(string_split(text, ' ')) AS words
FROM ({LOAD_LABELED_SQL}) WHERE label IN (0, 1)
"""

# 30 equal-width bins over the shared word-count range, both labels, zero bins included.
LENGTH_HISTOGRAM_SQL = f"""
WITH w AS ({_WORDS}),
r AS (SELECT CAST(min(words) AS DOUBLE) AS lo, CAST(max(words) AS DOUBLE) AS hi,
             (CAST(max(words) AS DOUBLE) - CAST(min(words) AS DOUBLE)) / 30 AS width FROM w),
b AS (SELECT w.label,
             CAST(CASE WHEN r.hi = r.lo THEN 1
                       ELSE least(floor((w.words - r.lo) / r.width) + 1, 30) END AS INTEGER) AS bin
      FROM w CROSS JOIN r),
grid AS (SELECT l.label, CAST(g.bin AS INTEGER) AS bin
         FROM (VALUES (0), (1)) AS l(label) CROSS JOIN range(1, 31) AS g(bin))
SELECT grid.label, grid.bin, r.lo + (grid.bin - 1) * r.width AS bin_lo,
       r.lo + grid.bin * r.width AS bin_hi, CAST(count(b.label) AS BIGINT) AS n
FROM grid CROSS JOIN r LEFT JOIN b ON b.label = grid.label AND b.bin = grid.bin
GROUP BY grid.label, grid.bin, r.lo, r.width
"""

# The 98th percentile of words per text (linear interpolation) and the display cutoff.
LENGTH_CUTOFF_SQL = f"""
SELECT CAST(quantile_cont(words, 0.98) AS DOUBLE) AS p98,
       CAST(least(60, quantile_cont(words, 0.98)) AS DOUBLE) AS cutoff
FROM ({_WORDS})
"""

# Usable rows of each binary source and the unique texts after merging.
SOURCE_CONTRIBUTION_SQL = f"""
SELECT 1 AS pos, 'labeled_texts' AS source, CAST(count(*) AS BIGINT) AS n FROM ({LOAD_LABELED_SQL})
UNION ALL SELECT 2, 'deceptive_strings', CAST(count(*) AS BIGINT) FROM ({LOAD_POSITIVES_SQL})
UNION ALL SELECT 3, 'classified_strings', CAST(count(*) AS BIGINT) FROM ({LOAD_CLASSIFIED_SQL})
UNION ALL SELECT 4, 'expanded_unique', CAST(count(*) AS BIGINT) FROM ({EXPANDED_CORPUS_SQL})
"""

# The 20 most frequent simple words of positive rows; ties to the word seen first.
TOP_WORDS_SQL = f"""
WITH t AS (
    SELECT line_no, regexp_extract_all(lower(text), '[a-z][a-z'']*') AS ws
    FROM ({LOAD_LABELED_SQL}) WHERE label = 1),
w AS (SELECT line_no, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM t),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS n, min(line_no) AS first_line
      FROM w WHERE length(word) >= 3
        AND word NOT IN ('and', 'are', 'for', 'from', 'our', 'the', 'this', 'with', 'you', 'your')
      GROUP BY word),
f AS (SELECT c.word, c.n, min(w.pos) AS first_pos
      FROM c JOIN w ON w.word = c.word AND w.line_no = c.first_line GROUP BY c.word, c.n,
      c.first_line)
SELECT CAST(row_number() OVER (ORDER BY f.n DESC, c.first_line, f.first_pos) AS INTEGER) AS rank,
       f.word, f.n
FROM f JOIN c USING (word)
QUALIFY rank <= 20
"""


def _re2(pattern: str) -> str:
    """A rule pattern for RE2 inside a SQL literal: any case, Unicode digits."""
    return ("(?i)" + pattern.replace(r"\d", r"\p{Nd}")).replace("'", "''")


def _found(pattern: str) -> str:
    return f"regexp_matches(t, '{_re2(pattern)}')"

# Short or context-free fragments; guarded.
_WORD_COUNT = "len(string_split(t, ' '))"

# Check of the expanded binary corpus: the first failing check, and the counts behind it.
VALIDATE_BINARY_SQL = f"""
WITH c AS (
    SELECT CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE text IS NULL OR text = '') AS BIGINT) AS n_empty,
           CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_label_0,
           CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_label_1,
           CAST(count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS BIGINT)
               AS n_other_label
    FROM ({EXPANDED_CORPUS_SQL})),
f AS (
    SELECT *, CASE WHEN n_empty > 0 THEN 'empty_text'
                   WHEN NOT (n_label_0 > 0 AND n_label_1 > 0 AND n_other_label = 0) THEN 'labels'
              END AS failure
    FROM c)
SELECT failure IS NULL AS passed, failure, n_rows, n_empty, n_label_0, n_label_1, n_other_label
FROM f
"""

# Check of the category training corpus.
VALIDATE_CATEGORY_SQL = f"""
WITH c AS (
    SELECT CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(*) FILTER (WHERE text IS NULL OR text = '') AS BIGINT) AS n_empty_text,
           CAST(count(*) FILTER (WHERE category IS NULL OR category = '') AS BIGINT)
               AS n_empty_category,
           CAST(count(DISTINCT category) FILTER (WHERE category <> '') AS BIGINT) AS n_categories
    FROM ({POSITIVE_CATEGORIES_SQL})),
f AS (
    SELECT *, CASE WHEN n_empty_text > 0 THEN 'empty_text'
                   WHEN n_empty_category > 0 THEN 'empty_category'
                   WHEN n_categories < 2 THEN 'too_few_categories' END AS failure
    FROM c)
SELECT failure IS NULL AS passed, failure, n_rows, n_empty_text, n_empty_category, n_categories
FROM f
"""

# Primary rows labelled 0 or 1, ranked within their label by the seeded md5 order.
_SEEDED_RANK = f"""
SELECT line_no, label,
       row_number() OVER (PARTITION BY label
                          ORDER BY md5('42:' || CAST(line_no AS VARCHAR)), line_no) - 1 AS rk
FROM ({LOAD_LABELED_SQL}) WHERE label IN (0, 1)
"""

# Seeded 80/20 split: ceil(n / 5) test rows shared among labels by largest remainder
# (remainder ties to the smaller label); the first rows of each label's order are test rows.
STRATIFIED_SPLIT_SQL = f"""
WITH r AS ({_SEEDED_RANK}),
cc AS (SELECT label, count(*) AS n, count(*) // 5 AS base, count(*) % 5 AS rem FROM r GROUP BY label),
extra AS (SELECT ((SELECT sum(n) FROM cc) + 4) // 5 - (SELECT sum(base) FROM cc) AS k),
quota AS (
    SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT k FROM extra)
                              THEN 1 ELSE 0 END AS q
    FROM cc)
SELECT r.line_no, r.label, CASE WHEN r.rk < quota.q THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota USING (label)
"""

# Five label-balanced folds: each label's seeded order dealt round-robin.
STRATIFIED_FOLDS_SQL = f"""
SELECT line_no, label, CAST(rk % 5 AS INTEGER) AS fold FROM ({_SEEDED_RANK})
"""
