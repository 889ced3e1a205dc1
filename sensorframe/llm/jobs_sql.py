"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _ngrams_sql(width: str) -> str:
    """Build a SQL expression listing the n-grams of ``words`` of the given width as strings."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"[array_to_string(words[i : i + {width} - 1], ' ') FOR i IN {starts}]"


FORMATTED_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
logged AS (
    SELECT conv_id,
           list('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10)
                ORDER BY turn NULLS LAST, role, text) AS turns,
           bool_or(regexp_matches(role || ' ' || text, '<[|]im_(start|end)[|]>')) AS spells_marker
    FROM turns GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, len(turns) AS n_turns, count(*) AS n_copies,
       array_to_string(turns, '') AS text, bool_or(spells_marker) AS spells_marker
FROM logged ANTI JOIN logged AS longer
  ON len(longer.turns) > len(logged.turns) AND longer.turns[1 : len(logged.turns)] = logged.turns
GROUP BY turns
"""

QUALITY_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '{_WORD_PATTERN}') AS words
    FROM documents
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (
        SELECT * FROM (
            SELECT doc_id, unnest({_ngrams_sql("8")}) AS content,
                   unnest(range(len(words) - 7)) AS start
            FROM texts
        ) QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
    ), range(8) AS steps(step) GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(lower(line), '{_WORD_PATTERN}') AS normal FROM (
        SELECT doc_id, source, md5(whole) AS text_id, unnest(string_split(whole, chr(10))) AS line
        FROM texts
    ) WHERE len(normal) > 0
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (frequent) AS n_lines, sum(len(normal)) FILTER (frequent) AS n_removed
    FROM (
        SELECT *, count(DISTINCT text_id) OVER (PARTITION BY source, normal)
            > greatest(5, 0.005 * count(DISTINCT text_id) OVER (PARTITION BY source)) AS frequent
        FROM lines
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(n_removed, 0) <= n_words AS kept,
       coalesce(n_lines, 0) AS n_removed_lines, coalesce(n_removed, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
"""

_ALNUM_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALNUM_WORDS_SQL} AS words FROM documents),
wanted AS (
    SELECT item_id::VARCHAR AS item_id, width, unnest({_ngrams_sql("width")}) AS content
    FROM (SELECT item_id, {_ALNUM_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark)
    WHERE width > 0
),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(start, start + width))))) AS hit,
           list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, unnest({_ngrams_sql("width")}) AS content,
               unnest(range(len(words) - width + 1)) AS start
        FROM texts, (SELECT DISTINCT width FROM wanted)
    ) JOIN wanted USING (content) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct({_ngrams_sql("greatest(1, least(len(words), 5))")}) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents)
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM entries AS one JOIN entries AS other USING (shingle) WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT links.doc_id, other FROM links JOIN reached ON partner = reached.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT lang, unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, width, phrase, count(*) AS f FROM (
        SELECT lang, width, unnest({_ngrams_sql("width")}) AS phrase
        FROM pieces, range(1, 5) AS widths(width)
    ) GROUP BY ALL
),
candidates AS (
    SELECT lang, width, phrase, string_split(phrase, ' ') AS words, f AS a
    FROM counts WHERE width > 1 AND f >= 30
),
held AS (
    SELECT lang, unnest({_ngrams_sql("shorter")}) AS phrase, a AS longer
    FROM candidates, range(2, 4) AS widths(shorter) WHERE shorter < width
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, width)) AS k FROM candidates) AS cuts
    JOIN counts AS head ON (head.lang, head.phrase) = (cuts.lang, array_to_string(words[:k], ' '))
    JOIN counts AS tail
      ON (tail.lang, tail.phrase) = (cuts.lang, array_to_string(words[k + 1:], ' '))
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
),
kept AS (
    FROM weakest ANTI JOIN held
      ON held.lang = weakest.lang AND held.phrase = weakest.phrase AND 100 * longer >= 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE width = 1 GROUP BY lang)
USING (lang) QUALIFY rank <= 2000
"""

FILTER_INTERACTIONS = f"""
WITH judged AS (
    SELECT coalesce(lang, '') AS part, quality, toxic, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '{_WORD_PATTERN}') AS words,
           [if(len(words) < 200, 'A', NULL),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', NULL),
            if(regexp_matches(whole, '[#$%&*|]'), 'D', NULL),
            if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', NULL)] AS verdicts
    FROM documents LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE list_unique(filters) = 5
),
fates AS (
    SELECT part, quality, toxic, filters, step, list_unique(verdicts) AS n_failed,
           list_has_any(verdicts, filters[:step - 1]) AS is_gone,
           list_has_any(verdicts, [filters[step]]) AS fails, fails AND NOT is_gone AS goes
    FROM judged, orders, range(1, 6) AS steps(step)
)
SELECT part, array_to_string(filters, '') AS filter_order, step::INTEGER AS step,
       count(*) FILTER (NOT is_gone AND NOT fails) AS kept, count(*) FILTER (goes) AS removed,
       count(*) FILTER (fails AND is_gone) AS redundant,
       count(*) FILTER (fails AND n_failed = 1) AS unique_fails,
       count(*) FILTER (goes AND quality = 1) AS good_lost,
       count(*) FILTER (goes AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filters[step]))::BIGINT AS shapley
FROM fates GROUP BY part, filters, step
"""
