"""DuckDB SQL reference implementations of the exact deduplication queries, using one row per window."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, md5(string_agg(word, ' ') OVER ahead), NULL) AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS late FROM windows),
covered AS (SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 2], ' ')
                                  FOR place IN generate_series(1, greatest(len(words) - 2, sign(len(words))))]) AS own
    FROM split),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner FROM shingles one JOIN shingles other USING (shingle)
    GROUP BY one.doc_id, partner, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reached (doc_id, member) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member)
SELECT doc_id, len(own) AS n_shingles, min(member) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""
