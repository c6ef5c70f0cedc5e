"""DuckDB reference SQL for the corpus queries that can be expressed in SQL. Intended for validating small samples."""

WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WORDS_EXPR = f"regexp_extract_all(coalesce(text, ''), '{WORD_CHAR_PATTERN}+')"

ARCHIVED_RECORDS = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages),
referred AS (
  SELECT *, CASE WHEN payload_bytes >= 100
                 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
  FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE lowered AS (
  SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
worded AS (SELECT doc_id, {WORDS_EXPR} AS words FROM lowered),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
  SELECT DISTINCT doc_id, concat_ws(
    ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
  FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)),
reach(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

BASE_QUALITY = f"""
WITH worded AS (
  SELECT doc_id, coalesce(text, '') AS whole, {WORDS_EXPR} AS words,
         list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '{WORD_CHAR_PATTERN}')) AS lines
  FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
  SELECT doc_id, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS three
  FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
recurring AS (SELECT doc_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
  SELECT doc_id, count(DISTINCT word) AS n
  FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM recurring) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(regexp_extract_all(whole, '{WORD_CHAR_PATTERN}')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding IF isfinite(x)] AS vector FROM embeddings
  WHERE len(vector) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
