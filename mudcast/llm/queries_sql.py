"""Brute-force DuckDB SQL equivalents of the exact corpus jobs, used to validate them on small tables."""

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
# Base32 alphabet as defined in RFC 4648.
_BASE32_ALPHABET = f"'{ascii_uppercase}234567'"


def _ngrams_sql(from_clause: str, size: int | str) -> str:
    """Build SQL that lists each row's n-grams of ``size`` ``words`` as ``run``, with ``id`` and a 1-based ``start``."""
    return f"""
    SELECT id, size, start,
        string_agg(word, ' ') OVER (PARTITION BY serial ORDER BY start ROWS BETWEEN 0 PRECEDING AND size - 1 FOLLOWING)
            AS run
    FROM (
        SELECT id, row_number() OVER () AS serial, {size} AS size, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS start
        FROM {from_clause})
    QUALIFY start + size - 1 <= n_words"""


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS words FROM benchmark),
windows AS ({_ngrams_sql("items", "least(len(words), 10)")}),
runs AS ({_ngrams_sql("docs, (SELECT DISTINCT size AS width FROM windows)", "width")}),
hits AS (
    SELECT runs.id AS doc_id, windows.id AS item, unnest(range(runs.start, runs.start + runs.size)) AS place
    FROM runs JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [try_cast(floor(1024 * x::DOUBLE) AS BIGINT) FOR x IN embedding] AS steps FROM embeddings),
usable AS (FROM vectors WHERE list_count(steps) = len(steps)),
scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.steps, offered.steps)]), 0)::BIGINT AS score
    FROM usable asked JOIN usable offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

ARCHIVED_PAGES = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
held AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS holder
    FROM payloads)
SELECT page_id, payload_bytes,
    array_to_string([substr({_BASE32_ALPHABET}, ('0b' || bits[i:i + 4])::INT + 1, 1) FOR i IN range(1, 160, 5)], '')
        AS payload_digest,
    if(page_id = holder, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM held
"""

REPEATED_BYTES = f"""
WITH docs AS (SELECT doc_id, encode({_TEXT_SQL}) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
places AS (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM docs),
strings AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte,
        if(place + 199 <= n_bytes, md5_number(bytes[place:place + 199]), NULL) AS digest
    FROM places),
counted AS (SELECT *, count(digest) OVER (PARTITION BY digest) > 1 AS repeated FROM strings),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS removed FROM counted),
spans AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM docs LEFT JOIN spans USING (doc_id)
GROUP BY doc_id, n_bytes
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
runs(doc_id) AS ({_ngrams_sql("docs AS texts(id)", 13)}),
repeated AS (FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removals AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place, true AS removed FROM repeated),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM docs LEFT JOIN places USING (doc_id) LEFT JOIN removals USING (doc_id, place)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
runs(doc_id) AS ({_ngrams_sql("docs AS texts(id)", "least(len(words), 3)")}),
shingles AS (SELECT DISTINCT doc_id, run FROM runs),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (run) GROUP BY a, b),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, {_TEXT_SQL} AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(
            if(len(words) < 100, 'A', ''), if(100 * list_unique(words) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''), if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS fails
    FROM docs),
walked AS (
    SELECT *, contains(fails, filter_order[step]) AS failing,
        coalesce(list_min([n FOR n IN range(1, 6) IF contains(fails, filter_order[n])]), 6) AS leaves
    FROM (SELECT *, count(*) AS docs FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5),
counted AS (
    SELECT part, filter_order, step::INT AS step, sum(if(leaves > step, docs, 0))::BIGINT AS kept,
        sum(if(leaves = step, docs, 0))::BIGINT AS removed,
        sum(if(failing AND leaves < step, docs, 0))::BIGINT AS redundant,
        sum(if(fails = filter_order[step], docs, 0))::BIGINT AS unique_fails,
        sum(if(leaves = step AND good, docs, 0))::BIGINT AS good_lost,
        sum(if(leaves = step AND toxic, docs, 0))::BIGINT AS toxic_lost
    FROM walked GROUP BY part, filter_order, step)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""

TOP_COLLOCATIONS = rf"""
WITH clauses AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
starts AS (SELECT lang, unnest([words[start:start + 4] FOR start IN range(1, len(words) + 1)]) AS onward FROM clauses),
counts AS MATERIALIZED (
    SELECT lang, onward[:size] AS words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM starts, range(1, 6) sizes(size) WHERE size <= len(onward) GROUP BY lang, onward[:size] HAVING f >= 100),
candidates AS (FROM counts WHERE len(words) > 1),
free AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = own.lang AND len(longer.words) > len(own.words)
            AND longer.f >= own.f AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
cuts AS (
    SELECT free.lang, free.phrase, free.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM free JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
    JOIN counts head ON head.lang = free.lang AND head.words = free.words[:k]
    JOIN counts rest ON rest.lang = free.lang AND rest.words = free.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY free.lang, free.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM cuts QUALIFY rank <= 2000
"""
