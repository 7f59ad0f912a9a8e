"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest
        FROM pages),
    linked AS (
        SELECT *, CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM linked"""

SUBSTRING_DEDUP = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
            len(words) AS n_words
        FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
        FROM words),
    starts AS (
        SELECT doc_id, word, place,
            place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY content) AS copied
        FROM windows),
    judged AS (
        SELECT *, bool_or(copied) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
        FROM starts)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""
