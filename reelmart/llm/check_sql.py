"""Reference implementations of the corpus jobs in DuckDB SQL, run against the ``documents`` view."""

_TOKENIZED_DOCS = r"""
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

REPEATED_PASSAGES = f"""
    WITH worded AS ({_TOKENIZED_DOCS}),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35
    ),
    repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(rest, '')) AS kept_sha256
    FROM worded LEFT JOIN kept USING (doc_id)
"""

BASIC_QUALITY_MEASURES = rf"""
    WITH worded AS ({_TOKENIZED_DOCS}),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
    phrases AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeated AS (SELECT doc_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
    inside AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeated),
    counted AS (SELECT doc_id, count(*) AS covered FROM inside GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM worded
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN counted USING (doc_id)
"""

BASE_LICENSE_PHRASES = r"""
    WITH worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded),
    found AS (
        SELECT doc_id, place, CASE word || ' ' || lead(word) OVER onward
            WHEN 'apache license' THEN 'apache' WHEN 'cc by' THEN 'cc-by' WHEN 'mit license' THEN 'mit'
            WHEN 'gnu general' THEN
                CASE WHEN lead(word, 2) OVER onward = 'public' AND lead(word, 3) OVER onward = 'license' THEN 'gpl' END
        END AS label
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM worded LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
