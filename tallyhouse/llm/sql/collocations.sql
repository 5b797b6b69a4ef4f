WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS split(piece)
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT lang, words, unnest([1, 2, 3]) AS size FROM pieces)
    )
    GROUP BY lang, words
    HAVING count(*) >= 10
),
cuts AS (
    SELECT c.lang, c.words, c.a, head.f AS l, rest.f AS r,
        (1000000 * c.a::HUGEINT * c.a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut FROM counts) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
),
inner_phrases AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM counts WHERE len(words) = 3
),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts c
    WHERE NOT EXISTS (
        SELECT 1 FROM inner_phrases i
        WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.a
    )
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
