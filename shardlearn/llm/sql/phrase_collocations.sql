WITH texts AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM texts
), openings AS (
    SELECT lang, unnest([words[place:place + 2] FOR place IN range(1, len(words) + 1)]) AS words FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[1:width] FOR width IN range(1, len(words) + 1)]) AS words FROM openings)
    GROUP BY ALL
    HAVING f >= 10
), nested AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM counts WHERE len(words) = 3
), cuts AS (
    SELECT own.lang, own.words, own.f AS a, unnest(range(1, len(own.words))) AS k
    FROM counts own
    ANTI JOIN nested ON nested.lang = own.lang AND nested.words = own.words AND 100 * nested.f >= 50 * own.f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000 * a::HUGEINT * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1:k]
    JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
