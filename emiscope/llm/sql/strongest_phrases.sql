-- Every phrase of up to four words counted in full, then scored, sifted and ranked.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS words
  FROM (SELECT lang, unnest(string_split_regex(
          translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n-\r]')) AS piece
        FROM documents)),
sized AS (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces),
placed AS (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM sized),
counts AS (
  SELECT lang, size, array_to_string(words[start:start + size - 1], ' ') AS phrase, count(*) AS n FROM placed GROUP BY ALL),
totals AS (SELECT lang, sum(n) AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND n >= 30),
cuts AS (
  SELECT c.lang, c.phrase, c.n AS a, c.k, x.n AS l, y.n AS r, CAST(2000000 AS HUGEINT) * c.n // (x.n + y.n) AS score
  FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) AS c
  JOIN counts AS x ON x.lang = c.lang AND x.phrase = array_to_string(c.words[1:k], ' ')
  JOIN counts AS y ON y.lang = c.lang AND y.phrase = array_to_string(c.words[k + 1:], ' ')),
weakest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
parts AS (
  SELECT lang, n, array_to_string(words[start:start + part - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, size - part + 2)) AS start
        FROM (SELECT *, unnest(range(2, size)) AS part FROM candidates))),
covers AS (SELECT lang, phrase, max(n) AS n FROM parts GROUP BY lang, phrase),
ranked AS (
  SELECT w.*, row_number() OVER (PARTITION BY w.lang ORDER BY score DESC, a DESC, w.phrase) AS rank
  FROM weakest AS w LEFT JOIN covers AS c ON c.lang = w.lang AND c.phrase = w.phrase
  WHERE c.n IS NULL OR 100 * c.n < 80 * w.a)
SELECT r.lang, r.rank, r.phrase, r.a, r.l, r.r, CAST(t.n AS BIGINT) AS n, CAST(r.score AS BIGINT) AS score
FROM ranked AS r JOIN totals AS t ON t.lang = r.lang
WHERE r.rank <= 2000
