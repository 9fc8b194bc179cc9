-- What sets the sources of each language apart, counted term by term (DuckDB dialect).
WITH texts AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents),
seen AS (SELECT doc, lang, source, unnest(terms) AS term FROM texts),
vocabulary AS (
  SELECT lang, term, count(*)::HUGEINT AS lang_n FROM seen GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(lang_n) AS lang_total FROM vocabulary GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM texts),
cells AS (
  SELECT g.lang, g.source, w.term, w.lang_n, count(s.term)::HUGEINT AS n
  FROM groups g JOIN vocabulary w USING (lang) LEFT JOIN seen s ON s.lang = g.lang AND s.source = g.source AND s.term = w.term
  GROUP BY ALL),
shares AS (
  SELECT lang, source, term, n,
    1 + 1000000000 * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + v) AS p,
    1 + 1000000000 * (lang_n + 1) // (lang_total + v) AS q
  FROM cells JOIN langs USING (lang)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (FROM pairs UNION ALL FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
