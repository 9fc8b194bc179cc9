-- What five text filters do in each of their 120 orders, followed document by document (DuckDB dialect).
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
faults AS (
  SELECT doc_id, part,
    [len(words) < 50,
     100 * len(list_distinct(words)) < 65 * len(words),
     100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
     regexp_matches(text, '[#$%&*|]'),
     doc_id > min(doc_id) OVER (PARTITION BY text)] AS fails
  FROM texts),
marked AS (
  SELECT f.*, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad
  FROM faults f LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (
  SELECT filter_order, step, ascii(filter_order[step]) - 64 AS own,
    [ascii(filter_order[i]) - 64 FOR i IN range(1, step)] AS earlier
  FROM orders, range(1, 6) AS r(step)),
followed AS (
  SELECT part, filter_order, step, own, good, bad, fails[own] AS failing,
    len([i FOR i IN earlier IF fails[i]]) > 0 AS gone, len([x FOR x IN fails IF x]) AS faults
  FROM marked, steps),
counted AS (
  SELECT part, filter_order, step::INT AS step, own,
    count(*) FILTER (NOT gone AND NOT failing) AS kept,
    count(*) FILTER (NOT gone AND failing) AS removed,
    count(*) FILTER (gone AND failing) AS redundant,
    count(*) FILTER (failing AND faults = 1) AS unique_fails,
    count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
    count(*) FILTER (NOT gone AND failing AND bad) AS toxic_lost
  FROM followed GROUP BY ALL)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own)::BIGINT AS shapley FROM counted
