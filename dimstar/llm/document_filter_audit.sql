WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda word: word <> '') AS words
    FROM documents
), judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           {
               'A': len(words) < 200,
               'B': 100 * len(list_distinct(words)) < 50 * len(words),
               'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
               'D': regexp_matches(text, '[#$%&*|]'),
               'E': coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), false)
           } AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), failures AS (
    SELECT part, good, toxic,
           concat_ws('', if(fails.A, 'A', NULL), if(fails.B, 'B', NULL), if(fails.C, 'C', NULL), if(fails.D, 'D', NULL), if(fails.E, 'E', NULL)) AS failed
    FROM judged
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) AS r(step)
), fates AS (
    SELECT *, contains(failed, letter) AS fails_it, earlier <> '' AND regexp_matches(failed, '[' || earlier || '_]') AS gone
    FROM failures, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT fails_it) AS kept,
           count(*) FILTER (NOT gone AND fails_it) AS removed,
           count(*) FILTER (gone AND fails_it) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails_it AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails_it AND toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
