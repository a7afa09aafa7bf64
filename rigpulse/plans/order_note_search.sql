WITH n AS (
  SELECT order_id, notes, regexp_extract_all(lower(notes), '[\p{L}\p{Nd}]+') AS w
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY revision DESC) AS rn FROM maintenance_orders)
  WHERE rn = 1 AND status = 'CLOSED' AND len(w) > 0
), q AS (
  SELECT problem, unnest(list_distinct(regexp_extract_all(lower(problem), '[\p{L}\p{Nd}]+'))) AS word
  FROM (VALUES ('bearing vibration after coupling alignment'), ('seal and flange gasket leaking'), ('thermal scan of actuator'),
    ('Dichtung undicht'), ('łożyska')) p(problem)
), f AS (SELECT order_id, len(w) AS l, unnest(w) AS word FROM n), c AS (SELECT order_id, l, word, count(*) AS f FROM f GROUP BY ALL),
h AS (SELECT word, count(*) AS n FROM c GROUP BY 1), t AS (SELECT count(*) AS total, avg(len(w)) AS mean FROM n),
s AS (
  SELECT problem, order_id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * l / mean)), 6) AS score
  FROM q JOIN c USING (word) JOIN h USING (word), t GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY problem ORDER BY score DESC, order_id) AS rank FROM s WHERE score > 0)
SELECT problem, rank, order_id, score, notes FROM r JOIN n USING (order_id) WHERE rank <= 10
