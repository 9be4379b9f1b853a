WITH f AS (SELECT DISTINCT Id, CreationDate, ArrivalDate, date_trunc('hour', CreationDate) AS s FROM comment_feed),
w AS (SELECT s, (SELECT min(ArrivalDate) FROM f WHERE CreationDate >= h.s + INTERVAL 2 HOUR) AS closes FROM (SELECT DISTINCT s FROM f) h)
SELECT s AS window_start, s + INTERVAL 1 HOUR AS window_end, count(*) AS n_comments FROM w JOIN f USING (s) WHERE ArrivalDate <= closes GROUP BY s
