SELECT split_part(CASE WHEN position('/' IN s) > 0 THEN substr(s, position('/' IN s) + 1)
                       WHEN position('?' IN s) > 0 THEN substr(s, position('?' IN s))
                       ELSE s END, '?', 1) AS path,
  count(*) AS n_pages
FROM (SELECT replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages) GROUP BY 1
