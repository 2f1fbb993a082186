SELECT split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host,
  count(*) AS n_pages
FROM pages GROUP BY 1
