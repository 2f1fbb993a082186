SELECT nullif(split_part(CASE WHEN position('utm_source=' IN url) > 0 THEN substr(url, position('utm_source=' IN url) + 11) END, '&', 1), '') AS param_value,
  count(*) AS n_pages
FROM pages GROUP BY 1
