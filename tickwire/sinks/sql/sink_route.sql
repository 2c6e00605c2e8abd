WITH parts AS (
    SELECT app_id, unnest(regexp_extract(coalesce(url, ''), '^([A-Za-z]+)://([A-Za-z0-9.-]+)(:[0-9]+)?([/?]\S*)?$',
                                         ['scheme', 'host', 'digits', 'rest']))
    FROM sink_settings
), ported AS (
    SELECT *, CASE WHEN digits != '' THEN try_cast(digits[2:] AS INT)
                   WHEN scheme = 'http' THEN 80 WHEN scheme = 'https' THEN 443 END AS port
    FROM parts
), usable AS (
    SELECT app_id, CASE WHEN scheme IN ('http', 'https') THEN 'http' ELSE 'tcp' END AS transport, host, port,
           CASE transport WHEN 'http' THEN regexp_replace(split_part(rest, '#', 1), '^/?', '/') END AS target
    FROM ported WHERE port BETWEEN 1 AND 65535
)
SELECT app_id, coalesce(transport, 'none') AS transport, host, port, target
FROM sink_settings LEFT JOIN usable USING (app_id)
