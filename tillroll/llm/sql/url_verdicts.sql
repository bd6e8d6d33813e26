WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
sites(verdict, site, folder) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
keywords(word) AS (
    SELECT unnest(string_split('ads adserver adult porn xxx bets betting casino poker pills viagra warez spam', ' '))),
judged AS (
    SELECT *,
           (SELECT max({'length': length(site || folder), 'verdict': verdict, 'rule': site || folder}) FROM sites
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, folder)) AS by_site,
           (SELECT max({'length': length(word), 'rule': '*^' || word || '^*'}) FROM keywords
            WHERE list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)) AS by_word
    FROM urls)
SELECT page_id, host, path, by_site.rule AS rule,
       coalesce(by_site.verdict, if(by_word IS NULL, 'allow', 'block')) AS verdict,
       coalesce(by_site.rule, by_word.rule) AS decided_by
FROM judged
