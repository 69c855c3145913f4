-- Runs of equal snapshots of each listing.
WITH once AS (SELECT DISTINCT * FROM listings),
states AS (
    SELECT listing_id, scraped_at, price, number_of_reviews,
           md5(to_json((SELECT x FROM (SELECT * EXCLUDE (scraped_at) FROM (SELECT once.*)) x))::VARCHAR) AS state
    FROM once
),
marked AS (
    SELECT *, CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 1 ELSE 0 END AS begins
    FROM states WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS version FROM marked),
versions AS (
    SELECT listing_id, version, min(scraped_at) AS valid_from, count(*) AS n_snapshots,
           arg_min(struct_pack(p := price, n := number_of_reviews), scraped_at) AS first
    FROM numbered GROUP BY listing_id, version
)
SELECT listing_id, CAST(version AS BIGINT) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to, n_snapshots,
       first.p AS price, first.n AS number_of_reviews
FROM versions
