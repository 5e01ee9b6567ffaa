-- Split every row of a mart month into control and test by the older nine-column design.
-- Parameters: month (its first day), share (the control fraction) and salt.
--
-- No window sees a whole stratum. Rows are ranked inside blocks of the hash range, and each
-- block learns from a table of block sizes how many rows come before it.
WITH units AS (
    SELECT
        subs_id,
        concat_ws(
            '|',
            coalesce(string(active_ind), 'MISSING'),
            coalesce(status, 'MISSING'),
            coalesce(cust_level, 'MISSING'),
            coalesce(region, 'MISSING'),
            coalesce(periodicity, 'MISSING'),
            coalesce(string(flag_4g), 'MISSING'),
            coalesce(string(flag_abonka), 'MISSING'),
            -- The design's bands of tenure and of days without payment.
            CASE
                WHEN lifetime_total <= 30 THEN '0-30d'
                WHEN lifetime_total <= 90 THEN '31-90d'
                WHEN lifetime_total <= 180 THEN '91-180d'
                WHEN lifetime_total <= 365 THEN '181-365d'
                WHEN lifetime_total <= 730 THEN '1-2y'
                ELSE '2y+'
            END,
            CASE
                WHEN days_without_payment = 0 THEN '0d'
                WHEN days_without_payment <= 3 THEN '1-3d'
                WHEN days_without_payment <= 7 THEN '4-7d'
                WHEN days_without_payment <= 15 THEN '8-15d'
                WHEN days_without_payment <= 30 THEN '16-30d'
                ELSE '30d+'
            END
        ) AS strata_key,
        count(*) AS copies
    FROM monthly_mart
    WHERE dt = CAST(:month AS DATE)
    GROUP BY ALL
),

hashed AS (
    SELECT *, left(digest, 3) AS block
    FROM (
        SELECT
            *,
            left(md5(concat(coalesce(string(subs_id), 'MISSING'), '|', :salt)), 16) AS digest
        FROM units
    )
),

blocks AS (
    SELECT strata_key, block, sum(copies) AS block_rows
    FROM hashed
    GROUP BY ALL
),

strata AS (
    SELECT strata_key, sum(block_rows) AS n
    FROM blocks
    GROUP BY ALL
),

-- Up to 255 keys, picked by hash, cut the order of all keys into ranges of similar length.
key_cuts AS (
    SELECT sort_array(collect_list(strata_key))
    FROM (SELECT strata_key FROM strata ORDER BY xxhash64(strata_key), strata_key LIMIT 255)
),

ranged_strata AS (
    SELECT
        strata_key,
        n,
        array_position(sort_array(array_append((TABLE key_cuts), strata_key)), strata_key)
            AS key_range
    FROM strata
),

-- Strata of equal size have equal remainders, so spare places are dealt to whole classes of one
-- size and key range. N rows form at most sqrt(512 N) classes, which bounds the windows over them.
size_classes AS (
    SELECT n, key_range, count(*) AS members, n * CAST(:share AS DOUBLE) AS fair_share
    FROM ranged_strata
    GROUP BY n, key_range
),

class_places AS (
    SELECT
        n,
        key_range,
        floor(fair_share) AS base_quota,
        bigint(rint(sum(n * members) OVER () * CAST(:share AS DOUBLE)))
            - sum(floor(fair_share) * members) OVER ()
            - sum(members) OVER (ORDER BY fair_share % 1 DESC, n DESC, key_range) + members AS spare
    FROM size_classes
),

quotas AS (
    SELECT
        strata_key,
        base_quota + int(place <= spare) AS quota
    FROM (
        SELECT *, row_number() OVER (PARTITION BY n, key_range ORDER BY strata_key) AS place
        FROM ranged_strata
    )
    JOIN class_places USING (n, key_range)
),

block_places AS (
    SELECT
        strata_key,
        block,
        quota + block_rows
            - sum(block_rows) OVER (PARTITION BY strata_key ORDER BY block) AS places
    FROM blocks
    JOIN quotas USING (strata_key)
),

placed AS (
    SELECT
        subs_id,
        strata_key,
        digest,
        copies,
        places + copies - sum(copies) OVER (
            PARTITION BY strata_key, block ORDER BY digest, subs_id
        ) AS places_left
    FROM hashed
    JOIN block_places USING (strata_key, block)
),

-- Repeated rows are restored in chunks, so that a much repeated id is spread over many tasks.
chunks AS (
    SELECT *, explode(sequence(1L, copies, 10000L)) AS first_copy
    FROM placed
    DISTRIBUTE BY subs_id, first_copy
)

SELECT
    subs_id,
    CAST(conv(digest, 16, 10) AS DECIMAL(20, 0)) AS split_hash,
    strata_key,
    IF(copy_no <= places_left, 'control', 'test') AS experiment_group
FROM chunks
LATERAL VIEW explode(sequence(first_copy, least(copies, first_copy + 9999))) AS copy_no
