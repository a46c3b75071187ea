-- uses: fan_seats
WITH slots AS (
    SELECT showid AS show_id, read_number(performances.position) AS slot, songid, trans_mark FROM performances
    WHERE songid <> '' AND slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY showid, slot ORDER BY songid, trans_mark) = 1
),
pairs AS (
    SELECT earlier.show_id, earlier.slot, earlier.songid AS from_song_id,
        arg_min(later.songid, later.slot) AS to_song_id,
        transition_of(earlier.trans_mark) AS transition
    FROM slots earlier JOIN slots later ON earlier.show_id = later.show_id AND earlier.slot < later.slot
    GROUP BY ALL
)
SELECT from_song_id, to_song_id, transition, count(DISTINCT (show_id, slot)) AS times,
    count(DISTINCT distinct_id) AS fans
FROM pairs LEFT JOIN fan_seats USING (show_id)
GROUP BY ALL
