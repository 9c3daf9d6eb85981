"""DuckDB reference SQL for the analytics queries. The tests compare each Spark query with its reference.

These brute-force queries are meant for small data: they self-join and sort entire groups, which the Spark jobs avoid.
"""

from __future__ import annotations

from trackmart.quality.sql import normalize_text_sql
from trackmart.star.sql import UTC_DATE, UTC_TIME, plays_sql


def _latest_items_sql(events: str) -> str:
    return f"""(SELECT * FROM {events} WHERE user_id IS NOT NULL AND session_id IS NOT NULL
                  AND item_in_session IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, session_id, item_in_session ORDER BY arrival_id DESC) = 1)"""


def _position_sql(partition_by: str, order_by: str) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INT) AS position"


_SESSION_WINDOW = "OVER (PARTITION BY user_id, session_id ORDER BY item_in_session)"

DAILY_TOP_SONGS_SQL = f"""
    SELECT play_date, {_position_sql("play_date", "plays DESC, artist, song")}, artist, song, plays, listeners
    FROM (SELECT {UTC_DATE} AS play_date, artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners
          FROM (SELECT DISTINCT user_id, session_id, ts, artist, song FROM {plays_sql("ts", "artist", "song")})
          GROUP BY 1, 2, 3)
    QUALIFY position <= 10"""

WEEKLY_ARTIST_CHART_SQL = f"""
    WITH ranked AS (
        SELECT *, {_position_sql("week_start", "plays DESC, artist_id")},
               plays / sum(plays) OVER (PARTITION BY week_start) AS share
        FROM (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, artist_id,
                     count(DISTINCT songplay_id) AS plays, count(DISTINCT user_id) AS listeners
              FROM stored_plays WHERE artist_id IS NOT NULL GROUP BY 1, 2))
    SELECT r.week_start, r.position, r.artist_id, name, r.plays, r.listeners, p.position AS previous_position, r.share
    FROM ranked r LEFT JOIN ranked p ON p.artist_id = r.artist_id AND p.week_start = r.week_start - 7
    LEFT JOIN stored_artists a ON a.artist_id = r.artist_id
    WHERE r.position <= 20"""

PLAYS_CALENDAR_CUBE_SQL = f"""
    SELECT CAST(grouping(weekday, hour, level) AS INT) AS rolled_up, weekday, hour, level, count(*) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM (SELECT *, CAST(isodow({UTC_TIME}) - 1 AS INT) AS weekday, CAST(hour({UTC_TIME}) AS INT) AS hour
          FROM {plays_sql("ts")})
    GROUP BY CUBE (weekday, hour, level) HAVING plays > 0"""

PLAYS_BY_RELEASE_DECADE_SQL = """
    SELECT CASE WHEN year > 0 THEN year // 10 * 10 ELSE 0 END AS decade, coalesce(gender, 'unknown') AS gender,
           coalesce(p.level, 'unknown') AS level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           CAST(sum(coalesce(duration, 0)) AS DECIMAL(20, 4)) AS seconds
    FROM (SELECT DISTINCT * FROM stored_plays) p LEFT JOIN stored_songs USING (song_id) LEFT JOIN stored_users
      USING (user_id)
    GROUP BY 1, 2, 3"""

TOP_ARTISTS_BY_LOCATION_SQL = f"""
    WITH located AS (SELECT * FROM {plays_sql("user_id")} WHERE location != '' AND artist != '')
    SELECT location, {_position_sql("location", "listeners DESC, artist")}, artist, listeners, listeners / users AS reach
    FROM (SELECT location, artist, count(DISTINCT user_id) AS listeners FROM located GROUP BY ALL)
    JOIN (SELECT location, count(DISTINCT user_id) AS users FROM located GROUP BY ALL) USING (location)
    QUALIFY position <= 3"""

SESSION_SUMMARY_SQL = f"""
    SELECT user_id, session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays, count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
           coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds,
           first(page ORDER BY item_in_session) AS entry_page, last(page ORDER BY item_in_session) AS exit_page
    FROM {_latest_items_sql("(FROM activity_log WHERE ts IS NOT NULL)")} GROUP BY 1, 2"""

SONG_TRANSITIONS_SQL = f"""
    SELECT artist, song, next_artist, next_song, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
    FROM (SELECT artist, song, lead(artist) {_SESSION_WINDOW} AS next_artist, lead(song) {_SESSION_WINDOW} AS next_song
          FROM {_latest_items_sql(plays_sql("artist", "song"))})
    WHERE next_song IS NOT NULL GROUP BY 1, 2, 3, 4"""

SONG_SKIP_RATES_SQL = f"""
    SELECT artist, song, count(*) AS judged, count(*) FILTER (gap / 500 < length) AS skipped,
           skipped / judged AS skip_rate
    FROM (SELECT *, lead(ts) {_SESSION_WINDOW} - ts AS gap FROM {_latest_items_sql(plays_sql("ts"))})
    WHERE gap IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length > 0 GROUP BY 1, 2"""

_PAGERANK_ITERATION_CTES = ",".join(f"""
    scores_{i + 1} AS MATERIALIZED (
        SELECT artist, song, 0.15 / n + 0.85 * (coalesce(received, 0) + (
                   SELECT coalesce(sum(score), 0) FROM scores_{i} ANTI JOIN flows USING (artist, song)) / n) AS score
        FROM tracks LEFT JOIN (SELECT next_artist AS artist, next_song AS song, sum(score * probability) AS received
                               FROM scores_{i} JOIN flows USING (artist, song) GROUP BY 1, 2)
                                 USING (artist, song))""" for i in range(20))
SONG_FLOW_RANK_SQL = f"""
    WITH flows AS MATERIALIZED ({SONG_TRANSITIONS_SQL}),
    tracks AS MATERIALIZED (
        SELECT artist, song, count(*) OVER () AS n FROM {_latest_items_sql(plays_sql("artist", "song"))} GROUP BY 1, 2),
    scores_0 AS (SELECT artist, song, 1 / n AS score FROM tracks), {_PAGERANK_ITERATION_CTES}
    SELECT * FROM scores_20"""

USER_LISTENING_PROFILE_SQL = f"""
    WITH played AS (SELECT DISTINCT user_id, ts, artist, song, {UTC_DATE} AS day
                    FROM {plays_sql("user_id", "ts", "artist", "song")}),
    streaks AS (SELECT user_id, count(DISTINCT day) AS days
                FROM (SELECT *, day - CAST(dense_rank() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS streak
                      FROM played)
                GROUP BY user_id, streak),
    favourites AS (SELECT user_id, artist AS top_artist, count(*) AS top_artist_plays FROM played GROUP BY 1, 2
                   QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1)
    SELECT * FROM (SELECT user_id, count(*) AS plays, count(DISTINCT (artist, song)) AS tracks,
                          CAST(count(DISTINCT day) AS INT) AS active_days FROM played GROUP BY 1)
    JOIN (SELECT user_id, CAST(max(days) AS INT) AS longest_streak FROM streaks GROUP BY 1) USING (user_id)
    JOIN favourites USING (user_id)"""

_ACTIVE_DAYS_SQL = (
    f"SELECT DISTINCT user_id, {UTC_DATE} AS day FROM {plays_sql('user_id', 'ts')}"
)

ROLLING_ACTIVE_USERS_SQL = f"""
    WITH active AS ({_ACTIVE_DAYS_SQL})
    SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS users_1d,
           count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
    FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS play_date FROM active)
    LEFT JOIN active ON day BETWEEN play_date - 27 AND play_date GROUP BY 1"""

WEEKLY_RETENTION_SQL = f"""
    WITH weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM ({_ACTIVE_DAYS_SQL})),
    followed AS (SELECT *, CAST(unnest(generate_series(0, ((SELECT max(week) FROM weeks) - cohort_week) // 7)) AS INT)
                        AS week_offset
                 FROM (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1))
    SELECT cohort_week, week_offset, count(*) AS cohort_users, count(week) AS active_users,
           active_users / cohort_users AS retention
    FROM followed f LEFT JOIN weeks w ON w.user_id = f.user_id AND week = cohort_week + 7 * week_offset GROUP BY 1, 2"""


def _funnel_step_sql(condition: str, previous_ts: str) -> str:
    return f"(SELECT min(ts) FROM activity_log e WHERE e.user_id = u.user_id AND {condition} AND ts >= {previous_ts})"


UPGRADE_FUNNEL_SQL = f"""
    WITH free AS (SELECT user_id, min(ts) AS free_play_ts FROM {plays_sql("user_id", "ts")} WHERE level = 'free'
                  GROUP BY 1),
    viewed AS (SELECT *, {_funnel_step_sql("page = 'Upgrade'", "free_play_ts")} AS view_ts FROM free u),
    submitted AS (SELECT *, {_funnel_step_sql("page = 'Submit Upgrade'", "view_ts")} AS submit_ts FROM viewed u),
    paid AS (SELECT *, {_funnel_step_sql("page = 'NextSong' AND level = 'paid'", "submit_ts")} AS paid_play_ts
             FROM submitted u)
    SELECT *, CAST(list_count([free_play_ts, view_ts, submit_ts, paid_play_ts]) AS INT) AS stage FROM paid"""

PEAK_CONCURRENT_PLAYS_SQL = f"""
    WITH played AS (SELECT ts, ts + 1000 * floor(max(length)) AS ends FROM {plays_sql("ts")} WHERE length >= 1
                    GROUP BY user_id, session_id, ts),
    instants AS (SELECT s.ts, starting, count(*) AS running
                 FROM (SELECT ts, count(*) AS starting FROM played GROUP BY 1) s JOIN played p ON p.ts <= s.ts
                   AND s.ts < ends
                 GROUP BY 1, 2)
    SELECT date_trunc('hour', {UTC_TIME}) AS hour_start, CAST(sum(starting) AS BIGINT) AS started, max(running) AS peak,
           first(ts ORDER BY running DESC, ts) AS peak_ts
    FROM instants GROUP BY 1"""

OVERLAPPING_SESSIONS_SQL = f"""
    WITH spans AS (SELECT user_id, session_id, min(ts) AS opens, max(ts) AS closes
                   FROM {plays_sql("user_id", "session_id", "ts")} GROUP BY 1, 2),
    met AS (SELECT a.user_id, a.session_id, count(*) - 1 AS met, count(*) FILTER (b.opens <= a.opens) AS open_at_start
            FROM spans a JOIN spans b ON a.user_id = b.user_id AND b.opens <= a.closes AND a.opens <= b.closes
            GROUP BY 1, 2)
    SELECT user_id, count(*) AS sessions, count(*) FILTER (met > 0) AS overlapping_sessions,
           CAST(sum(met) // 2 AS BIGINT) AS overlapping_pairs, max(open_at_start) AS peak_sessions
    FROM met GROUP BY 1 HAVING overlapping_pairs > 0"""

SONGS_HEARD_TOGETHER_SQL = f"""
    WITH heard AS (SELECT user_id, session_id, artist, song, count(*) OVER (PARTITION BY artist, song) AS sessions
                   FROM {plays_sql("user_id", "session_id", "artist", "song")} GROUP BY 1, 2, 3, 4)
    SELECT artist, song, {_position_sql("artist, song", "shared_sessions DESC, other_artist, other_song")},
           other_artist, other_song, shared_sessions, cosine
    FROM (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS shared_sessions,
                 count(*) / sqrt(max(a.sessions * b.sessions)) AS cosine
          FROM heard a JOIN heard b USING (user_id, session_id)
          WHERE a.artist != b.artist OR a.song != b.song GROUP BY 1, 2, 3, 4 HAVING shared_sessions >= 2)
    QUALIFY position <= 5"""

FREQUENT_ARTIST_SETS_SQL = f"""
    WITH heard AS (SELECT DISTINCT user_id, session_id, artist FROM {plays_sql("user_id", "session_id", "artist")}),
    pairs AS (SELECT user_id, session_id, a.artist AS artist_1, b.artist AS artist_2
              FROM heard a JOIN heard b USING (user_id, session_id) WHERE a.artist < b.artist)
    SELECT artist_1, artist_2, artist_3, count(*) AS sessions
    FROM (SELECT *, NULL AS artist_3 FROM pairs
          UNION ALL SELECT * FROM pairs JOIN heard USING (user_id, session_id) WHERE artist > artist_2)
    GROUP BY 1, 2, 3 HAVING sessions >= 5 AND sessions * 1000 >= (SELECT count(DISTINCT (user_id, session_id))
    FROM heard)"""

SIMILAR_ARTISTS_SQL = f"""
    WITH heard AS (SELECT artist, user_id, count(*) OVER (PARTITION BY artist) AS audience
                   FROM {plays_sql("user_id", "artist")} GROUP BY 1, 2 QUALIFY audience >= 5)
    SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared_listeners,
           count(*) / (max(a.audience + b.audience) - count(*)) AS similarity
    FROM heard a JOIN heard b USING (user_id) WHERE a.artist < b.artist GROUP BY 1, 2 HAVING similarity >= 0.25"""

# DuckDB's edit distance counts bytes, not code points, so check explicitly that titles differ by at most one edit.
FUZZY_SONG_MATCH_SQL = f"""
    WITH heard AS (SELECT DISTINCT artist, song, length FROM {plays_sql("artist", "song", "length")}),
    compared AS (
        SELECT artist, song, length, song_id, {normalize_text_sql("nfc_normalize(song)")} AS a,
               {normalize_text_sql("nfc_normalize(title)")} AS b
        FROM heard JOIN song_catalog ON {normalize_text_sql("nfc_normalize(artist)")} = {normalize_text_sql("nfc_normalize(artist_name)")}
        WHERE song_id IS NOT NULL AND round(abs(duration - length), 9) < 2),
    candidates AS (
        SELECT *, if(a = b, 0, 1) AS title_distance FROM compared
        WHERE list_bool_or(list_transform(generate_series(0, least(len(a), len(b))), lambda i: left(a, i) = left(b, i)
          AND (
            substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2)))))
    SELECT artist, song, length, song_id, title_distance FROM heard LEFT JOIN candidates USING (artist, song, length)
    QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY title_distance, song_id) = 1"""

ARTIST_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE named AS (
        SELECT DISTINCT artist_id, nullif({normalize_text_sql("artist_name")}, '') AS name FROM song_catalog
        WHERE artist_id IS NOT NULL),
    links AS (SELECT DISTINCT a.artist_id AS reached, b.artist_id AS next FROM named a JOIN named b USING (name)),
    walks AS (SELECT artist_id, artist_id AS reached FROM named UNION SELECT artist_id, next FROM walks JOIN links
                USING (reached))
    SELECT artist_id, min(reached) AS group_id, count(*) AS group_size FROM walks GROUP BY 1"""
