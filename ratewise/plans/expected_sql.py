"""DuckDB SQL stating what the jobs return, over views named like the raw tables.

These statements are the tests' independent definition of each result: plain SQL with
window functions where the Spark jobs use distributed equivalents (the exact split ranks
every stratum with `row_number`, each sweep point is a separate fit over a grid table).
"""

from __future__ import annotations

# The star grid of a usable rating.
STAR_GRID_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

ENRICHED_COLUMNS = "rating_id, user_id, item_id, rating, rated_at, rating_year, title, genres"

VALID_CTE = f"""
valid AS (
  SELECT DISTINCT user_id, item_id, rating, epoch_s FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    AND rating IN {STAR_GRID_SQL}
)"""

ENRICHED_CTE = VALID_CTE + """,
enriched AS (
  SELECT concat_ws('-', CAST(v.user_id AS VARCHAR), CAST(v.item_id AS VARCHAR),
                   CAST(v.epoch_s AS VARCHAR), CAST(CAST(v.rating * 2 AS BIGINT) AS VARCHAR)) AS rating_id,
         v.user_id, v.item_id, v.rating,
         make_timestamp(v.epoch_s * 1000000) AS rated_at,
         CAST(year(make_timestamp(v.epoch_s * 1000000)) AS INTEGER) AS rating_year,
         m.title, m.genres
  FROM valid v LEFT JOIN movies m ON v.item_id = m.item_id
)"""


def _split_level_ctes(name: str, source: str, p: float, seed: int) -> str:
    return f"""
{name}_q AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM {source}
),
{name}_s AS (
  SELECT s.*, CAST(len(list_filter(q.b[2:len(q.b) - 1], lambda x: x < s.rating)) AS INTEGER) AS stratum
  FROM {source} s, {name}_q q
),
{name}_r AS (
  SELECT *,
         row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id), rating_id) AS rn,
         count(*) OVER (PARTITION BY stratum) AS sn
  FROM {name}_s
),
{name}_h AS (
  SELECT *, rn <= ceil(CAST(sn AS DOUBLE) * CAST({p!r} AS DOUBLE)) AS held FROM {name}_r
),
{name}_tu AS (SELECT DISTINCT user_id FROM {name}_h WHERE NOT held),
{name}_ti AS (SELECT DISTINCT item_id FROM {name}_h WHERE NOT held),
{name}_x AS (
  SELECT h.*,
         held AND (user_id NOT IN (SELECT user_id FROM {name}_tu)
                   OR item_id NOT IN (SELECT item_id FROM {name}_ti)) AS moved
  FROM {name}_h h
)"""


NESTED_CTE = (
    ENRICHED_CTE
    + ","
    + _split_level_ctes("outer", "enriched", 0.1, 1)
    + f""",
dev_rows AS (SELECT {ENRICHED_COLUMNS} FROM outer_x WHERE NOT (held AND NOT moved)),"""
    + _split_level_ctes("inner", "dev_rows", 0.2, 2)
    + f""",
nested AS (
  SELECT {ENRICHED_COLUMNS}, 'validation' AS split FROM outer_x WHERE held AND NOT moved
  UNION ALL
  SELECT {ENRICHED_COLUMNS}, CASE WHEN held AND NOT moved THEN 'test' ELSE 'train' END AS split
  FROM inner_x
)"""
)

_KEYS = {"item": "item_id", "user": "user_id", "genre": "genres", "year": "rating_year"}


def _join(alias: str, effect: str, grid: bool) -> str:
    key = _KEYS[effect]
    on = f"{alias}.{key} IS NOT DISTINCT FROM b_{effect}.{key}"
    if grid:
        on += f" AND b_{effect}.lam = g.lam"
    return f"LEFT JOIN b_{effect} ON {on}"


def _fit_ctes_flat(effects: list[str], fit: str, lam_sql: str, grid: bool) -> str:
    ctes = []
    for i, e in enumerate(effects):
        key = _KEYS[e]
        prev = effects[:i]
        resid = "f.rating - mu.mu" + "".join(f" - b_{q}.b" for q in prev)
        joins = " ".join(_join("f", q, grid) for q in prev)
        if grid:
            ctes.append(
                f"""b_{e} AS (
  SELECT g.lam, f.{key}, count({resid}) AS n, sum({resid}) / (count({resid}) + g.lam) AS b
  FROM {fit} f CROSS JOIN mu CROSS JOIN grid g {joins}
  GROUP BY g.lam, f.{key}
)"""
            )
        else:
            ctes.append(
                f"""b_{e} AS (
  SELECT f.{key}, count({resid}) AS n, sum({resid}) / (count({resid}) + {lam_sql}) AS b
  FROM {fit} f CROSS JOIN mu {joins}
  GROUP BY f.{key}
)"""
            )
    return ",\n".join(ctes)


def _clamp(p: str) -> str:
    return f"CASE WHEN {p} > 5.0 THEN 5.0 WHEN {p} < 0.5 THEN 0.5 ELSE {p} END"


def _prediction(effects: list[str]) -> str:
    return "mu.mu" + "".join(f" + b_{e}.b" for e in effects)


def model_sql(name: str, effects: list[str], clamped: bool, fit: str = "'train'", score: str = "'test'",
              lam: float = 0.0, n_name: str = "n_test") -> str:
    pred = _prediction(effects)
    if clamped:
        pred = _clamp(pred)
    joins = " ".join(_join("s", e, False) for e in effects)
    ctes = _fit_ctes_flat(effects, "fit_rows", f"CAST({lam!r} AS DOUBLE)", False)
    return f"""WITH {NESTED_CTE},
fit_rows AS (SELECT * FROM nested WHERE split IN ({fit})),
score_rows AS (SELECT * FROM nested WHERE split IN ({score})),
mu AS (SELECT avg(rating) AS mu FROM fit_rows){"," if effects else ""}
{ctes}
, scored AS (SELECT s.rating, {pred} AS p FROM score_rows s CROSS JOIN mu {joins})
SELECT '{name}' AS model, CAST({lam!r} AS DOUBLE) AS lam,
       CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL ELSE sqrt(avg((p - rating) * (p - rating))) END AS rmse,
       count(*) AS {n_name}, count(*) FILTER (WHERE p IS NULL) AS n_missing
FROM scored"""


def sweep_sql(name: str, effects: list[str]) -> str:
    pred = _clamp(_prediction(effects))
    joins = " ".join(_join("s", e, True) for e in effects)
    ctes = _fit_ctes_flat(effects, "fit_rows", "", True)
    return f"""WITH {NESTED_CTE},
grid AS (SELECT CAST(i AS DOUBLE) * 0.5 AS lam FROM range(0, 21) t(i)),
fit_rows AS (SELECT * FROM nested WHERE split = 'train'),
score_rows AS (SELECT * FROM nested WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM fit_rows),
{ctes},
scored AS (SELECT g.lam, s.rating, {pred} AS p FROM score_rows s CROSS JOIN mu CROSS JOIN grid g {joins}),
per_lam AS (
  SELECT lam, CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL
                   ELSE sqrt(avg((p - rating) * (p - rating))) END AS rmse
  FROM scored GROUP BY lam
)
SELECT '{name}' AS sweep, lam, rmse,
       (row_number() OVER (ORDER BY rmse ASC NULLS LAST, lam) = 1 AND rmse IS NOT NULL) AS is_best
FROM per_lam"""


ENRICH_RATINGS_SQL = f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS} FROM enriched"

NESTED_SPLIT_SQL = f"WITH {NESTED_CTE} SELECT {ENRICHED_COLUMNS}, split FROM nested"

OUTER_SPLIT_SQL = f"""WITH {ENRICHED_CTE}, {_split_level_ctes("outer", "enriched", 0.1, 1)}
SELECT rating_id, CASE WHEN held AND NOT moved THEN 'validation' ELSE 'dev' END AS split FROM outer_x"""

STRATIFIED_HOLDOUT_SQL = f"""WITH {ENRICHED_CTE}, {_split_level_ctes("outer", "enriched", 0.1, 1)}
SELECT rating_id, stratum, held FROM outer_h"""

COLD_START_REPAIR_SQL = f"""WITH {ENRICHED_CTE}, {_split_level_ctes("outer", "enriched", 0.1, 1)}
SELECT rating_id, CASE WHEN held AND NOT moved THEN 'holdout' ELSE 'train' END AS side, moved FROM outer_x"""

GLOBAL_MEAN_SQL = f"""WITH {NESTED_CTE}
SELECT count(*) AS n, avg(rating) AS mu FROM nested WHERE split = 'train'"""

MODEL_MEAN_SQL = model_sql("mean", [], False)
MODEL_ITEM_SQL = model_sql("item", ["item"], False)
MODEL_ITEM_USER_SQL = model_sql("item_user", ["item", "user"], False)
MODEL_ITEM_USER_CLAMPED_SQL = model_sql("item_user_clamped", ["item", "user"], True)
MODEL_ITEM_USER_GENRE_SQL = model_sql("item_user_genre", ["item", "user", "genre"], True)
MODEL_ITEM_USER_GENRE_YEAR_SQL = model_sql("item_user_genre_year", ["item", "user", "genre", "year"], True)

FINAL_MODEL_SQL = model_sql(
    "final", ["item", "user", "genre", "year"], True, fit="'train', 'test'", score="'validation'",
    lam=4.5, n_name="n_validation",
)

SWEEP_ITEM_USER_SQL = sweep_sql("item_user", ["item", "user"])
SWEEP_ITEM_USER_YEAR_SQL = sweep_sql("item_user_year", ["item", "user", "year"])
SWEEP_ALL_EFFECTS_SQL = sweep_sql("all_effects", ["item", "user", "genre", "year"])

OUT_OF_RANGE_COUNTS_SQL = f"""WITH {NESTED_CTE},
fit_rows AS (SELECT * FROM nested WHERE split = 'train'),
score_rows AS (SELECT * FROM nested WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM fit_rows),
{_fit_ctes_flat(["item", "user"], "fit_rows", "0.0", False)},
scored AS (SELECT {_prediction(["item", "user"])} AS p FROM score_rows s CROSS JOIN mu
           {_join("s", "item", False)} {_join("s", "user", False)})
SELECT count(*) FILTER (WHERE p > 5.0) AS n_above, count(*) FILTER (WHERE p < 0.5) AS n_below FROM scored"""

DEV = "(SELECT * FROM nested WHERE split IN ('train', 'test'))"

RATING_DISTRIBUTION_SQL = f"WITH {NESTED_CTE} SELECT rating, count(*) AS n FROM {DEV} d GROUP BY rating"

YEARLY_RATING_STATS_SQL = f"""WITH {NESTED_CTE}
SELECT rating_year, count(*) AS n, avg(rating) AS avg_rating FROM {DEV} d GROUP BY rating_year"""

USER_RATING_STATS_SQL = f"""WITH {NESTED_CTE},
g AS (SELECT user_id, count(*) AS n, avg(rating) AS avg_rating,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM {DEV} d GROUP BY user_id HAVING count(*) >= 3000)
SELECT user_id, n, avg_rating, se, avg_rating - 2 * se AS lower, avg_rating + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank
FROM g"""

SINGLE_GENRE_STATS_SQL = f"""WITH {NESTED_CTE},
names AS (SELECT unnest(list_distinct(string_split(genres, '|'))) AS genre, rating
          FROM {DEV} d WHERE genres IS NOT NULL)
SELECT genre, count(*) AS n, avg(rating) AS avg_rating,
       CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
FROM names WHERE genre <> '' GROUP BY genre"""

VALIDATE_RATINGS_SQL = f"""WITH classed AS (
  SELECT *, CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'null_field'
                 WHEN rating NOT IN {STAR_GRID_SQL} THEN 'off_grid' END AS bad
  FROM ratings
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, epoch_s) AS copy FROM classed WHERE bad IS NULL
),
outcomes AS (
  SELECT bad AS outcome FROM classed WHERE bad IS NOT NULL
  UNION ALL
  SELECT CASE WHEN copy > 1 THEN 'duplicate'
              WHEN item_id NOT IN (SELECT item_id FROM movies) THEN 'unknown_item' ELSE 'ok' END
  FROM numbered
)
SELECT outcome, count(*) AS n FROM outcomes GROUP BY outcome"""

HALF_STAR_SHARE_BY_YEAR_SQL = f"""WITH {VALID_CTE}
SELECT CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS rating_year, count(*) AS n,
       count(*) FILTER (WHERE rating <> floor(rating)) AS n_half,
       count(*) FILTER (WHERE rating <> floor(rating)) / count(*) AS share
FROM valid GROUP BY 1"""

ITEM_STATS_BY_YEAR_SQL = f"""WITH {VALID_CTE}
SELECT item_id, CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER) AS rating_year, count(*) AS n,
       count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM valid GROUP BY 1, 2"""

TOP_RATERS_SQL = f"""WITH {VALID_CTE},
u AS (SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items FROM valid GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, user_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, user_id, n, n_items, n / (SELECT count(*) FROM valid) AS share
FROM r WHERE rank <= 20"""

DATASET_DENSITY_SQL = f"""WITH {VALID_CTE}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM valid)) AS n_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM valid))
         / (CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT item_id)) AS density,
       avg(rating) AS mean_rating
FROM valid"""

MONTHLY_RATING_VOLUME_SQL = f"""WITH {VALID_CTE}
SELECT CAST(date_trunc('month', make_timestamp(epoch_s * 1000000)) AS DATE) AS month, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating
FROM valid GROUP BY 1"""

USER_RATING_SPAN_SQL = f"""WITH {VALID_CTE}
SELECT user_id, count(*) AS n, make_timestamp(min(epoch_s) * 1000000) AS first_rated_at,
       make_timestamp(max(epoch_s) * 1000000) AS last_rated_at,
       count(DISTINCT CAST(make_timestamp(epoch_s * 1000000) AS DATE)) AS active_days
FROM valid GROUP BY user_id"""

USER_ACTIVITY_BUCKETS_SQL = f"""WITH {VALID_CTE},
u AS (SELECT user_id, count(*) AS c, sum(rating) AS s FROM valid GROUP BY user_id)
SELECT CAST(length(CAST(c AS VARCHAR)) - 1 AS INTEGER) AS bucket, count(*) AS n_users,
       sum(c) AS n_ratings, sum(s) / sum(c) AS avg_rating
FROM u GROUP BY 1"""

REPEATED_PAIR_RATINGS_SQL = f"""WITH {VALID_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, rating) AS a,
                row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) AS z,
                count(*) OVER (PARTITION BY user_id, item_id) AS n
      FROM valid)
SELECT user_id, item_id, max(n) AS n, make_timestamp(min(epoch_s) * 1000000) AS first_rated_at,
       make_timestamp(max(epoch_s) * 1000000) AS last_rated_at,
       max(CASE WHEN a = 1 THEN rating END) AS first_rating, max(CASE WHEN z = 1 THEN rating END) AS last_rating
FROM r WHERE n >= 2 GROUP BY user_id, item_id"""

UNKNOWN_ITEM_RATINGS_SQL = f"""WITH {VALID_CTE}
SELECT item_id, count(*) AS n, count(DISTINCT user_id) AS n_users,
       make_timestamp(min(epoch_s) * 1000000) AS first_rated_at, make_timestamp(max(epoch_s) * 1000000) AS last_rated_at
FROM valid WHERE item_id NOT IN (SELECT item_id FROM movies) GROUP BY item_id"""

ITEMS_NEVER_RATED_SQL = f"""WITH {VALID_CTE}
SELECT item_id, title, genres FROM movies WHERE item_id NOT IN (SELECT item_id FROM valid)"""

REPLACE_DELIMITER_SQL = "SELECT file_name, line_no, replace(line, '::', chr(9)) AS line FROM rating_lines"

SPLIT_REPAIR_REPORT_SQL = (
    f"WITH {NESTED_CTE} "
    + """SELECT 'outer' AS level, count(*) AS n_input, count(*) FILTER (WHERE held) AS n_held,
       count(*) FILTER (WHERE moved) AS n_moved, count(*) FILTER (WHERE held AND NOT moved) AS n_holdout,
       count(*) FILTER (WHERE NOT (held AND NOT moved)) AS n_kept FROM outer_x
UNION ALL
SELECT 'inner', count(*), count(*) FILTER (WHERE held), count(*) FILTER (WHERE moved),
       count(*) FILTER (WHERE held AND NOT moved), count(*) FILTER (WHERE NOT (held AND NOT moved)) FROM inner_x"""
)


# ------------------------------------------------------------------ delivered lines
RATING_LINES_CTE = r"""
lines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM rating_lines GROUP BY file_name, line_no
),
bodies AS (
  SELECT *, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS body FROM lines
),
fields AS (
  SELECT *, string_split(body, '::') AS parts FROM bodies
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(parts[1], '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(parts[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(regexp_replace(parts[2], '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(parts[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(regexp_replace(parts[3], '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(regexp_replace(parts[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(regexp_replace(parts[4], '^[ \t\r]+|[ \t\r]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(parts[4], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS BIGINT) END AS epoch_s
  FROM fields
),
parsed AS (
  SELECT *, coalesce(body <> '' AND len(parts) = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
             AND rating IN """ + STAR_GRID_SQL + r""" AND epoch_s IS NOT NULL, false) AS good
  FROM typed
),
good_lines AS (
  SELECT file_name, line_no, user_id, item_id, rating, epoch_s,
         make_timestamp(epoch_s * 1000000) AS rated_at
  FROM parsed WHERE good
)"""

INGEST_RATING_LINES_SQL = f"WITH {RATING_LINES_CTE} SELECT * FROM good_lines"

DELIVERY_FILE_REPORT_SQL = f"""WITH {RATING_LINES_CTE},
copies AS (SELECT file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines FROM rating_lines GROUP BY file_name)
SELECT c.file_name, CAST(c.n_rows / c.n_lines AS BIGINT) AS n_copies, c.n_lines,
       count(*) FILTER (WHERE p.good) AS n_good, count(*) FILTER (WHERE NOT p.good) AS n_bad,
       make_timestamp(min(CASE WHEN p.good THEN p.epoch_s END) * 1000000) AS first_rated_at,
       make_timestamp(max(CASE WHEN p.good THEN p.epoch_s END) * 1000000) AS last_rated_at
FROM copies c JOIN parsed p USING (file_name)
GROUP BY c.file_name, c.n_rows, c.n_lines"""

MOVIE_LINES_CTE = r"""
mlines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM movie_lines GROUP BY file_name, line_no
),
mbodies AS (
  SELECT *, regexp_replace(line, '
$', '') AS body FROM mlines
),
mkept AS (
  SELECT *, string_split(body, '::') AS parts FROM mbodies
  WHERE regexp_replace(body, '^[ 	]+|[ 	]+$', '', 'g') <> ''
),
changes AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(regexp_replace(parts[1], '^[ 	]+|[ 	]+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(parts[1], '^[ 	]+|[ 	]+$', '', 'g') AS BIGINT) END AS item_id,
    coalesce(parts[2], '') AS title,
    CASE WHEN len(parts) >= 3 THEN array_to_string(parts[3:], '::') ELSE '' END AS genres
  FROM mkept
)"""

INGEST_MOVIE_LINES_SQL = f"WITH {MOVIE_LINES_CTE} SELECT * FROM changes"

MERGE_ITEM_CATALOG_SQL = f"""WITH {MOVIE_LINES_CTE},
newest AS (
  SELECT item_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) AS r
    FROM changes WHERE item_id IS NOT NULL) WHERE r = 1
)
SELECT coalesce(n.item_id, m.item_id) AS item_id,
       CASE WHEN n.item_id IS NOT NULL THEN n.title ELSE m.title END AS title,
       CASE WHEN n.item_id IS NOT NULL THEN n.genres ELSE m.genres END AS genres
FROM movies m FULL JOIN newest n ON m.item_id = n.item_id"""

MERGE_RATING_UPDATES_SQL = f"""WITH {VALID_CTE}, {RATING_LINES_CTE},
both_rows AS (
  SELECT user_id, item_id, rating, epoch_s FROM valid
  UNION ALL SELECT user_id, item_id, rating, epoch_s FROM good_lines
)
SELECT user_id, item_id, rating, epoch_s FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) AS r FROM both_rows
) WHERE r = 1"""

EVENTS_CTE = """
events AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS copy_rank,
              count(*) OVER (PARTITION BY event_id) AS copies
    FROM rating_events) WHERE copy_rank = 1
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_at DESC, event_id DESC) AS r
    FROM events) WHERE r = 1
)"""

MERGE_EVENTS_INTO_RATINGS_SQL = f"""WITH {VALID_CTE}, {EVENTS_CTE},
pairs AS (
  SELECT user_id, item_id, rating, epoch_s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) AS r FROM valid
  ) WHERE r = 1
),
ev AS (
  SELECT user_id, item_id, action, rating AS ev_rating,
         CAST(floor(epoch_us(event_at) / 1000000) AS BIGINT) AS t
  FROM latest
),
j AS (
  SELECT coalesce(p.user_id, e.user_id) AS user_id, coalesce(p.item_id, e.item_id) AS item_id,
         p.rating, p.epoch_s, e.action, e.ev_rating, e.t,
         (e.t IS NOT NULL AND (p.epoch_s IS NULL OR e.t >= p.epoch_s)) AS newer
  FROM pairs p FULL JOIN ev e ON p.user_id = e.user_id AND p.item_id = e.item_id
)
SELECT user_id, item_id,
       CASE WHEN newer AND action = 'rate' THEN ev_rating ELSE rating END AS rating,
       CASE WHEN newer AND action = 'rate' THEN t ELSE epoch_s END AS epoch_s
FROM j
WHERE NOT (newer AND action = 'unrate') AND (rating IS NOT NULL OR (newer AND action = 'rate'))"""

LATE_EVENT_REPORT_SQL = f"""WITH {EVENTS_CTE}
SELECT CAST(timezone('UTC', event_at) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_at) > 3600000000) AS n_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(event_at)) / 1000000) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE copies > 1) AS n_redelivered
FROM events GROUP BY 1"""

STREAM_DEDUPE_RATING_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT event_id, user_id, item_id, action, rating, event_at, received_at, client FROM events"""

STREAM_LATEST_RATING_STATE_SQL = f"""WITH {EVENTS_CTE}
SELECT user_id, item_id, rating, event_at FROM latest WHERE action = 'rate'"""

STREAM_ITEM_RUNNING_STATS_SQL = f"""WITH {EVENTS_CTE}
SELECT item_id, count(*) FILTER (WHERE action = 'rate') AS n_rate,
       count(*) FILTER (WHERE action = 'unrate') AS n_unrate,
       avg(CASE WHEN action = 'rate' THEN rating END) AS avg_rating
FROM events GROUP BY item_id"""

REQUEST_USERS_CTE = VALID_CTE + """,
req_users AS (SELECT DISTINCT user_id FROM rec_requests),
rated_pairs AS (SELECT DISTINCT user_id, item_id FROM valid)"""

UNRATED_PAIRS_SQL = f"""WITH {REQUEST_USERS_CTE}
SELECT u.user_id, m.item_id FROM req_users u CROSS JOIN movies m
WHERE NOT EXISTS (SELECT 1 FROM rated_pairs r WHERE r.user_id = u.user_id AND r.item_id = m.item_id)"""

REQUEST_COVERAGE_SQL = f"""WITH {REQUEST_USERS_CTE},
known AS (SELECT DISTINCT user_id FROM valid),
rated AS (SELECT r.user_id, count(*) AS n_rated FROM rated_pairs r
          WHERE r.item_id IN (SELECT item_id FROM movies) GROUP BY r.user_id)
SELECT q.request_id, q.user_id, q.user_id IN (SELECT user_id FROM known) AS known,
       coalesce(r.n_rated, 0) AS n_rated, (SELECT count(*) FROM movies) - coalesce(r.n_rated, 0) AS n_candidates
FROM rec_requests q LEFT JOIN rated r ON q.user_id = r.user_id"""


def _effects_long_sql(fit_filter: str) -> str:
    """Four effects at lam 4.5 in long form, fitted on the nested-split rows `fit_filter`."""
    ctes = _fit_ctes_flat(["item", "user", "genre", "year"], "fit_rows", "CAST(4.5 AS DOUBLE)", False)
    source = f"WITH {NESTED_CTE}, fit_rows AS (SELECT * FROM nested WHERE {fit_filter})" if fit_filter else (
        f"WITH {ENRICHED_CTE}, fit_rows AS (SELECT * FROM enriched)"
    )
    return f"""{source},
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM fit_rows),
{ctes}
SELECT 'mean' AS effect, CAST(NULL AS VARCHAR) AS key, n, mu AS value FROM mu
UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), n, b FROM b_item
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, b FROM b_user
UNION ALL SELECT 'genre', genres, n, b FROM b_genre
UNION ALL SELECT 'year', CAST(rating_year AS VARCHAR), n, b FROM b_year"""


FIT_EFFECT_TABLES_SQL = _effects_long_sql("split IN ('train', 'test')")
FIT_SERVING_MODEL_SQL = _effects_long_sql("")

FINAL_SCORES_CTE = (
    NESTED_CTE
    + """,
fit_rows AS (SELECT * FROM nested WHERE split IN ('train', 'test')),
mu AS (SELECT avg(rating) AS mu FROM fit_rows),
"""
    + _fit_ctes_flat(["item", "user", "genre", "year"], "fit_rows", "CAST(4.5 AS DOUBLE)", False)
    + """,
scores AS (
  SELECT s.rating_id, s.user_id, s.item_id, s.rating, s.genres, s.rating_year,
         """
    + _clamp(_prediction(["item", "user", "genre", "year"]))
    + """ AS prediction
  FROM (SELECT * FROM nested WHERE split = 'validation') s CROSS JOIN mu """
    + " ".join(_join("s", e, False) for e in ["item", "user", "genre", "year"])
    + """
)"""
)

SCORE_VALIDATION_SQL = f"""WITH {FINAL_SCORES_CTE}
SELECT rating_id, user_id, item_id, rating, prediction, prediction - rating AS error FROM scores"""

PREVIEW_PREDICTIONS_SQL = f"""WITH {FINAL_SCORES_CTE}
SELECT CAST(row_number() OVER (ORDER BY rating_id) AS INTEGER) AS position, rating_id, rating, prediction
FROM scores ORDER BY rating_id LIMIT 50"""

RMSE_BY_YEAR_SQL = f"""WITH {FINAL_SCORES_CTE}
SELECT rating_year, count(*) AS n, count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM scores GROUP BY rating_year"""

RMSE_BY_GENRE_SQL = f"""WITH {FINAL_SCORES_CTE}
SELECT genres, count(*) AS n, count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM scores GROUP BY genres"""

RMSE_BY_USER_ACTIVITY_SQL = f"""WITH {FINAL_SCORES_CTE},
c AS (SELECT user_id, count(*) AS c FROM fit_rows GROUP BY user_id)
SELECT CAST(length(CAST(c.c AS VARCHAR)) - 1 AS INTEGER) AS bucket, count(*) AS n,
       count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM scores s JOIN c USING (user_id) GROUP BY 1"""

RESIDUAL_HISTOGRAM_SQL = f"""WITH {FINAL_SCORES_CTE}
SELECT floor((prediction - rating) / 0.5) * 0.5 AS bin_lower, count(*) AS n
FROM scores WHERE prediction IS NOT NULL GROUP BY 1"""

SPLIT_STRATA_SQL = f"""WITH {NESTED_CTE}
SELECT 'outer' AS level, stratum, min(q.b[least(stratum + 2, len(q.b))]) AS upper, count(*) AS n,
       CAST(ceil(CAST(count(*) AS DOUBLE) * 0.1) AS BIGINT) AS n_held, min(rating) AS min_rating, max(rating) AS max_rating
FROM outer_s s, outer_q q GROUP BY stratum
UNION ALL
SELECT 'inner', stratum, min(q.b[least(stratum + 2, len(q.b))]), count(*),
       CAST(ceil(CAST(count(*) AS DOUBLE) * 0.2) AS BIGINT), min(rating), max(rating)
FROM inner_s s, inner_q q GROUP BY stratum"""

RATING_PROFILE_SQL = f"""WITH {NESTED_CTE},
d AS (SELECT user_id, item_id, rating, CAST(epoch_us(rated_at) / 1000000 AS BIGINT) AS epoch_s, title, genres
      FROM nested WHERE split IN ('train', 'test'))
SELECT 'user_id' AS column_name, 'numeric' AS column_type, count(user_id) AS n_nonnull, CAST(min(user_id) AS DOUBLE) AS min,
       quantile_cont(user_id, 0.25) AS q1, quantile_cont(user_id, 0.5) AS median, avg(user_id) AS mean,
       quantile_cont(user_id, 0.75) AS q3, CAST(max(user_id) AS DOUBLE) AS max FROM d
UNION ALL SELECT 'item_id', 'numeric', count(item_id), min(item_id), quantile_cont(item_id, 0.25), quantile_cont(item_id, 0.5),
       avg(item_id), quantile_cont(item_id, 0.75), max(item_id) FROM d
UNION ALL SELECT 'rating', 'numeric', count(rating), min(rating), quantile_cont(rating, 0.25), quantile_cont(rating, 0.5),
       avg(rating), quantile_cont(rating, 0.75), max(rating) FROM d
UNION ALL SELECT 'epoch_s', 'numeric', count(epoch_s), min(epoch_s), quantile_cont(epoch_s, 0.25), quantile_cont(epoch_s, 0.5),
       avg(epoch_s), quantile_cont(epoch_s, 0.75), max(epoch_s) FROM d
UNION ALL SELECT 'title', 'string', count(title), NULL, NULL, NULL, NULL, NULL, NULL FROM d
UNION ALL SELECT 'genres', 'string', count(genres), NULL, NULL, NULL, NULL, NULL, NULL FROM d"""


# ------------------------------------------------------------------ model comparisons
def _best_sql(sweep_name: str, effects: list[str]) -> str:
    return f"""SELECT v.sweep, b.lam, b.rmse FROM (VALUES ('{sweep_name}')) v(sweep)
LEFT JOIN (SELECT sweep, lam, rmse FROM ({sweep_sql(sweep_name, effects)}) WHERE is_best) b USING (sweep)"""


BEST_LAMBDA_SQL = "\nUNION ALL\n".join(
    _best_sql(n, e)
    for n, e in (
        ("item_user", ["item", "user"]),
        ("item_user_year", ["item", "user", "year"]),
        ("all_effects", ["item", "user", "genre", "year"]),
    )
)

_LEADERBOARD_ROWS = "\nUNION ALL\n".join(
    [f"SELECT model, lam, rmse FROM ({MODEL_MEAN_SQL})"]
    + [
        f"SELECT model, lam, rmse FROM ({q})"
        for q in (
            MODEL_ITEM_SQL,
            MODEL_ITEM_USER_SQL,
            MODEL_ITEM_USER_CLAMPED_SQL,
            MODEL_ITEM_USER_GENRE_SQL,
            MODEL_ITEM_USER_GENRE_YEAR_SQL,
        )
    ]
    + [
        f"SELECT 'reg_item_user' AS model, lam, rmse FROM ({_best_sql('item_user', ['item', 'user'])})",
        f"SELECT 'reg_all_effects' AS model, lam, rmse FROM ({_best_sql('all_effects', ['item', 'user', 'genre', 'year'])})",
    ]
)

MODEL_LEADERBOARD_SQL = f"""SELECT model, lam, rmse,
       CAST(row_number() OVER (ORDER BY rmse ASC NULLS LAST, model) AS INTEGER) AS rank
FROM ({_LEADERBOARD_ROWS})"""

FULL_RATING_STUDY_SQL = f"""SELECT model, lam, 'test' AS split, rmse, rank FROM ({MODEL_LEADERBOARD_SQL})
UNION ALL
SELECT 'final', CAST(4.5 AS DOUBLE), 'validation', rmse, CAST(NULL AS INTEGER) FROM ({FINAL_MODEL_SQL})"""

FINAL_MODEL_TRAIN_GENRE_SQL = f"""WITH {NESTED_CTE},
dev AS (SELECT * FROM nested WHERE split IN ('train', 'test')),
tr AS (SELECT * FROM nested WHERE split = 'train'),
mu AS (SELECT avg(rating) AS mu FROM dev),
b_item AS (SELECT f.item_id, sum(f.rating - mu.mu) / (count(*) + 4.5) AS b FROM dev f CROSS JOIN mu GROUP BY f.item_id),
b_user AS (
  SELECT f.user_id, sum(f.rating - mu.mu - b_item.b) / (count(*) + 4.5) AS b
  FROM dev f CROSS JOIN mu LEFT JOIN b_item ON f.item_id = b_item.item_id GROUP BY f.user_id
),
b_genre AS (
  SELECT f.genres, sum(f.rating - mu.mu - b_item.b - b_user.b) / (count(*) + 4.5) AS b
  FROM tr f CROSS JOIN mu LEFT JOIN b_item ON f.item_id = b_item.item_id
  LEFT JOIN b_user ON f.user_id = b_user.user_id GROUP BY f.genres
),
b_year AS (
  SELECT f.rating_year, sum(r) / (count(r) + 4.5) AS b FROM (
    SELECT f.rating_year, f.rating - mu.mu - b_item.b - b_user.b - b_genre.b AS r
    FROM dev f CROSS JOIN mu LEFT JOIN b_item ON f.item_id = b_item.item_id
    LEFT JOIN b_user ON f.user_id = b_user.user_id
    LEFT JOIN b_genre ON f.genres IS NOT DISTINCT FROM b_genre.genres) f
  GROUP BY f.rating_year
),
scored AS (
  SELECT s.rating, {_clamp(_prediction(["item", "user", "genre", "year"]))} AS p
  FROM (SELECT * FROM nested WHERE split = 'validation') s CROSS JOIN mu
  {" ".join(_join("s", e, False) for e in ["item", "user", "genre", "year"])}
)
SELECT 'final_reference' AS model, CAST(4.5 AS DOUBLE) AS lam,
       CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL ELSE sqrt(avg((p - rating) * (p - rating))) END AS rmse,
       count(*) AS n_validation, count(*) FILTER (WHERE p IS NULL) AS n_missing
FROM scored"""

TUNE_AND_REFIT_SQL = f"""WITH {NESTED_CTE},
best AS ({_best_sql('all_effects', ['item', 'user', 'genre', 'year'])}),
fit_rows AS (SELECT * FROM nested WHERE split IN ('train', 'test')),
mu AS (SELECT avg(rating) AS mu FROM fit_rows),
{_fit_ctes_flat(["item", "user", "genre", "year"], "fit_rows", "(SELECT lam FROM best)", False)},
scored AS (
  SELECT s.rating, {_clamp(_prediction(["item", "user", "genre", "year"]))} AS p
  FROM (SELECT * FROM nested WHERE split = 'validation') s CROSS JOIN mu
  {" ".join(_join("s", e, False) for e in ["item", "user", "genre", "year"])}
)
SELECT (SELECT lam FROM best) AS lam,
       CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL ELSE sqrt(avg((p - rating) * (p - rating))) END AS rmse,
       count(*) AS n_validation, count(*) FILTER (WHERE p IS NULL) AS n_missing
FROM scored"""

ITEM_EFFECT_EXTREMES_SQL = f"""WITH {FINAL_SCORES_CTE},
items AS (SELECT b_item.item_id, m.title, b_item.n, b_item.b AS effect FROM b_item
          LEFT JOIN movies m ON b_item.item_id = m.item_id WHERE b_item.n >= 100),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY effect DESC, item_id) AS top_rank,
            row_number() OVER (ORDER BY effect ASC, item_id) AS bottom_rank FROM items
)
SELECT 'top' AS side, CAST(top_rank AS INTEGER) AS rank, item_id, title, n, effect FROM ranked WHERE top_rank <= 10
UNION ALL
SELECT 'bottom', CAST(bottom_rank AS INTEGER), item_id, title, n, effect FROM ranked WHERE bottom_rank <= 10"""

GENRE_RATING_STATS_SQL = f"""WITH {NESTED_CTE},
g AS (SELECT genres, count(*) AS n, avg(rating) AS avg_rating,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM {DEV} d GROUP BY genres HAVING count(*) >= 100000)
SELECT genres, n, avg_rating, se, avg_rating - 2 * se AS lower, avg_rating + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, genres ASC NULLS LAST) AS INTEGER) AS rank
FROM g"""

ITEM_RATING_STATS_SQL = f"""WITH {NESTED_CTE},
g AS (SELECT item_id, title, count(*) AS n, avg(rating) AS avg_rating FROM {DEV} d
      GROUP BY item_id, title HAVING count(*) >= 25000)
SELECT item_id, title, n, avg_rating, CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS rank FROM g"""

# ------------------------------------------------------------------ serving
SERVING_CTE = (
    ENRICHED_CTE
    + """,
fit_rows AS (SELECT * FROM enriched),
mu AS (SELECT avg(rating) AS mu FROM fit_rows),
"""
    + _fit_ctes_flat(["item", "user", "genre", "year"], "fit_rows", "CAST(4.5 AS DOUBLE)", False)
    + """,
now_year AS (SELECT max(rating_year) AS rating_year FROM enriched)"""
)


def _serve(rows: str, cols: str) -> str:
    return f"""SELECT {cols}, {_clamp(_prediction(["item", "user", "genre", "year"]))} AS prediction
  FROM (SELECT r.*, m.genres, y.rating_year FROM {rows} r LEFT JOIN movies m ON r.item_id = m.item_id
        CROSS JOIN now_year y) s CROSS JOIN mu
  {" ".join(_join("s", e, False) for e in ["item", "user", "genre", "year"])}"""


PREDICT_UNRATED_SQL = f"""WITH {SERVING_CTE},
req_users AS (SELECT DISTINCT user_id FROM rec_requests),
rated_pairs AS (SELECT DISTINCT user_id, item_id FROM valid),
pairs AS (
  SELECT u.user_id, m.item_id FROM req_users u CROSS JOIN movies m
  WHERE NOT EXISTS (SELECT 1 FROM rated_pairs r WHERE r.user_id = u.user_id AND r.item_id = m.item_id)
)
{_serve("pairs", "s.user_id, s.item_id")}"""

RECOMMEND_TOP_N_SQL = f"""WITH preds AS ({PREDICT_UNRATED_SQL}),
ranked AS (
  SELECT q.request_id, q.user_id, q.n_items, p.item_id, p.prediction,
         row_number() OVER (PARTITION BY q.request_id ORDER BY p.prediction DESC, p.item_id) AS rank
  FROM rec_requests q JOIN preds p ON q.user_id = p.user_id WHERE p.prediction IS NOT NULL
)
SELECT request_id, user_id, CAST(rank AS INTEGER) AS rank, item_id, prediction FROM ranked WHERE rank <= n_items"""

FORWARD_RMSE_ON_NEW_RATINGS_SQL = f"""WITH {SERVING_CTE}, {RATING_LINES_CTE},
scored AS ({_serve("good_lines", "s.rating")})
SELECT count(*) AS n_lines, count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse,
       sqrt(avg(CASE WHEN prediction IS NOT NULL THEN (mu.mu - rating) * (mu.mu - rating) END)) AS rmse_mean
FROM scored CROSS JOIN mu"""

STREAM_INGEST_RATING_LINES_SQL = INGEST_RATING_LINES_SQL

STREAM_SCORE_EVENTS_SQL = f"""WITH {FINAL_SCORES_CTE}, {EVENTS_CTE},
dev_year AS (SELECT max(rating_year) AS rating_year FROM fit_rows),
rated AS (SELECT event_id, user_id, item_id, rating FROM events WHERE action = 'rate'),
scored AS (
  SELECT s.event_id, s.user_id, s.item_id, s.rating,
         {_clamp(_prediction(["item", "user", "genre", "year"]))} AS prediction
  FROM (SELECT r.*, m.genres, y.rating_year FROM rated r LEFT JOIN movies m ON r.item_id = m.item_id
        CROSS JOIN dev_year y) s CROSS JOIN mu
  {" ".join(_join("s", e, False) for e in ["item", "user", "genre", "year"])}
)
SELECT event_id, user_id, item_id, rating, prediction, prediction - rating AS error FROM scored"""

SPLIT_INTEGRITY_CHECK_SQL = f"""WITH {NESTED_CTE},
tr AS (SELECT * FROM nested WHERE split = 'train'),
dv AS (SELECT * FROM nested WHERE split IN ('train', 'test'))
SELECT (SELECT count(*) FROM enriched) AS n_enriched,
       (SELECT count(*) FROM nested WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM nested WHERE split = 'test') AS n_test,
       (SELECT count(*) FROM nested WHERE split = 'validation') AS n_validation,
       (SELECT count(*) FROM enriched WHERE rating_id NOT IN (SELECT rating_id FROM nested)) AS n_unsplit,
       (SELECT count(*) FROM (SELECT rating_id FROM nested GROUP BY rating_id HAVING count(*) > 1)) AS n_multi,
       (SELECT count(*) FROM nested t WHERE split = 'test' AND (t.user_id NOT IN (SELECT user_id FROM tr)
                                                               OR t.item_id NOT IN (SELECT item_id FROM tr))) AS n_cold_test,
       (SELECT count(*) FROM nested v WHERE split = 'validation' AND (v.user_id NOT IN (SELECT user_id FROM dv)
                                                               OR v.item_id NOT IN (SELECT item_id FROM dv))) AS n_cold_validation"""

RMSE_BY_ITEM_POPULARITY_SQL = f"""WITH {FINAL_SCORES_CTE}
SELECT CAST(length(CAST(b_item.n AS VARCHAR)) - 1 AS INTEGER) AS bucket, count(*) AS n,
       count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM scores s LEFT JOIN b_item ON s.item_id = b_item.item_id GROUP BY 1"""

CLIENT_RATING_STATS_SQL = f"""WITH {EVENTS_CTE}
SELECT client, count(*) AS n_events, count(*) FILTER (WHERE action = 'rate') AS n_rate,
       count(*) FILTER (WHERE action = 'unrate') AS n_unrate,
       avg(CASE WHEN action = 'rate' THEN rating END) AS avg_rating,
       count(*) FILTER (WHERE action = 'unrate') / count(*) AS unrate_share
FROM events GROUP BY client"""

RATINGS_QUARANTINE_SQL = f"""WITH classed AS (
  SELECT *, CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'null_field'
                 WHEN rating NOT IN {STAR_GRID_SQL} THEN 'off_grid' END AS bad
  FROM ratings
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rating, epoch_s) AS copy FROM classed WHERE bad IS NULL
)
SELECT user_id, item_id, rating, epoch_s, bad AS outcome FROM classed WHERE bad IS NOT NULL
UNION ALL
SELECT user_id, item_id, rating, epoch_s, 'duplicate' FROM numbered WHERE copy > 1"""

RATING_LINE_QUARANTINE_SQL = f"""WITH {RATING_LINES_CTE}
SELECT file_name, line_no, line,
       CASE WHEN body = '' THEN 'blank'
            WHEN len(parts) <> 4 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT IN {STAR_GRID_SQL} THEN 'off_grid'
            ELSE 'bad_time' END AS reason
FROM parsed WHERE NOT good"""

# The archive with all deliveries and events applied, as rows to fit on.
REFRESHED_CTE = f"""{VALID_CTE}, {RATING_LINES_CTE}, {EVENTS_CTE}, {MOVIE_LINES_CTE},
both_rows AS (
  SELECT user_id, item_id, rating, epoch_s FROM valid
  UNION ALL SELECT user_id, item_id, rating, epoch_s FROM good_lines
),
pairs AS (
  SELECT user_id, item_id, rating, epoch_s FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch_s DESC, rating DESC) AS r FROM both_rows
  ) WHERE r = 1
),
ev AS (
  SELECT user_id, item_id, action, rating AS ev_rating, CAST(floor(epoch_us(event_at) / 1000000) AS BIGINT) AS t
  FROM latest
),
j AS (
  SELECT coalesce(p.user_id, e.user_id) AS user_id, coalesce(p.item_id, e.item_id) AS item_id,
         p.rating, p.epoch_s, e.action, e.ev_rating, e.t,
         (e.t IS NOT NULL AND (p.epoch_s IS NULL OR e.t >= p.epoch_s)) AS newer
  FROM pairs p FULL JOIN ev e ON p.user_id = e.user_id AND p.item_id = e.item_id
),
applied AS (
  SELECT user_id, item_id,
         CASE WHEN newer AND action = 'rate' THEN ev_rating ELSE rating END AS rating,
         CASE WHEN newer AND action = 'rate' THEN t ELSE epoch_s END AS epoch_s
  FROM j WHERE NOT (newer AND action = 'unrate') AND (rating IS NOT NULL OR (newer AND action = 'rate'))
),
newest AS (
  SELECT item_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) AS r
    FROM changes WHERE item_id IS NOT NULL) WHERE r = 1
),
catalog AS (
  SELECT coalesce(n.item_id, m.item_id) AS item_id,
         CASE WHEN n.item_id IS NOT NULL THEN n.genres ELSE m.genres END AS genres
  FROM movies m FULL JOIN newest n ON m.item_id = n.item_id
),
fit_rows AS (
  SELECT a.user_id, a.item_id, a.rating, c.genres,
         CAST(year(make_timestamp(a.epoch_s * 1000000)) AS INTEGER) AS rating_year
  FROM applied a LEFT JOIN catalog c ON a.item_id = c.item_id
)"""

REFRESH_SERVING_MODEL_SQL = f"""WITH {REFRESHED_CTE},
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM fit_rows),
{_fit_ctes_flat(["item", "user", "genre", "year"], "fit_rows", "CAST(4.5 AS DOUBLE)", False)}
SELECT 'mean' AS effect, CAST(NULL AS VARCHAR) AS key, n, mu AS value FROM mu
UNION ALL SELECT 'item', CAST(item_id AS VARCHAR), n, b FROM b_item
UNION ALL SELECT 'user', CAST(user_id AS VARCHAR), n, b FROM b_user
UNION ALL SELECT 'genre', genres, n, b FROM b_genre
UNION ALL SELECT 'year', CAST(rating_year AS VARCHAR), n, b FROM b_year"""

QUERIES: dict[str, str] = {
    "enrich_ratings": ENRICH_RATINGS_SQL,
    "nested_split": NESTED_SPLIT_SQL,
    "outer_split": OUTER_SPLIT_SQL,
    "stratified_holdout": STRATIFIED_HOLDOUT_SQL,
    "cold_start_repair": COLD_START_REPAIR_SQL,
    "global_mean": GLOBAL_MEAN_SQL,
    "model_mean": MODEL_MEAN_SQL,
    "model_item": MODEL_ITEM_SQL,
    "model_item_user": MODEL_ITEM_USER_SQL,
    "model_item_user_clamped": MODEL_ITEM_USER_CLAMPED_SQL,
    "model_item_user_genre": MODEL_ITEM_USER_GENRE_SQL,
    "model_item_user_genre_year": MODEL_ITEM_USER_GENRE_YEAR_SQL,
    "final_model": FINAL_MODEL_SQL,
    "sweep_item_user": SWEEP_ITEM_USER_SQL,
    "sweep_item_user_year": SWEEP_ITEM_USER_YEAR_SQL,
    "sweep_all_effects": SWEEP_ALL_EFFECTS_SQL,
    "out_of_range_counts": OUT_OF_RANGE_COUNTS_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "yearly_rating_stats": YEARLY_RATING_STATS_SQL,
    "user_rating_stats": USER_RATING_STATS_SQL,
    "single_genre_stats": SINGLE_GENRE_STATS_SQL,
    "validate_ratings": VALIDATE_RATINGS_SQL,
    "half_star_share_by_year": HALF_STAR_SHARE_BY_YEAR_SQL,
    "item_stats_by_year": ITEM_STATS_BY_YEAR_SQL,
    "top_raters": TOP_RATERS_SQL,
    "dataset_density": DATASET_DENSITY_SQL,
    "monthly_rating_volume": MONTHLY_RATING_VOLUME_SQL,
    "user_rating_span": USER_RATING_SPAN_SQL,
    "user_activity_buckets": USER_ACTIVITY_BUCKETS_SQL,
    "repeated_pair_ratings": REPEATED_PAIR_RATINGS_SQL,
    "unknown_item_ratings": UNKNOWN_ITEM_RATINGS_SQL,
    "items_never_rated": ITEMS_NEVER_RATED_SQL,
    "replace_delimiter": REPLACE_DELIMITER_SQL,
    "split_repair_report": SPLIT_REPAIR_REPORT_SQL,
    "ingest_rating_lines": INGEST_RATING_LINES_SQL,
    "delivery_file_report": DELIVERY_FILE_REPORT_SQL,
    "ingest_movie_lines": INGEST_MOVIE_LINES_SQL,
    "merge_item_catalog": MERGE_ITEM_CATALOG_SQL,
    "merge_rating_updates": MERGE_RATING_UPDATES_SQL,
    "merge_events_into_ratings": MERGE_EVENTS_INTO_RATINGS_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "stream_dedupe_rating_events": STREAM_DEDUPE_RATING_EVENTS_SQL,
    "stream_latest_rating_state": STREAM_LATEST_RATING_STATE_SQL,
    "stream_item_running_stats": STREAM_ITEM_RUNNING_STATS_SQL,
    "fit_effect_tables": FIT_EFFECT_TABLES_SQL,
    "score_validation": SCORE_VALIDATION_SQL,
    "preview_predictions": PREVIEW_PREDICTIONS_SQL,
    "rmse_by_year": RMSE_BY_YEAR_SQL,
    "rmse_by_genre": RMSE_BY_GENRE_SQL,
    "rmse_by_user_activity": RMSE_BY_USER_ACTIVITY_SQL,
    "residual_histogram": RESIDUAL_HISTOGRAM_SQL,
    "split_strata": SPLIT_STRATA_SQL,
    "rating_profile": RATING_PROFILE_SQL,
    "best_lambda": BEST_LAMBDA_SQL,
    "model_leaderboard": MODEL_LEADERBOARD_SQL,
    "full_rating_study": FULL_RATING_STUDY_SQL,
    "final_model_reference_variant": FINAL_MODEL_TRAIN_GENRE_SQL,
    "tune_and_refit": TUNE_AND_REFIT_SQL,
    "item_effect_extremes": ITEM_EFFECT_EXTREMES_SQL,
    "genre_rating_stats": GENRE_RATING_STATS_SQL,
    "item_rating_stats": ITEM_RATING_STATS_SQL,
    "stream_ingest_rating_lines": STREAM_INGEST_RATING_LINES_SQL,
    "stream_score_events": STREAM_SCORE_EVENTS_SQL,
    "split_integrity_check": SPLIT_INTEGRITY_CHECK_SQL,
    "rmse_by_item_popularity": RMSE_BY_ITEM_POPULARITY_SQL,
    "client_rating_stats": CLIENT_RATING_STATS_SQL,
    "ratings_quarantine": RATINGS_QUARANTINE_SQL,
    "rating_line_quarantine": RATING_LINE_QUARANTINE_SQL,
}
