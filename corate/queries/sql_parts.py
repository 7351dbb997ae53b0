"""Common table expressions (CTEs) shared by the DuckDB reference queries.

Throughout, ``u`` is the user ID, ``b`` the business ID and ``s`` the star rating.
"""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"

RATINGS = f"""ratings AS (
    SELECT user_id AS u, business_id AS b, arg_max(stars, rating_id) AS s,
           max(rating_id) AS rating_id, count(*) AS n_versions
    FROM ratings_train WHERE {HAS_IDS} AND isfinite(stars) GROUP BY ALL)"""

RATERS = f"""raters AS (
    SELECT DISTINCT user_id AS u, business_id AS b FROM ratings_train WHERE {HAS_IDS})"""

HELD_OUT = f"""requests AS (
    SELECT DISTINCT user_id AS u, business_id AS b FROM ratings_val WHERE {HAS_IDS}),
truth AS (
    SELECT user_id AS u, business_id AS b, stars AS s
    FROM ratings_val WHERE {HAS_IDS} AND isfinite(stars))"""

EVENTS = f"""events AS (
    SELECT DISTINCT * FROM rating_feed WHERE {HAS_IDS} AND (withdrawn OR isfinite(stars))),
decided AS (
    SELECT user_id AS u, business_id AS b, if(withdrawn, NULL, stars) AS s,
           withdrawn, event_id, rated_at
    FROM events
    QUALIFY row_number() OVER (PARTITION BY u, b ORDER BY rated_at DESC, event_id DESC) = 1)"""

MERGED = f"""{RATINGS}, {EVENTS},
merged AS (
    SELECT u, b, coalesce(d.s, r.s) AS s,
           CASE WHEN event_id IS NULL THEN 'kept' WHEN r.s IS NULL THEN 'inserted'
                ELSE 'updated' END AS origin
    FROM ratings r FULL JOIN decided d USING (u, b) WHERE withdrawn IS NOT TRUE)"""

PEARSON_WEIGHT = """CASE WHEN min(x.s) = max(x.s) OR min(y.s) = max(y.s) THEN 1
    WHEN 1 + corr(x.s, y.s) < 1e-12 THEN 0 ELSE 1 + corr(x.s, y.s) END"""


def parsed_lines_cte(name: str) -> str:
    """Build CTE ``name`` that parses ``<name>_lines``, with null for empty or invalid fields."""
    return f"""{name} AS (
    SELECT line_no, file_name, len(f) AS n_fields, nullif(f[1], '') AS u, nullif(f[2], '') AS b,
           if(regexp_full_match(f[3], ' *-?[0-9]+([.][0-9]+)? *'),
              try_cast(f[3] AS DOUBLE), NULL) AS s,
           line_text = (SELECT arg_min(line_text, line_no) FROM {name}_lines) AS is_header
    FROM (SELECT *, string_split(line_text, ',') AS f FROM {name}_lines))"""


FILE_INPUTS = f"""{parsed_lines_cte("train")}, {parsed_lines_cte("val")},
ratings AS (
    SELECT u, b, arg_max(s, line_no) AS s FROM train
    WHERE NOT is_header AND u IS NOT NULL AND b IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
asked AS (SELECT u, b, s FROM val WHERE NOT is_header AND u IS NOT NULL AND b IS NOT NULL),
requests AS (SELECT DISTINCT u, b FROM asked),
truth AS (SELECT * FROM asked WHERE s IS NOT NULL)"""


def jaccard_cte(name: str, table: str, id_col: str = "b") -> str:
    """Build a Jaccard CTE of (id_1, id_2, n_common, weight) for all overlapping ordered pairs."""
    return f"""{name} AS (
    WITH sized AS (SELECT u, b, count(*) OVER (PARTITION BY {id_col}) AS n FROM {table})
    SELECT x.{id_col} AS id_1, y.{id_col} AS id_2, count(*) AS n_common,
           count(*) / (x.n + y.n - count(*)) AS weight
    FROM sized x JOIN sized y USING ({_other_axis_column(id_col)}) GROUP BY x.{id_col}, y.{id_col}, x.n, y.n)"""


def pearson_cte(name: str, table: str, id_col: str = "b") -> str:
    """Build a Pearson CTE of (id_1, id_2, n_common, weight) for all overlapping ordered pairs."""
    return f"""{name} AS (
    SELECT x.{id_col} AS id_1, y.{id_col} AS id_2, count(*) AS n_common, {PEARSON_WEIGHT} AS weight
    FROM {table} x JOIN {table} y USING ({_other_axis_column(id_col)}) GROUP BY x.{id_col}, y.{id_col})"""


REQUEST_STATS = """user_means AS (
    SELECT u, avg(s) AS user_mean, count(*) AS n_rated FROM ratings GROUP BY u),
business_means AS (SELECT b, avg(s) AS business_mean FROM ratings GROUP BY b),
known AS (
    SELECT *, (SELECT avg(s) FROM ratings) AS global_mean,
           coalesce(user_mean, business_mean, (SELECT avg(s) FROM ratings)) AS fallback
    FROM requests LEFT JOIN user_means USING (u) LEFT JOIN business_means USING (b))"""


def _other_axis_column(column: str) -> str:
    return "u" if column == "b" else "b"


def _predictions_cte(name: str, offset: str) -> str:
    return f"""{name} AS (
    SELECT k.*, if(total > 0, {offset} + voted / total, fallback) AS prediction,
           CASE WHEN user_mean IS NULL AND business_mean IS NULL THEN 'cold_both'
                WHEN user_mean IS NULL THEN 'cold_user' WHEN business_mean IS NULL THEN 'cold_item'
                WHEN total IS NULL THEN 'no_neighbors' WHEN total = 0 THEN 'zero_weight'
                ELSE 'neighbors' END AS basis
    FROM known k LEFT JOIN (
        SELECT u, b, sum(weight) AS total, sum(weight * vote) AS voted
        FROM {name}_votes GROUP BY ALL) USING (u, b))"""


def _item_votes_cte(name: str, threshold: float) -> str:
    return f"""{name}_votes AS (
    SELECT q.u, q.b, id_2 AS neighbor, n_common, weight, r.s AS vote
    FROM requests q JOIN ratings r USING (u) JOIN {name}_weights ON id_1 = q.b AND id_2 = r.b
    WHERE weight >= {threshold}::DOUBLE)"""


# Each method requires ``ratings``, ``requests`` and ``REQUEST_STATS``, and defines a CTE named
# after the method.
USER_CF = f"""{pearson_cte("user_cf_weights", "ratings", "u")},
user_cf_votes AS (
    SELECT q.u, q.b, id_2 AS neighbor, n_common, weight, r.s - m.user_mean AS vote
    FROM requests q JOIN ratings r USING (b) JOIN user_cf_weights ON id_1 = q.u AND id_2 = r.u
    JOIN user_means m ON m.u = r.u),
{_predictions_cte("user_cf", "user_mean")}"""

ITEM_CF = f"""{pearson_cte("item_cf_weights", "ratings")},
{_item_votes_cte("item_cf", 0.0)},
{_predictions_cte("item_cf", "0")}"""

ITEM_JACCARD = f"""{jaccard_cte("item_jaccard_weights", "ratings")},
{_item_votes_cte("item_jaccard", 0.6)},
{_predictions_cte("item_jaccard", "0")}"""
