"""Evaluate approximations and models against exact results and holdout data, using DuckDB.

Each approximate or model job has a function of the same name. It takes a connection with the
job's output registered as the table ``result``, asserts the job's invariants, and returns any
metrics whose thresholds depend on the dataset size.
"""

from __future__ import annotations

from duckdb import DuckDBPyConnection
from pyspark.sql import SparkSession

from biblake.cli import get_batch_jobs
from biblake.statements import expand_sql
from tests.comparison import connect

_HOLDOUT_SPLIT_SQL = "(SELECT *, regexp_matches(item_key, '[0-9]$') AS held_out FROM ({{identified_works}}))"


def measure(spark: SparkSession, data_dir: str, name: str) -> tuple | None:
    """Run the job ``name`` and evaluate its output with the function of the same name."""
    with connect(data_dir) as conn:
        conn.register("result", get_batch_jobs()[name](spark, data_dir).toArrow())
        return globals()[name](conn)


def _fetch_one(conn: DuckDBPyConnection, sql: str) -> tuple:
    return conn.execute(expand_sql(sql)).fetchone()


def _assert_no_rows(conn: DuckDBPyConnection, sql: str) -> None:
    assert _fetch_one(conn, sql) is None


def _assert_same(conn: DuckDBPyConnection, left_sql: str, right_sql: str) -> None:
    _assert_no_rows(conn, f"({left_sql}) EXCEPT ALL ({right_sql})")
    _assert_no_rows(conn, f"({right_sql}) EXCEPT ALL ({left_sql})")


def _assert_counts_close(
    conn: DuckDBPyConnection, key: str, columns: list[str]
) -> None:
    for column in columns:
        _assert_no_rows(
            conn,
            f"""
            FROM result r JOIN exact e USING ({key})
            WHERE r.{column} IS NULL
               OR abs(r.{column} - e.{column})
                  > IF(e.{column} = 0, 0, greatest(2, 0.05 * e.{column}))
            """,
        )


def _assert_ranked(conn: DuckDBPyConnection, key: str, rank: str, value: str) -> None:
    _assert_no_rows(
        conn,
        f"""
        FROM result
        WINDOW ranked AS (PARTITION BY {key} ORDER BY {rank})
        QUALIFY score IS NULL
             OR score > lag(score) OVER ranked
             OR {rank} <> row_number() OVER ranked
             OR count(*) OVER (PARTITION BY {key}, {value}) > 1
        """,
    )


def approx_library_cardinalities(conn: DuckDBPyConnection) -> None:
    """Assert that work counts are exact and each estimate is within the larger of 5% or 2."""
    _fetch_one(
        conn,
        """
        CREATE TABLE exact AS
        SELECT coalesce(user_or_group_prefix, 'all') AS user_or_group_prefix,
               count(*) AS works,
               list_unique(flatten(list(creators))) AS distinct_creators,
               list_unique(flatten(list(tags))) AS distinct_tags,
               list_unique(flatten(list(automatic_tags))) AS distinct_automatic_tags,
               count(DISTINCT publication_title) AS distinct_venues
        FROM ({{works}}) GROUP BY ROLLUP (user_or_group_prefix)
        """,
    )
    _assert_same(
        conn,
        *(f"SELECT user_or_group_prefix, works FROM {t}" for t in ("result", "exact")),
    )
    dimensions = ["creators", "tags", "automatic_tags", "venues"]
    _assert_counts_close(
        conn, "user_or_group_prefix", [f"distinct_{name}" for name in dimensions]
    )


def approx_active_items(conn: DuckDBPyConnection) -> None:
    """Assert that every day has a row and each estimate is within the larger of 5% or 2."""
    _fetch_one(
        conn,
        """
        CREATE TABLE exact AS
        WITH days AS (
            SELECT unnest(range(min(synced::DATE), max(synced::DATE) + 1, INTERVAL 1 DAY)) AS day
            FROM stored_history
        )
        SELECT day::DATE AS sync_day,
               count(DISTINCT user_or_group_prefix || ' ' || item_key)
                   FILTER (synced::DATE = day) AS day_items,
               count(DISTINCT user_or_group_prefix || ' ' || item_key) AS window_items,
               count(DISTINCT user_or_group_prefix) AS window_libraries
        FROM days LEFT JOIN ({{key_events}}) ON synced::DATE BETWEEN day::DATE - 27 AND day::DATE
        GROUP BY day
        """,
    )
    _assert_same(conn, "SELECT sync_day FROM result", "SELECT sync_day FROM exact")
    _assert_counts_close(
        conn, "sync_day", ["day_items", "window_items", "window_libraries"]
    )


def approx_sync_lag_quantiles(conn: DuckDBPyConnection) -> None:
    """Assert exact record counts and that each quantile is an observed lag within 0.5% in rank."""
    _fetch_one(
        conn,
        """
        CREATE TABLE lags AS
        SELECT fetched_at::DATE AS fetch_day,
               date_diff('second', edited_at, date_trunc('second', fetched_at)) AS seconds,
               row_number() OVER (PARTITION BY fetch_day ORDER BY seconds) AS place
        FROM ({{edited_records}})
        """,
    )
    exact_counts_sql = "SELECT fetch_day, count(*) FROM lags GROUP BY ALL"
    _assert_same(conn, "SELECT fetch_day, records FROM result", exact_counts_sql)
    for percentile in (50, 90, 99):
        _assert_no_rows(
            conn,
            f"""
            FROM result ANTI JOIN lags
              ON lags.fetch_day = result.fetch_day AND seconds = lag_p{percentile}
             AND abs(place - {percentile} / 100 * records) <= 0.005 * records + 1
            """,
        )


def approx_frequent_tags(conn: DuckDBPyConnection) -> None:
    """Assert that all tags with >= 0.2% of uses appear, none under 0.1%, with error <= 0.1%."""
    _assert_no_rows(
        conn,
        """
        WITH exact AS (
            SELECT tag, count(DISTINCT item_key) AS uses, sum(uses) OVER () AS total
            FROM ({{tag_uses}}) GROUP BY tag
        )
        FROM exact FULL JOIN result USING (tag)
        WHERE IF(estimated_uses IS NULL, uses >= 0.002 * total,
                 total IS DISTINCT FROM total_uses
                 OR uses < 0.001 * total
                 OR abs(uses - estimated_uses) > 0.001 * total)
        """,
    )


def approx_similar_libraries(conn: DuckDBPyConnection) -> None:
    """Assert exact Jaccard scores, full recall of identical sets, and 90% recall at >= 0.6."""
    _fetch_one(
        conn,
        """
        CREATE TABLE exact AS
        WITH subjects AS (
            SELECT user_or_group_prefix AS library, tag, count(*) OVER (PARTITION BY library) AS n
            FROM ({{tag_uses}}) WHERE tag_kind = 'automatic' GROUP BY library, tag
            QUALIFY n >= 10
        )
        SELECT a.library AS first_library, b.library AS second_library,
               count(*) / (a.n + b.n - count(*)) AS similarity
        FROM subjects a JOIN subjects b USING (tag) WHERE a.library < b.library
        GROUP BY a.library, b.library, a.n, b.n HAVING similarity >= 0.5
        """,
    )
    _assert_no_rows(conn, "FROM result EXCEPT ALL FROM exact")
    _assert_no_rows(conn, "FROM exact WHERE similarity = 1 EXCEPT FROM result")
    _assert_no_rows(
        conn,
        """
        SELECT count(*) FROM (FROM exact WHERE similarity >= 0.6 EXCEPT FROM result)
        HAVING count(*) > (SELECT ceil(count(*) / 10) FROM exact WHERE similarity >= 0.6)
        """,
    )


def predict_item_type(conn: DuckDBPyConnection) -> tuple[int, int]:
    """Return holdout error counts for the model and a majority-class baseline."""
    select_labels = "SELECT item_key, held_out, item_type FROM"
    _assert_same(
        conn, f"{select_labels} result", f"{select_labels} {_HOLDOUT_SPLIT_SQL}"
    )
    _assert_no_rows(conn, "FROM result WHERE (confidence BETWEEN 0 AND 1) IS NOT TRUE")
    return _fetch_one(
        conn,
        """
        SELECT count(*) FILTER (predicted_type IS DISTINCT FROM item_type),
               count(*) FILTER (
                   item_type <> (SELECT mode(item_type) FROM result WHERE NOT held_out)
               )
        FROM result WHERE held_out
        """,
    )


def suggest_tags(conn: DuckDBPyConnection) -> tuple[int, int]:
    """Return holdout hit counts for the model and a baseline of the three most frequent tags."""
    _fetch_one(
        conn,
        f"""
        CREATE TABLE uses AS SELECT item_key, tag, held_out
        FROM ({{{{tag_uses}}}}) JOIN {_HOLDOUT_SPLIT_SQL} USING (item_key) WHERE tag_kind = 'manual'
        """,
    )
    _assert_ranked(conn, "item_key", "suggestion_rank", "tag")
    expected_counts_sql = f"SELECT item_key, 3 FROM {_HOLDOUT_SPLIT_SQL} WHERE held_out"
    _assert_same(
        conn, "SELECT item_key, count(*) FROM result GROUP BY ALL", expected_counts_sql
    )
    _assert_no_rows(
        conn, "SELECT tag FROM result EXCEPT SELECT tag FROM uses WHERE NOT held_out"
    )
    return _fetch_one(
        conn,
        """
        SELECT count(DISTINCT item_key) FILTER (score IS NOT NULL),
               count(DISTINCT item_key) FILTER (tag IN (
                   SELECT tag FROM uses WHERE NOT held_out
                   GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 3
               ))
        FROM uses LEFT JOIN result USING (item_key, tag) WHERE held_out
        """,
    )


def suggest_collections(conn: DuckDBPyConnection) -> tuple[int, int]:
    """Return holdout hit counts for the model and a largest-collection baseline."""
    _fetch_one(
        conn,
        f"""
        CREATE TABLE split AS FROM {_HOLDOUT_SPLIT_SQL};
        CREATE TABLE candidates AS
        SELECT user_or_group_prefix, list(collection_key ORDER BY n DESC, collection_key) AS keys
        FROM (
            SELECT user_or_group_prefix, collection_key, count(*) AS n
            FROM split JOIN stored_collections USING (user_or_group_prefix)
            WHERE NOT held_out AND list_contains(collections, collection_key) GROUP BY ALL
        ) GROUP BY ALL
        """,
    )
    eligible_sql = "split JOIN candidates USING (user_or_group_prefix)"
    _assert_same(
        conn,
        "SELECT item_key FROM result",
        f"SELECT item_key FROM {eligible_sql} WHERE held_out",
    )
    predictions_sql = (
        f"{eligible_sql} JOIN result USING (item_key, user_or_group_prefix)"
    )
    _assert_no_rows(conn, "FROM result WHERE score IS NULL")
    _assert_no_rows(
        conn, f"FROM {predictions_sql} WHERE NOT list_contains(keys, suggested_key)"
    )
    return _fetch_one(
        conn,
        f"""
        SELECT count(*) FILTER (list_contains(collections, suggested_key)),
               count(*) FILTER (list_contains(collections, keys[1]))
        FROM {predictions_sql}
        """,
    )


def topic_groups(conn: DuckDBPyConnection) -> tuple[int, float, float]:
    """Return the topic count, the largest topic's share, and the same-venue lift within topics."""
    with_text_sql = (
        "SELECT item_key FROM ({{works}}) WHERE title <> '' OR abstract_note <> ''"
    )
    _assert_same(
        conn, "SELECT item_key FROM result WHERE topic BETWEEN 0 AND 19", with_text_sql
    )

    def count_pairs_sql(group_by: str) -> str:
        return f"""(
            SELECT sum(n * (n - 1)) FROM (
                SELECT count(*) AS n FROM result WHERE publication_title IS NOT NULL GROUP BY {group_by}
            )
        )"""

    return _fetch_one(
        conn,
        f"""
        SELECT count(*), max(n) / sum(n),
               {count_pairs_sql("topic, publication_title")} / {count_pairs_sql("topic")}
               / ({count_pairs_sql("publication_title")} / {count_pairs_sql("()")})
        FROM (SELECT count(*) AS n FROM result GROUP BY topic)
        """,
    )


def recommend_works(conn: DuckDBPyConnection) -> tuple[int, int]:
    """Return holdout hit counts for the model and a DOI popularity baseline."""
    _fetch_one(
        conn,
        f"""
        CREATE TABLE held AS
        SELECT DISTINCT user_or_group_prefix, clean_doi, held_out
        FROM {_HOLDOUT_SPLIT_SQL} WHERE clean_doi <> '';
        CREATE TABLE eligible AS
        FROM (SELECT DISTINCT user_or_group_prefix FROM held WHERE NOT held_out)
        CROSS JOIN (SELECT clean_doi, count(*) AS holders FROM held WHERE NOT held_out GROUP BY ALL)
        ANTI JOIN (FROM held WHERE NOT held_out) USING (user_or_group_prefix, clean_doi)
        """,
    )
    _assert_ranked(conn, "user_or_group_prefix", "recommendation_rank", "clean_doi")
    _assert_no_rows(
        conn, "FROM result ANTI JOIN eligible USING (user_or_group_prefix, clean_doi)"
    )
    _assert_same(
        conn,
        "SELECT user_or_group_prefix, count(*) FROM result GROUP BY ALL",
        "SELECT user_or_group_prefix, least(count(*), 5) FROM eligible GROUP BY 1",
    )
    baseline_sql = """(
        FROM eligible QUALIFY row_number() OVER (
            PARTITION BY user_or_group_prefix ORDER BY holders DESC, clean_doi
        ) <= 5
    )"""
    hits_sql = (
        "SELECT count(*) FROM {} JOIN held USING (user_or_group_prefix, clean_doi)"
    )
    return _fetch_one(
        conn, f"SELECT ({hits_sql.format('result')}), ({hits_sql.format(baseline_sql)})"
    )


def forecast_sync_load(conn: DuckDBPyConnection) -> tuple[float, float]:
    """Return the mean absolute errors of the forecast and a prior four-week mean baseline."""
    _fetch_one(
        conn,
        """
        CREATE TABLE days AS
        SELECT last_day - age::INT AS day, age,
               (SELECT count(DISTINCT (user_or_group_prefix, synced, version_from, version_to))
                FROM stored_history WHERE synced::DATE = last_day - age::INT) AS syncs
        FROM (SELECT max(synced)::DATE AS last_day, unnest(range(56)) AS age FROM stored_history)
        """,
    )
    valid_sql = "SELECT sync_day, actual_syncs FROM result WHERE forecast_syncs BETWEEN 0 AND 1e12"
    _assert_same(conn, valid_sql, "SELECT day, syncs FROM days WHERE age < 28")
    return _fetch_one(
        conn,
        """
        SELECT avg(abs(actual_syncs - forecast_syncs)),
               avg(abs(actual_syncs - (SELECT avg(syncs) FROM days WHERE age >= 28)))
        FROM result
        """,
    )
