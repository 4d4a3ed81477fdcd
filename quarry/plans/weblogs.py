"""Jobs over the web-server access log, document texts and product-rating lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, ordered, text
from quarry.operators.udfs import change_points, frequent_values
from quarry.session import materialize
from quarry.sources import text as parsers
from quarry.sources.store import TableStore, resumable_run
from quarry.sources.tables import Tables, table_path

DIVISION_DATES = [dt.date(2016, 3, 1), dt.date(2016, 3, 2), dt.date(2016, 3, 3)]
DAY1, DAY2 = dt.date(2016, 3, 1), dt.date(2016, 3, 2)
TOP_K = 10

# The access-log parse restated for DuckDB (RE2 syntax), shared by the log checks below.
_PARSED_LOG_SQL = r"""
parsed AS (
  SELECT line_id,
         regexp_extract(line, '^(\S+) (\S+) (\S+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}):(\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)$',
                        ['host','ident','user_name','d','t','z','method','path','protocol','status','size']) AS m
  FROM access_log),
ok AS (
  SELECT line_id, m.host, m.path, CAST(try_strptime(m.d, '%d/%b/%Y') AS DATE) AS local_date,
         TRY_CAST(m.status AS INTEGER) AS status,
         CASE WHEN m.size = '-' THEN 0 ELSE TRY_CAST(m.size AS BIGINT) END AS size
  FROM parsed WHERE m.host <> '')
"""


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows, one per line; unparseable lines flagged and written to a quarantine table."""
    parsed = parsers.parse_access_log(Tables(spark, root).access_log)
    store = TableStore(spark)
    out = store.write_version(parsed, "access_log_parsed")
    store.write_version(
        Tables(spark, root).access_log.join(out.where("bad").select("line_id"), "line_id", "left_semi"),
        "access_log_quarantine",
    )
    return out


PARSE_ACCESS_LOG_SQL = r"""
WITH p AS (
  SELECT line_id,
         regexp_extract(line, '^(\S+) (\S+) (\S+) \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}):(\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)$',
                        ['host','ident','user_name','d','t','z','method','path','protocol','status','size']) AS m
  FROM access_log),
q AS (SELECT line_id, m, m.host <> '' AS good FROM p)
SELECT line_id,
       CASE WHEN good THEN m.host END AS host,
       CASE WHEN good THEN m.ident END AS ident,
       CASE WHEN good THEN m.user_name END AS user_name,
       CASE WHEN good THEN try_strptime(m.d || ':' || m.t || ' ' || m.z, '%d/%b/%Y:%H:%M:%S %z') END AS ts,
       CASE WHEN good THEN CAST(try_strptime(m.d, '%d/%b/%Y') AS DATE) END AS local_date,
       CASE WHEN good THEN m.method END AS method,
       CASE WHEN good THEN m.path END AS path,
       CASE WHEN good THEN m.protocol END AS protocol,
       CASE WHEN good THEN TRY_CAST(m.status AS INTEGER) END AS status,
       CASE WHEN good THEN (CASE WHEN m.size = '-' THEN 0 ELSE TRY_CAST(m.size AS BIGINT) END) END AS size,
       NOT good AS bad
FROM q
"""


def _parsed_ok(spark: SparkSession, root: str) -> DataFrame:
    return parsers.parse_access_log(Tables(spark, root).access_log).where(~F.col("bad") & F.col("ts").isNotNull() & F.col("local_date").isNotNull())


def hosts_on_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Hosts with requests on every listed local date (relational division)."""
    return text.present_on_all(_parsed_ok(spark, root), "host", "local_date", DIVISION_DATES)


HOSTS_ON_ALL_DAYS_SQL = (
    "WITH " + _PARSED_LOG_SQL + """
SELECT host FROM ok WHERE local_date IN (DATE '2016-03-01', DATE '2016-03-02', DATE '2016-03-03')
GROUP BY host HAVING count(DISTINCT local_date) = 3
"""
)


def host_urls_two_days(spark: SparkSession, root: str) -> DataFrame:
    """For hosts seen on both days, each day's requested paths in line order."""
    return text.cogroup_days(
        _parsed_ok(spark, root), "host", "local_date", "path", "line_id", DAY1, DAY2, ("paths_day1", "paths_day2")
    )


HOST_URLS_TWO_DAYS_SQL = (
    "WITH " + _PARSED_LOG_SQL + """
SELECT host,
       list(path ORDER BY line_id) FILTER (WHERE local_date = DATE '2016-03-01') AS paths_day1,
       list(path ORDER BY line_id) FILTER (WHERE local_date = DATE '2016-03-02') AS paths_day2
FROM ok WHERE local_date IN (DATE '2016-03-01', DATE '2016-03-02')
GROUP BY host HAVING count(DISTINCT local_date) = 2
"""
)


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct hosts and bytes per local day and status."""
    return text.daily_status_counts(_parsed_ok(spark, root))


DAILY_STATUS_COUNTS_SQL = (
    "WITH " + _PARSED_LOG_SQL + """
SELECT local_date, status, count(*) AS hits, count(DISTINCT host) AS hosts, CAST(sum(size) AS BIGINT) AS bytes
FROM ok GROUP BY local_date, status
"""
)


def approx_distinct_hosts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hosts per local day (HyperLogLog++, 1% relative standard error)."""
    return text.approx_distinct_per_day(_parsed_ok(spark, root), "host", 0.01)


EXACT_HOSTS_PER_DAY_SQL = (
    "WITH " + _PARSED_LOG_SQL + """
SELECT local_date, CAST(count(DISTINCT host) AS DOUBLE) AS approx_hosts FROM ok GROUP BY local_date
"""
)


def long_lines(spark: SparkSession, root: str) -> DataFrame:
    """Document lines with more than ten words."""
    return text.long_lines(Tables(spark, root).documents, more_than=10)


LONG_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM documents WHERE text IS NOT NULL),
w AS (SELECT doc_id, line_no, line, regexp_extract_all(line, '[^ \t\r\n\f\v]+') AS ws FROM l)
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, ws[1] AS first_word, line, CAST(len(ws) AS INTEGER) AS n_words
FROM w WHERE len(ws) > 10
"""


def bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent single-space token pairs counted over all document texts."""
    return text.bigram_counts(Tables(spark, root).documents)


BIGRAM_COUNTS_SQL = """
WITH t AS (SELECT string_split(text, ' ') AS l FROM documents WHERE text IS NOT NULL),
i AS (SELECT l, unnest(range(1, len(l))) AS k FROM t)
SELECT l[k] AS first, l[k + 1] AS second, count(*) AS n FROM i GROUP BY 1, 2
"""

_EDGES_SQL = r"""
e AS (SELECT DISTINCT string_split(line, ' ')[1] AS user_id, string_split(line, ' ')[2] AS product_id
      FROM ratings
      WHERE regexp_full_match(string_split(line, ' ')[1], 'user[0-9]+')
        AND regexp_full_match(coalesce(string_split(line, ' ')[2], ''), 'product[0-9]+'))
"""


def read_rating_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user-product edges from raw rating lines."""
    return parsers.rating_edges(Tables(spark, root).ratings)


READ_RATING_EDGES_SQL = "WITH " + _EDGES_SQL + "SELECT user_id, product_id FROM e"


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Users per degree, a degree being a user's count of distinct rated products."""
    return graph.degree_distribution(parsers.rating_edges(Tables(spark, root).ratings))


DEGREE_DISTRIBUTION_SQL = (
    "WITH " + _EDGES_SQL + """
SELECT degree, count(*) AS n_users FROM (SELECT user_id, count(*) AS degree FROM e GROUP BY user_id) GROUP BY degree
"""
)


def top_products_by_raters(spark: SparkSession, root: str) -> DataFrame:
    """The ten products rated by the most distinct users."""
    return graph.top_by_degree(parsers.rating_edges(Tables(spark, root).ratings), "product_id", "user_id", TOP_K)


TOP_PRODUCTS_BY_RATERS_SQL = (
    "WITH " + _EDGES_SQL + """
SELECT product_id, count(*) AS n_users,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS position
FROM e GROUP BY product_id ORDER BY n_users DESC, product_id LIMIT 10
"""
)


def matching_round(spark: SparkSession, root: str) -> DataFrame:
    """One greedy matching round over all rating edges, from an empty matching."""
    return graph.matching_round(parsers.rating_edges(Tables(spark, root).ratings))


MATCHING_ROUND_SQL = (
    "WITH " + _EDGES_SQL + """,
pick AS (SELECT user_id, min(product_id) AS product_id FROM e GROUP BY user_id)
SELECT min(user_id) AS user_id, product_id FROM pick GROUP BY product_id
"""
)


def greedy_matching(spark: SparkSession, root: str) -> DataFrame:
    """Matching rounds until none adds an edge; each round is stored, so a stopped run resumes at the next call."""
    with resumable_run(spark, "greedy_matching", [table_path(root, "ratings")]) as state:
        return graph.greedy_matching(parsers.rating_edges(Tables(spark, root).ratings), state_path=state)


#: Ratings older than this many unix seconds belong to the stored matching.
STORED_BEFORE = 1_350_000_000


def extend_matching(spark: SparkSession, root: str) -> DataFrame:
    """Store the matching of the older ratings, then extend it over all ratings, keeping every stored pair."""
    edges = materialize(parsers.timed_rating_edges(Tables(spark, root).ratings, STORED_BEFORE), "rating_edges")
    stored = TableStore(spark).write_version(graph.greedy_matching(edges.where("old")), "matching")
    return graph.greedy_matching(edges, start=stored)


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that at least one user in a hundred rated both of."""
    return graph.frequent_pairs(parsers.rating_edges(Tables(spark, root).ratings))


FREQUENT_PRODUCT_PAIRS_SQL = (
    "WITH " + _EDGES_SQL + """,
n AS (SELECT count(DISTINCT user_id) AS n FROM e),
f AS (SELECT product_id, count(*) AS c FROM e GROUP BY product_id HAVING c * 100 >= (SELECT n FROM n)),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_users
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.product_id < b.product_id
      WHERE a.product_id IN (SELECT product_id FROM f) AND b.product_id IN (SELECT product_id FROM f)
      GROUP BY 1, 2 HAVING n_users * 100 >= (SELECT n FROM n))
SELECT product_a, product_b, n_users, n_users / a.c AS a_to_b, n_users / b.c AS b_to_a,
       n_users * (SELECT n FROM n) / (a.c * b.c) AS lift
FROM p JOIN f a ON a.product_id = product_a JOIN f b ON b.product_id = product_b
"""
)


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each host's requests grouped into visits, a pause of over thirty minutes starting a new one."""
    return ordered.web_sessions(_parsed_ok(spark, root))


WEB_SESSIONS_SQL = (
    "WITH " + _PARSED_LOG_SQL + """,
r AS (SELECT line_id, m.host, m.path, CASE WHEN m.size = '-' THEN 0 ELSE TRY_CAST(m.size AS BIGINT) END AS size,
             try_strptime(m.d || ':' || m.t || ' ' || m.z, '%d/%b/%Y:%H:%M:%S %z') AS ts
      FROM parsed WHERE m.host <> ''),
o AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY host ORDER BY ts, line_id) > INTERVAL 30 MINUTE, true) AS opens
      FROM r WHERE ts IS NOT NULL),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY host ORDER BY ts, line_id) AS visit FROM o)
SELECT host, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_requests, count(DISTINCT path) AS n_paths,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes, arg_min(path, (ts, line_id)) AS entry_path
FROM s GROUP BY host, visit
"""
)


def popular_paths_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The most requested paths of each day, estimated in bounded memory however many paths the log holds."""
    found = frequent_values(_parsed_ok(spark, root), ["local_date"], "path", name="n_requests")
    return found.withColumnRenamed("total", "day_requests")


EXACT_PATHS_PER_DAY_SQL = (
    "WITH " + _PARSED_LOG_SQL + """
SELECT local_date, path, count(*) AS n FROM ok WHERE local_date IS NOT NULL GROUP BY ALL
"""
)


def rating_change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each product's ratings turned lastingly better or worse."""
    return change_points(parsers.rating_events(Tables(spark, root).ratings))
