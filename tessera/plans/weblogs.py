"""Web access logs in combined format: parsing, top pages, approximate distinct visitors.

Parsing evaluates one validating ``rlike`` and one ``regexp_replace`` per line
(the replacement joins the captured groups with a separator that is then
split), instead of one regular-expression evaluation per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import ranked_top
from tessera.sources.tables import read_table

# Combined log format: ip, identity, user, [time +0000], "method uri protocol",
# status, size, "referer", "agent" -- the agent runs to the last quote of the line.
COMBINED = (r'^(\S+) (?:\S+) (?:\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000\] '
            r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "(.*)"$')
_SEP = "\u0001\u0002"
_FIELDS = {"ip": 1, "time": 2, "method": 3, "uri": 4, "protocol": 5, "status": 6, "size": 7,
           "referer": 8, "agent": 9}


def parse_access_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per well-formed log line: client, UTC time, request, status, size, agent."""
    order = sorted(_FIELDS.items(), key=lambda kv: kv[1])
    replacement = _SEP.join(f"${i}" for _, i in order)
    parts = F.split(F.regexp_replace(F.col(col), COMBINED, replacement), _SEP, len(order))
    named = {name: F.get(parts, pos) for pos, (name, _) in enumerate(order)}
    good = lines.where(F.col(col).rlike(COMBINED))
    return good.select(
        "log_file", "line_no", named["ip"].alias("ip"),
        F.try_to_timestamp(F.concat(named["time"], F.lit(" +0000")),
                           F.lit("dd/MMM/yyyy:HH:mm:ss xx")).alias("ts"),
        named["method"].alias("method"), named["uri"].alias("uri"),
        named["protocol"].alias("protocol"), named["status"].cast("int").alias("response"),
        F.when(named["size"] != "-", named["size"].try_cast("bigint")).alias("size"),
        named["referer"].alias("referer"), named["agent"].alias("agent"))


def top_pages(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested URIs with request counts per response class."""
    klass = F.substring(F.col("response").cast("string"), 1, 1)
    pages = parsed.groupBy("uri").agg(
        F.count(F.lit(1)).alias("visits"),
        *[F.count_if(klass == d).alias(f"n_{d}xx") for d in "2345"])
    top = ranked_top(pages, [F.col("visits").desc(), F.col("uri").asc()], k)
    return top.select("rank", "uri", "visits", "n_2xx", "n_3xx", "n_4xx", "n_5xx")


def distinct_visitors_approx(parsed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per URI: exact request count and a HyperLogLog++ estimate of distinct client IPs.

    The sketch is merged map-side like any aggregate, so memory per group is a
    few kilobytes however many requests or visitors a page has.
    """
    return parsed.groupBy("uri").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("visitors"))


def daily_traffic(parsed: DataFrame) -> DataFrame:
    """Per UTC day: requests, distinct clients, bytes sent and server errors.

    The day is computed from epoch seconds, so it does not depend on the
    session time zone.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    return parsed.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("response") >= 500).alias("server_errors"))


def visit_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client: a request more than ``gap_seconds`` after the previous one starts a new visit.

    Requests are first combined per time slot of the length of the gap.  Two requests of one
    slot are never further apart than the gap, so a slot belongs to one visit, and only slots
    have to be put in order: a crawler with a third of all requests is a few dozen rows a day.
    Requests without a valid time are a visit of their own, numbered first.
    """
    visitor = ["ip", "agent"]
    seconds = F.unix_seconds("ts")
    pages = parsed.groupBy(*visitor, (seconds - F.pmod(seconds, F.lit(gap_seconds))).alias("slot"), "uri").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("response") >= 400).alias("errors"))
    slots = pages.groupBy(*visitor, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy(*visitor).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = slots.withColumn("starts", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.select(*[F.col(c).alias(f"of_{c}") for c in (*visitor, "slot")],
                             F.sum("starts").over(by_time).cast("int").alias("visit_no"))
    same_slot = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*visitor, "slot")]
    latest_first = F.struct((-F.unix_micros("last")).alias("back"), "uri")
    return (pages.join(numbered, same_slot)
            .groupBy(*visitor, "visit_no").agg(
                F.min("first").alias("started"), F.max("last").alias("ended"),
                F.sum("requests").alias("n_requests"), F.count_distinct("uri").alias("n_pages"),
                F.sum("errors").alias("n_errors"), F.min(F.struct("first", "uri"))["uri"].alias("entry_page"),
                F.min(latest_first)["uri"].alias("exit_page")))


def query_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits in the access logs, with a pause of over 30 minutes between two of them."""
    return visit_sessions(query_parse_access_log(spark, root))


def query_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct clients, bytes and server errors per day of the access logs."""
    return daily_traffic(query_parse_access_log(spark, root))


def query_parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed access-log lines parsed into fields."""
    return parse_access_log(read_table(spark, root, "access_lines"))


def query_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested pages with counts per response class."""
    return top_pages(query_parse_access_log(spark, root))


def query_distinct_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per page: request count and approximate distinct clients."""
    return distinct_visitors_approx(query_parse_access_log(spark, root))


# Expected-result SQL (DuckDB) -------------------------------------------------------

_PARSED_CTE = """
parsed AS (
  SELECT log_file, line_no, regexp_extract(line, '{re}', 1) AS ip,
         CAST(strptime(regexp_extract(line, '{re}', 2), '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS ts,
         regexp_extract(line, '{re}', 3) AS method, regexp_extract(line, '{re}', 4) AS uri,
         regexp_extract(line, '{re}', 5) AS protocol,
         CAST(regexp_extract(line, '{re}', 6) AS INTEGER) AS response,
         TRY_CAST(nullif(regexp_extract(line, '{re}', 7), '-') AS BIGINT) AS size,
         regexp_extract(line, '{re}', 8) AS referer, regexp_extract(line, '{re}', 9) AS agent
  FROM access_lines WHERE regexp_matches(line, '{re}'))""".format(re=COMBINED.replace("'", "''"))

PARSE_ACCESS_LOG_SQL = "WITH " + _PARSED_CTE + "\nSELECT * FROM parsed"

TOP_PAGES_SQL = "WITH " + _PARSED_CTE + """,
p AS (SELECT uri, count(*)::BIGINT AS visits,
             count(*) FILTER (WHERE CAST(response AS VARCHAR) LIKE '2%')::BIGINT AS n_2xx,
             count(*) FILTER (WHERE CAST(response AS VARCHAR) LIKE '3%')::BIGINT AS n_3xx,
             count(*) FILTER (WHERE CAST(response AS VARCHAR) LIKE '4%')::BIGINT AS n_4xx,
             count(*) FILTER (WHERE CAST(response AS VARCHAR) LIKE '5%')::BIGINT AS n_5xx
      FROM parsed GROUP BY uri)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, uri) AS INTEGER) AS rank, *
FROM p ORDER BY visits DESC, uri LIMIT 10
"""

DAILY_TRAFFIC_SQL = "WITH " + _PARSED_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*)::BIGINT AS requests, count(DISTINCT ip)::BIGINT AS clients,
       coalesce(sum(size), 0)::BIGINT AS bytes, count(*) FILTER (WHERE response >= 500)::BIGINT AS server_errors
FROM parsed GROUP BY 1
"""

VISIT_SESSIONS_SQL = "WITH " + _PARSED_CTE + """,
paused AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip, agent ORDER BY ts) > INTERVAL 30 MINUTE, true)
             AS starts FROM parsed),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY ip, agent ORDER BY ts)::INTEGER AS visit_no
             FROM paused)
SELECT ip, agent, visit_no, min(ts) AS started, max(ts) AS ended, count(*)::BIGINT AS n_requests,
       count(DISTINCT uri)::BIGINT AS n_pages, count(*) FILTER (WHERE response >= 400)::BIGINT AS n_errors,
       first(uri ORDER BY ts, uri) AS entry_page, first(uri ORDER BY ts DESC, uri) AS exit_page
FROM numbered GROUP BY ip, agent, visit_no
"""
