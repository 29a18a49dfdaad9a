"""Access-log audit: lockouts, recent attempts, daily activity, suspicious users.

The lockout rule: within a user's attempts ordered by time (failures before
successes at equal time), every third consecutive failure starts a 60-second
lock and a success resets the count. Exact repeated log rows count once.

The count of consecutive failures at an attempt is F - G, where F is the
running number of failures and G is the value F had at the latest success.
Both are computed per (user, hour) with a carry from earlier hours, so a user
with a large share of all attempts is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from notaspark.functions import columns as C

LOCK_SECONDS = 60
FAILURES_PER_LOCK = 3


def access_log(attempts: DataFrame) -> DataFrame:
    """The typed access log: username verbatim, ts as timestamp_ntz, success."""
    return attempts.select(F.col("username").cast("string"),
                           F.col("ts").cast("timestamp_ntz"),
                           F.col("success").cast("boolean"))


def locked_until(ts: str) -> Column:
    """The end of a lock that starts at ``ts``."""
    return F.col(ts) + F.expr(f"INTERVAL {LOCK_SECONDS} SECONDS")


def failed_login_streaks(attempts: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row per lockout: username, ts, failures_in_run (3, 6, ...), locked_until.

    Rows are shuffled once, by (user, time bucket). Inside a bucket a window
    gives the local failure count f and its value at the latest local success;
    a small per-bucket table carries, in bucket order, the failures before the
    bucket and F at the latest earlier success.
    """
    # One hash partitioning by (user, bucket) serves the de-duplication and
    # the window; the bucket is a function of ts, so it does not split repeats.
    log = (access_log(attempts)
           .withColumn("bucket", F.date_trunc(bucket, F.col("ts")))
           .repartition("username", "bucket")
           .dropDuplicates(["username", "ts", "success", "bucket"])
           .withColumn("is_fail", F.when(F.col("success"), 0).otherwise(1).cast("bigint")))
    keys = ["username", "bucket"]
    within = (Window.partitionBy(*keys).orderBy("ts", "success")
              .rowsBetween(Window.unboundedPreceding, 0))
    local_f = F.sum("is_fail").over(within)
    local = (log.withColumn("f", local_f)
             .withColumn("g", F.max(F.when(F.col("success"), F.col("f"))).over(within)))
    summary = local.groupBy(*keys).agg(F.sum("is_fail").alias("fails"),
                                       F.max(F.when(F.col("success"), F.col("f"))).alias("g_end"))
    before = Window.partitionBy("username").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    carries = (summary.withColumn("carry_f", F.coalesce(F.sum("fails").over(before), zero))
               .withColumn("g_abs", F.col("carry_f") + F.col("g_end"))
               .withColumn("carry_g", F.coalesce(F.last("g_abs", ignorenulls=True).over(before),
                                                 zero))
               .select(*keys, "carry_f", "carry_g"))
    scanned = local.join(carries, keys, "inner")
    total_f = F.col("carry_f") + F.col("f")
    at_success = F.coalesce(F.col("carry_f") + F.col("g"), F.col("carry_g"))
    return (scanned.where(~F.col("success"))
            .withColumn("failures_in_run", (total_f - at_success).cast("int"))
            .where(F.col("failures_in_run") % FAILURES_PER_LOCK == 0)
            .select("username", "ts", "failures_in_run", locked_until("ts").alias("locked_until")))


def ts_display(ts="ts"):
    """yyyy-MM-dd HH:mm:ss, plus '.' and six fraction digits when non-zero."""
    base = C.clock_text(ts)
    frac = C.micros_text(ts)
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def recent_access_log(attempts: DataFrame, limit: int | None) -> DataFrame:
    """Attempts newest first with display labels; no limit (None or 0) means all.

    With a limit this is a distributed top-k (each task keeps its best rows);
    without one it is a range-partitioned sort.
    """
    rows = (access_log(attempts)
            .withColumn("success_label", F.when(F.col("success"), F.lit("Sim"))
                        .otherwise(F.lit("Não")))
            .withColumn("ts_text", ts_display()))
    ordered = rows.orderBy(F.col("ts").desc(), F.col("username").asc(), F.col("success").asc())
    return ordered.limit(limit) if limit else ordered


def login_daily_activity(attempts: DataFrame) -> DataFrame:
    """Attempts, successes, failures and first/last time per user and day."""
    log = access_log(attempts)
    return (log.groupBy("username", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if("success").alias("successes"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("username", "day", "attempts", "successes",
                    (F.col("attempts") - F.col("successes")).alias("failures"),
                    "first_ts", "last_ts"))


def suspicious_accounts(attempts: DataFrame, lockouts: DataFrame) -> DataFrame:
    """Users with lockouts, ranked by lockouts then name, with their failure share."""
    distinct = access_log(attempts).distinct()
    per_user = (distinct.groupBy("username")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.count_if(~F.col("success")).alias("failures")))
    locks = (lockouts.groupBy("username")
             .agg(F.count(F.lit(1)).alias("lockouts"), F.max("ts").alias("last_lockout")))
    return (per_user.join(locks, "username", "inner")
            .select("username", "attempts", "failures",
                    (F.col("failures") / F.col("attempts")).cast("double").alias("failure_rate"),
                    "lockouts", "last_lockout")
            .orderBy(F.col("lockouts").desc(), F.col("username").asc()))


def user_name_case_collisions(attempts: DataFrame) -> DataFrame:
    """Lower-case user names that were logged under two or more exact spellings."""
    log = access_log(attempts).where(F.col("username") != "")
    per_spelling = (log.groupBy(F.lower("username").alias("name_folded"), "username")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy("name_folded")
            .agg(F.array_sort(F.collect_list("username")).alias("spellings"),
                 F.sum("n").cast("bigint").alias("attempts"))
            .where(F.size("spellings") >= 2))


# ------------------------------------------- the same results in plain SQL (DuckDB)

_LOCKOUTS_SQL = """
WITH att AS (SELECT DISTINCT username, ts, success FROM login_attempts),
seq AS (
  SELECT *, sum(CASE WHEN success THEN 1 ELSE 0 END)
              OVER (PARTITION BY username ORDER BY ts, success
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM att),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY username, run_id ORDER BY ts) AS failures_in_run
  FROM seq WHERE NOT success),
lockouts AS (
  SELECT username, ts, CAST(failures_in_run AS INTEGER) AS failures_in_run,
         ts + INTERVAL 60 SECOND AS locked_until
  FROM runs WHERE failures_in_run % 3 = 0)"""

FAILED_LOGIN_STREAKS_SQL = f"{_LOCKOUTS_SQL} SELECT * FROM lockouts"

SUSPICIOUS_ACCOUNTS_SQL = f"""{_LOCKOUTS_SQL},
per_user AS (SELECT username, count(*) AS attempts,
                    count(*) FILTER (WHERE NOT success) AS failures
             FROM att GROUP BY username),
locks AS (SELECT username, count(*) AS lockouts, max(ts) AS last_lockout
          FROM lockouts GROUP BY username)
SELECT p.username, p.attempts, p.failures,
       CAST(p.failures AS DOUBLE) / CAST(p.attempts AS DOUBLE) AS failure_rate,
       l.lockouts, l.last_lockout
FROM per_user p JOIN locks l USING (username)
ORDER BY l.lockouts DESC, p.username"""

RECENT_500_ACCESS_LOG_SQL = """
SELECT username, ts, success, CASE WHEN success THEN 'Sim' ELSE 'Não' END AS success_label,
       CASE WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%d %H:%M:%S.%f') END AS ts_text
FROM login_attempts ORDER BY ts DESC, username, success LIMIT 500"""

LOGIN_DAILY_ACTIVITY_SQL = """
SELECT username, CAST(ts AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE success) AS successes,
       count(*) FILTER (WHERE NOT success) AS failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM login_attempts GROUP BY 1, 2"""

USER_NAME_CASE_COLLISIONS_SQL = """
SELECT lower(username) AS name_folded, list_sort(list(DISTINCT username)) AS spellings,
       count(*) AS attempts
FROM login_attempts WHERE username <> ''
GROUP BY 1 HAVING count(DISTINCT username) >= 2"""

ACCESS_LOG_SQL = "SELECT username, ts, success FROM login_attempts"
