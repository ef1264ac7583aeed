"""Reports over screening decisions, traffic and judging calls.

Days, weeks and months are Korean (UTC+9).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions import sql_patterns as Q
from spamsift.functions import text as T
from spamsift.functions.patterns import DIGIT
from spamsift.operators.audit import HAM, SPAM, UNCERTAIN, verdict_expr
from spamsift.operators.rules import KST
from spamsift.session import run_dir
from spamsift.sources.exports import write_table
from spamsift.sources.tables import one_per_key, read_table

#: The tag of a sender-list hit, which is no rule.
LIST_TAG = "blacklist"


def rule_hits(log: DataFrame) -> DataFrame:
    """Hits of every rule on every day of the log, days without hits included, to spot rules that stop firing.

    ``last_hit`` is the latest day with a hit so far.
    """
    days = log.select(F.to_date(F.from_utc_timestamp("timestamp", KST)).alias("day"), "patterns")
    tags = days.select("day", F.explode(F.array_distinct("patterns")).alias("rule"))
    hits = tags.filter(F.col("rule") != LIST_TAG).groupBy("rule", "day").agg(F.count(F.lit(1)).alias("hits"))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    every = hits.select("rule").distinct().select("rule", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.partitionBy("rule").orderBy("day")
    return every.join(hits, ["rule", "day"], "left").select(
        "day", "rule", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.max(F.when(F.col("hits") > 0, F.col("day"))).over(so_far).alias("last_hit"))


def detection_report(log: DataFrame) -> DataFrame:
    """Volume, spam rate, actions, worst sender and worst hour of every day, week and month.

    The log is counted once by day, sender and hour; periods add those counts up.
    """
    local = F.from_utc_timestamp("timestamp", KST)
    spam = F.count_if("is_spam")
    counts = log.groupBy(F.to_date(local).alias("day"), T.normalize_sender_expr("sender").alias("sender"),
                         F.hour(local).alias("hour")).agg(
        F.count(F.lit(1)).alias("decisions"), spam.alias("spam"), F.count_if(F.col("action") == "blocked").alias("blocked"),
        F.count_if(F.col("action") == "tagged").alias("tagged"))
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), F.to_date(F.date_trunc(g, "day")).alias("period_start"))
                       for g in ("day", "week", "month")])
    counts = counts.select(F.explode(grains).alias("p"), "*").select("p.*", "sender", "hour", "decisions", "spam", "blocked", "tagged")
    key = ["grain", "period_start"]
    totals = counts.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("decisions", "spam", "blocked", "tagged")])

    def most(of: str) -> DataFrame:
        per = counts.filter("spam > 0").groupBy(*key, of).agg(F.sum("spam").alias("n"))
        return per.groupBy(*key).agg(F.count(F.lit(1)).alias(f"spam_{of}s"),
                                     F.min_by(of, F.struct(-F.col("n"), F.col(of))).alias(f"top_{of}"))

    return totals.join(most("sender"), key, "left").join(most("hour"), key, "left").select(
        *key, "decisions", "spam", (F.col("spam") / F.col("decisions")).alias("spam_rate"), "blocked", "tagged",
        F.coalesce("spam_senders", F.lit(0)).alias("spam_senders"), "top_sender", "top_hour")


def campaigns(traffic: DataFrame) -> DataFrame:
    """Messages of the same wording apart from links and numbers, with how many senders sent them and when.

    Messages without any wording belong to no campaign.
    """
    messages = one_per_key(traffic.select("msg_id", "sender", "message", "received_at"), ["msg_id"], "received_at", None)
    worded = messages.select(
        F.regexp_replace(T.normalize_text_expr("message"), f"{DIGIT}+", "NUM").alias("template"),
        T.normalize_sender_expr("sender").alias("sender"), "received_at").filter("template != ''")
    per_sender = worded.groupBy("template", "sender").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    return per_sender.groupBy("template").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("senders"),
                                              F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def compare_judges(calls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Accuracy, false alarms, failures and response time per judging model and prompt style.

    Only decided calls on reviews whose human labels agree are graded.
    """
    known = (reviews.filter(F.col("human_label").isNotNull())
             .groupBy(F.col("id").alias("review_id")).agg(F.min(T.binarize_label_expr("human_label")).alias("truth"),
                                                          F.max(T.binarize_label_expr("human_label")).alias("_other"))
             .filter(F.col("truth") == F.col("_other")).drop("_other"))
    verdict, truth = F.col("verdict"), F.when(F.col("verdict").isin(SPAM, HAM), F.col("truth"))
    said_spam = verdict == SPAM
    return (calls.withColumn("verdict", verdict_expr()).join(known, "review_id", "left")
            .groupBy("judge_model", "detailed").agg(
                F.count(F.lit(1)).alias("calls"),
                F.count_if(F.col("error").isNotNull() | F.col("reply").isNull()).alias("failed"),
                F.count_if(verdict == UNCERTAIN).alias("undecided"), F.avg("latency_s").alias("mean_latency_s"),
                F.percentile("latency_s", F.lit(0.95)).alias("p95_latency_s"), F.count(truth).alias("graded"),
                F.avg(F.when(truth.isNotNull(), (said_spam == (truth == 1)).cast("int"))).alias("accuracy"),
                F.avg(F.when(truth == 0, said_spam.cast("int"))).alias("false_positive_rate")))


# ---- bindings ---------------------------------------------------------------------

def rule_hits_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_hits(read_table(spark, data_dir, "detection_log"))


def detection_report_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening report; it is written as CSV too."""
    report = detection_report(read_table(spark, data_dir, "detection_log")).cache()
    write_table(report, os.path.join(run_dir(spark, "detection_report"), "report.csv"))
    return report


def campaigns_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns(read_table(spark, data_dir, "sms_traffic"))


def compare_judges_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_judges(read_table(spark, data_dir, "judge_replies"), read_table(spark, data_dir, "spam_reviews"))


# ---- reference SQL (DuckDB, tables as views) -------------------------------------------

RULE_HITS_SQL = f"""
WITH l AS (SELECT (timestamp + INTERVAL 9 HOUR)::DATE AS day, patterns FROM detection_log),
h AS (SELECT day, rule, count(*) AS hits FROM (SELECT day, unnest(list_distinct(patterns)) AS rule FROM l)
      WHERE rule != '{LIST_TAG}' GROUP BY ALL),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM l)
SELECT d.day, r.rule, coalesce(h.hits, 0)::BIGINT AS hits,
       max(h.day) OVER (PARTITION BY r.rule ORDER BY d.day) AS last_hit
FROM d CROSS JOIN (SELECT DISTINCT rule FROM h) r LEFT JOIN h ON h.day = d.day AND h.rule = r.rule
"""

DETECTION_REPORT_SQL = f"""
WITH l AS (SELECT timestamp + INTERVAL 9 HOUR AS t, {Q.sender_norm('sender')} AS sender, is_spam, action FROM detection_log),
p AS (SELECT g AS grain, date_trunc(g, t)::DATE AS period_start, * FROM l, (VALUES ('day'), ('week'), ('month')) v(g)),
s AS (SELECT grain, period_start, sender, count(*) AS n FROM p WHERE is_spam GROUP BY ALL),
h AS (SELECT grain, period_start, hour(t) AS hour, count(*) AS n FROM p WHERE is_spam GROUP BY ALL)
SELECT grain, period_start, count(*)::BIGINT AS decisions, count(*) FILTER (is_spam)::BIGINT AS spam,
       count(*) FILTER (is_spam) / count(*) AS spam_rate, count(*) FILTER (action = 'blocked')::BIGINT AS blocked,
       count(*) FILTER (action = 'tagged')::BIGINT AS tagged,
       count(DISTINCT CASE WHEN is_spam THEN sender END)::BIGINT AS spam_senders,
       (SELECT sender FROM s WHERE s.grain = p.grain AND s.period_start = p.period_start ORDER BY n DESC, sender LIMIT 1) AS top_sender,
       (SELECT hour FROM h WHERE h.grain = p.grain AND h.period_start = p.period_start ORDER BY n DESC, hour LIMIT 1)::INT AS top_hour
FROM p GROUP BY grain, period_start
"""

CAMPAIGNS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM sms_traffic ORDER BY msg_id, received_at),
t AS (SELECT regexp_replace({Q.cleaned('message')}, '{DIGIT}+', 'NUM', 'g') AS template,
             {Q.sender_norm('sender')} AS sender, received_at FROM m)
SELECT template, count(*)::BIGINT AS messages, count(DISTINCT sender)::BIGINT AS senders,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM t WHERE template != '' GROUP BY template
"""

COMPARE_JUDGES_SQL = """
WITH k AS (SELECT id, min((human_label != '비스팸')::INT) AS truth FROM spam_reviews
           WHERE human_label IS NOT NULL GROUP BY id HAVING min((human_label != '비스팸')::INT) = max((human_label != '비스팸')::INT)),
c AS (SELECT *, (error IS NULL AND reply IS NOT NULL) AS ok, ok AND contains(reply, '판정: 스팸') AS spam,
             ok AND NOT spam AND contains(reply, '판정: 비스팸') AS ham FROM judge_replies),
g AS (SELECT c.*, CASE WHEN spam OR ham THEN truth END AS truth FROM c LEFT JOIN k ON k.id = c.review_id)
SELECT judge_model, detailed, count(*)::BIGINT AS calls, count(*) FILTER (NOT ok)::BIGINT AS failed,
       count(*) FILTER (ok AND NOT spam AND NOT ham)::BIGINT AS undecided, avg(latency_s) AS mean_latency_s,
       quantile_cont(latency_s, 0.95) AS p95_latency_s, count(truth)::BIGINT AS graded,
       avg((spam = (truth = 1))::INT) FILTER (truth IS NOT NULL) AS accuracy,
       avg(spam::INT) FILTER (truth = 0) AS false_positive_rate
FROM g GROUP BY judge_model, detailed
"""
