"""The label audit's report and the tracked scoring rate, on messages made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from spamsift.operators import audit
from spamsift.operators import models as M
from spamsift.plans import jobs

REVIEWS = "id long, message string, human_label string, model_label string, note string"
CALLS = "call_id long, review_id long, attempt int, requested_at timestamp, reply string, error string"


def made_up(spark):
    rows = [(i, f"{'무료 쿠폰' if i % 2 else '회의 내일'} {i}", "스미싱" if i % 2 else "비스팸", "비스팸" if i % 3 else None, None) for i in range(60)]
    rows += [(60, None, None, None, None), rows[1]]
    replies = [(i, i, 1, None, None if i % 10 == 0 else f"판정: {'스팸' if i % 4 else '비스팸'}", None) for i in range(40)]
    return spark.createDataFrame(rows, REVIEWS), spark.createDataFrame(replies, CALLS)


def test_comparison_keeps_its_laws(spark):
    reviews, calls = made_up(spark)
    rows = audit.comparison(reviews, calls).collect()
    shares, values = defaultdict(float), {tuple(row)[:3]: row.value for row in rows}
    for row in rows:
        if row.section == "crosstab":
            shares[row.item] += row.value
    assert shares.keys() == {"스미싱", "비스팸"} and all(total == pytest.approx(1) for total in shares.values())
    assert sum(row.value for row in rows if row.section == "verdict_rows") == 41
    assert values["class_rows", "스미싱", None] == 21 and values["agreement_binary", "judge_human", None] == pytest.approx(
        sum(v in ("스팸", "비스팸") and (v == "스팸") == (h == "스미싱") for v, h in
            [(None if i % 10 == 0 else "스팸" if i % 4 else "비스팸", "스미싱" if i % 2 else "비스팸") for i in [*range(40), 1]]) / 41)
    empty = {tuple(row)[:3]: row.value for row in audit.comparison(reviews, calls.where("false")).collect()}
    assert empty["mismatch", "percent", None] is None and empty["agreement_raw", "judge_human", None] is None
    assert empty["agreement_raw", "model_human", None] == values["agreement_raw", "model_human", None]


def test_report_has_all_its_parts(spark, tmp_path):
    reviews, calls = made_up(spark)
    found = jobs.label_audit_report(reviews, calls, str(tmp_path))
    assert sorted(found.collect(), key=str) == sorted(audit.comparison(reviews, calls).collect(), key=str)
    lines = [row.value.split("\t") for row in spark.read.text(str(tmp_path / "report")).collect()]
    sections = {line[0] for line in lines}
    assert {"section", "crosstab", "baseline", "top_terms", "disagreement", "profile_count"} <= sections
    assert sum(line[0] == "disagreement" for line in lines) == 10


def test_throughput_counts_each_message_once_and_keeps_a_history(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, f"무료 {i}" if i % 2 else f"회의 {i}", at, i % 2) for i in range(50)]
    traffic = spark.createDataFrame([*rows, (1, "무료 1", at + dt.timedelta(hours=1), 1), (90, None, at, 0)],
                                    "msg_id long, message string, received_at timestamp, is_spam int")
    model = M.fit_spam_pipeline(traffic.where("msg_id < 50").dropDuplicates(["msg_id"]), ["msg_id"], classifier=M.forest(num_trees=3))
    path = M.save_model(model, os.path.join(str(tmp_path), "model"))
    history = os.path.join(str(tmp_path), "history")
    runs = [jobs.screening_throughput(path, traffic, history).first() for _ in range(2)]
    for run in runs:
        assert run.messages == 51 and run.characters == sum(len(row[1]) for row in rows) and run.seconds > 0
        assert run.messages_per_s == run.messages / run.seconds
    assert sorted(row.seconds for row in spark.read.parquet(history).collect()) == sorted(run.seconds for run in runs)
