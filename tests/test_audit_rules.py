"""Verdict parsing, final calls, agreement and rule scoring on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from spamsift.operators import audit as A
from spamsift.plans import jobs

T0 = dt.datetime(2025, 1, 1)


def calls(spark, rows):
    return spark.createDataFrame(rows, "call_id long, review_id long, attempt int, requested_at timestamp, "
                                       "reply string, error string, latency_s double")


def test_parse_verdicts(spark):
    # Replies are made up for the test.
    rows = [(1, 1, 1, T0, "판정: 스팸\n판정 근거: link\n\nmore", None, 1.0),
            (2, 2, 1, T0, "판정: 비스팸\n판정 근거: a\nb", None, 1.0),
            (3, 3, 1, T0, "판정: [스팸]", None, 1.0),
            (4, 4, 1, T0, "판정: 비스팸 판정: 스팸", None, 1.0),
            (5, 5, 1, T0, None, "Throttled", None)]
    got = {r["call_id"]: (r["verdict"], r["reason"]) for r in A.parse_verdicts(calls(spark, rows)).collect()}
    assert got[1] == ("스팸", "link")
    assert got[2] == ("비스팸", "a\nb")
    assert got[3] == ("판정 불확실", "판정 근거를 찾을 수 없음")
    assert got[4][0] == "스팸"
    assert got[5] == ("판정 불가", "API 오류: Throttled")


def test_final_call_prefers_success_then_attempt(spark):
    rows = [(1, 7, 1, T0, "판정: 스팸", None, 1.0), (2, 7, 2, T0, None, "boom", 1.0),
            (3, 8, 1, T0, None, "x", 1.0), (4, 8, 2, T0, None, "y", 1.0)]
    f = {r["review_id"]: r["call_id"] for r in A.final_calls(calls(spark, rows)).collect()}
    assert f == {7: 1, 8: 4}


def test_note_backfill_cuts_long_reasons(spark):
    reviews = spark.createDataFrame([(7, "비스팸", "hi", None), (7, "비스팸", "hi", "kept")],
                                    "id long, human_label string, message string, note string")
    reason = "가" * 60
    c = calls(spark, [(1, 7, 1, T0, f"판정: 비스팸\n판정 근거: {reason}", None, 1.0)])
    notes = sorted(r["note"] for r in A.backfill_note(reviews, c).collect())
    assert notes == ["LLM 판정: 비스팸 - " + "가" * 50 + "...", "kept"]


def test_agreement_null_never_matches(spark):
    reviews = spark.createDataFrame([(1, None, None), (2, "비스팸", "정상"), (3, "스미싱", "스팸")],
                                    "id long, human_label string, model_label string").withColumn("message", A.F.lit("m"))
    c = calls(spark, [(1, 1, 1, T0, "판정: 스팸", None, 1.0)])
    got = {(r["pair"], r["kind"]): (r["rows"], r["matches"]) for r in A.label_agreement(reviews, c).collect()}
    assert got[("model_human", "raw")] == (3, 0)
    assert got[("model_human", "binary")] == (3, 2)


def test_audit_job_reports_all_sections(spark, tmp_path):
    # Messages and replies are made up for the test.
    reviews = [(i, ("무료 쿠폰 당첨" if i % 2 else "내일 회의 자료") + f" {i % 7}", "스팸" if i % 2 else "비스팸", "스팸", None) for i in range(60)]
    spark.createDataFrame(reviews, "id long, message string, human_label string, model_label string, note string").write.parquet(
        f"{tmp_path}/spam_reviews.parquet")
    calls(spark, [(i, i, 1, T0, "판정: 스팸\n판정 근거: link", None, 2.0) for i in range(1, 5)]).write.parquet(
        f"{tmp_path}/judge_replies.parquet")
    rows = jobs.label_audit_job(spark, str(tmp_path), f"{tmp_path}/out").collect()
    got = {(r.section, r.metric, r.key): r.value for r in rows}
    assert got["label_crosstab", "스팸", "비스팸"] == 1 and got["judge_summary", "calls", None] == 4
    assert got["disagreements", "mismatches", None] == 2 and got["disagreements", "mismatch_pct", None] == 50
    assert sum(m == "example" and '"reason":"link"' in k for _, m, k in got) == 2
    assert 0 < sum(s == "top_terms" for s, _, _ in got) <= 10
    analysed = jobs.label_audit_job(spark, str(tmp_path), f"{tmp_path}/analysed", analyze_only=True)
    assert {r.section for r in analysed.collect()} == {"profile", "baseline", "top_terms"}


def test_judge_messages_with_stub_client(spark):
    class Stub:
        # A stand-in client: answers from the text, fails on one message.
        def complete(self, request):
            if "boom" in request:
                raise RuntimeError("stub failure")
            return "판정: 스팸\n판정 근거: stub" if "광고" in request else "판정: 비스팸\n판정 근거: stub"

    reviews = spark.createDataFrame([(1, "(광고) 할인"), (2, "안녕"), (3, "boom")], "id long, message string")
    req = A.build_prompts(reviews).filter("detailed = false")
    out = {r["review_id"]: (r["reply"], r["error"]) for r in A.judge_messages(req, Stub, "stub").collect()}
    assert out[1][0].startswith("판정: 스팸") and out[2][0].startswith("판정: 비스팸")
    assert out[3] == (None, "stub failure")
