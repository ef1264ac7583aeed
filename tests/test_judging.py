"""Judging runs that are stopped midway; messages and replies are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from spamsift.operators import judging
from spamsift.session import run_dir

REVIEWS = "id long, human_label string, message string, note string"
CALLS = "call_id long, review_id long, attempt int, requested_at timestamp, reply string, error string"


def judge(folder: str):
    """A judge that notes every call it answers, fails once on 'busy', and takes its process down once on 'crash'."""
    class Judge:
        def complete(self, request: str) -> str:
            for word in ("crash", "busy"):
                if word in request and not os.path.exists(os.path.join(folder, word)):
                    open(os.path.join(folder, word), "w").close()
                    os._exit(1) if word == "crash" else None
                    raise RuntimeError("busy")
            with open(os.path.join(folder, "answered"), "a") as file:
                file.write(request.split("text-")[1].split("\\n")[0] + "\n")
            return "판정: 스팸\n판정 근거: made up"
    return Judge


def test_a_stopped_run_repeats_no_successful_call(spark, tmp_path):
    rows = [(i, "스팸", f"text-{i}", None) for i in range(40)]
    rows += [(40, "스팸", "text-crash", None), (41, "스팸", "text-busy", ""), (42, "스팸", None, "kept"), (7, "비스팸", "text-7", "again")]
    reviews = spark.createDataFrame(rows, REVIEWS)
    recorded = spark.createDataFrame([(1, 0, 1, None, "판정: 비스팸", None), (2, 1, 3, None, None, "down")], CALLS)
    folder = run_dir(spark, "judging_test")

    def run():
        return judging.judging_run(spark, reviews, recorded, folder, judge(str(tmp_path)), "made-up", concurrency=1)

    with pytest.raises(Exception):
        run()
    before = Counter((tmp_path / "answered").read_text().split())
    assert before.keys() < {str(i) for i in range(40)} | {"busy"}
    run()
    calls = {(row.id, row.attempt): row for row in run().collect()}
    answered = Counter((tmp_path / "answered").read_text().split())
    assert answered == Counter([*map(str, range(1, 40)), "crash", "busy"])
    assert (0, 1) not in calls and (1, 4) in calls
    assert calls[41, 1].error == "busy" and calls[41, 2].verdict == "스팸"
    assert calls[42, 1].error == "no text" and calls[42, 1].verdict == "판정 불가"
    newest = max(os.listdir(os.path.join(folder, "judged")))
    judged = {(row.id, row.human_label): row for row in spark.read.parquet(os.path.join(folder, "judged", newest)).collect()}
    assert len(judged) == len(rows) and judged[42, "스팸"].note == "kept" and judged[41, "스팸"].note == "LLM 판정: 스팸 - made up"
    assert judged[7, "비스팸"].verdict == "스팸" and judged[0, "스팸"].verdict == "비스팸"


def test_a_task_started_again_knows_its_calls(tmp_path):
    log = judging.CallLog(str(tmp_path), 3)
    log.add({"review_id": 1, "text_hash": "a"})
    with open(tmp_path / "partition=3" / "half.json", "w") as file:
        file.write('{"review_id": 2, "text_')
    assert judging.CallLog(str(tmp_path), 3).known == {(1, "a")}
    assert judging.CallLog(str(tmp_path), 4).known == set()
