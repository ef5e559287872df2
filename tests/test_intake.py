"""Tests for the ingestion job on synthetic files, including crash recovery and idempotent reruns."""

import shutil
from datetime import date

import pytest

from cartreel.cli import main
from cartreel.plans import intake
from cartreel.plans.intake import FeedIngestor
from cartreel.sources.inputs import Csv
from tests.support import tuples

PURCHASES_CSV = (
    "Member_number,Date,itemDescription\n"
    "1,2024-05-06,tea\n1,2024-05-06,tea\n2,03-04-2024,jam\n3,25-04-2024,jam\n,2020-01-01,salt\n"
)


def test_rerun_after_crash_ingests_records_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in box"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for name in ("a.txt", "b [1].txt", "c%20.txt"):
        (input_dir / name).write_text(PURCHASES_CSV)
    monkeypatch.setattr(intake, "FILES_PER_LOAD", 2)
    ingestor = FeedIngestor(spark, {"purchases": Csv(str(input_dir))}, str(output_dir))

    def simulate_crash(*_):
        raise RuntimeError("lost before the ledger")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="lost"):
        patched.setattr(intake, "_ledger_rows", simulate_crash)
        ingestor.run()
    assert ingestor.records("purchases").isEmpty()
    options = ["--date-format=dd-MM-yyyy", "--single-line=purchases"]
    main(["ingest", f"--purchases={input_dir}", f"--output={output_dir}", *options])
    written_paths = sorted(output_dir.rglob("*"))
    assert (
        tuples(ingestor.run().select("loaded", "first_date"))
        == [(2, date(2024, 4, 3))] * 3
    )
    assert sorted(output_dir.rglob("*")) == written_paths
    assert ingestor.records("purchases", "quarantined").count() == 9

    shutil.rmtree(max(output_dir.glob("purchases/*/records/status=accepted")))
    with pytest.raises(RuntimeError, match="differ from the ledger"):
        ingestor.verify()


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    sc = spark.sparkContext
    input_dir.mkdir()
    for i in range(60):
        (input_dir / f"{i}.csv").write_text(PURCHASES_CSV)
    sc.setLocalProperty("spark.jobGroup.id", "intake")
    try:
        ledger_df = FeedIngestor(
            spark, {"purchases": Csv(str(input_dir))}, str(tmp_path / "out")
        ).run()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("intake"))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < 30
    assert tuples(ledger_df.select("records")) == [(5,)] * 60
