"""The command line runs the job and a ready-made query."""

from __future__ import annotations

from collections import Counter

from sightline.__main__ import main
from sightline.plans import batch
from sightline.sources.versions import read_published


def test_job_command_writes_ranking_and_report(spark, sf0001, scratch, capsys):
    code = main(["job", "--detections", f"{sf0001}/detections.parquet", "--locations",
                 f"{sf0001}/locations.parquet", "--output", f"{scratch}/out", "--shortfalls", f"{scratch}/short"])
    assert code == 0
    written = Counter(tuple(r) for r in read_published(spark, f"{scratch}/out").collect())
    assert written == Counter(tuple(r) for r in batch.top_items_per_location(spark, sf0001).collect())
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Only fewer than")]
    assert len(printed) == read_published(spark, f"{scratch}/short").count() > 0


def test_query_command_writes_the_query_result(spark, sf0001, scratch):
    assert main(["query", "location_activity", "--tables", sf0001, "--output", f"{scratch}/activity"]) == 0
    written = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/activity").collect())
    assert written == Counter(tuple(r) for r in batch.location_activity(spark, sf0001).collect())
