"""The command-line entry lists the jobs and writes a job's result."""

from cinelytics.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"content_popularity", "build_interactions", "sessionize_stream", "train_recommender"} <= set(jobs)


def test_a_job_writes_its_result(spark, sf001, scratch):
    assert main(["catalog_genre_counts", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
