import pyarrow.parquet as pq

from nutriseg.__main__ import main
from nutriseg.jobs import available_jobs


def test_jobs_are_listed_by_name():
    jobs = available_jobs()
    assert len(jobs) >= 66
    for name in ("train_food_clusters", "assign_all_models", "stream_label_upserts", "export_rejects"):
        assert name in jobs


def test_cli_runs_a_job_and_stores_it(spark, sf001, tmp_path):
    out = tmp_path / "extremes"
    assert main(["word_count_extremes", sf001, str(out)]) == 0
    table = pq.read_table(str(out))
    assert table.column_names == ["least_n", "least_word", "most_n", "most_word", "total"]
    assert table.num_rows == 1
