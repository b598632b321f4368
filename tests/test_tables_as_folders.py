"""Tables stored as one file or as a folder of part files give the same results."""

from tierline.functions.columns import hour_of_time
from tierline.streaming.jobs import stream_status_log_job


def test_status_stream_reads_files_and_folders(spark, sf001, tmp_path):
    probes = spark.read.parquet(f"{sf001}/health_probes.parquet")
    probes.repartition(3).write.parquet(str(tmp_path / "health_probes.parquet"))
    single, parts = stream_status_log_job(spark, sf001), stream_status_log_job(spark, str(tmp_path))
    assert single.count() == parts.count() == probes.count()
    assert single.exceptAll(parts).isEmpty()


def test_times_end_after_the_seconds(spark):
    times = spark.createDataFrame([("09:10:11",), ("09:10:11\n",), ("24:00:00",), (None,)], "t string")
    assert [r[0] for r in times.select(hour_of_time("t")).collect()] == [9, None, None, None]
