from pyspark.sql import functions as F

from ledgerlake.operators.screening import parse_responses


def test_responses_read_by_one_task_are_parsed_by_many(spark):
    # Made-up responses in a single partition, as a file with one row group gives.
    landed = spark.range(0, 200, 1, 1).selectExpr(
        "id AS response_id", "'OVERVIEW' AS endpoint", "'A' AS requested_symbol", "'b' AS batch_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS fetched_at", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS landed_at",
        "200 AS http_status", """'{"Symbol": "A"}' AS body""",
    )
    parsed = parse_responses(landed).select("status", F.spark_partition_id().alias("task"))
    assert parsed.filter("status = 'ok'").count() == 200
    assert parsed.select("task").distinct().count() > 1
