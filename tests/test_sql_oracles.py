"""Jobs whose result SQL can state, compared with DuckDB on whole tables."""

from __future__ import annotations

import os

import pytest

from keyfold.plans import students, topics
from sql_compare import assert_same

CASES = [
    (students.find_sink_duplicates, students.FIND_SINK_DUPLICATES_SQL),
    (students.normalize_student_table, students.NORMALIZE_STUDENT_TABLE_SQL),
    (students.copy_student_table, students.COPY_STUDENT_TABLE_SQL),
    (topics.latest_committed_offsets, topics.LATEST_COMMITTED_OFFSETS_SQL),
    (topics.offset_resets, topics.OFFSET_RESETS_SQL),
    (topics.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (topics.consumer_lag_by_partition, topics.CONSUMER_LAG_BY_PARTITION_SQL),
    (topics.dedupe_student_redeliveries, topics.DEDUPE_STUDENT_REDELIVERIES_SQL),
    (topics.resume_from_committed_offsets, topics.RESUME_FROM_COMMITTED_OFFSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, folder), folder, sql)
