"""Tests that results and verified counts stay exact when shuffle output is lost, as happens on executor loss."""

import pytest

from gleanery.queries import documents, loading
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            documents.plan_paged_tasks, documents.PAGED_TASKS_SQL, id="numbering"
        ),
        pytest.param(
            loading.copy_pay_checks, loading.COPIED_PAY_CHECKS_SQL, id="verified load"
        ),
        pytest.param(
            loading.stream_dedupe_messages, loading.DISTINCT_MESSAGES_SQL, id="stream"
        ),
    ],
)
def test_result_is_unchanged_after_shuffle_loss(
    spark, sample, losing_shuffles, query, sql
):
    assert_same_rows(query(spark, sample.folder), sample.sql(sql))
