"""Verify that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rollcall.llm import divergence, jobs, language, repeats, sharding
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: sharding.assign_shards(docs, shards=4).select(
            "doc_id", "shard", "slot"
        ),
        lambda docs: repeats.remove_repeats(docs).select("doc_id", "kept"),
        jobs.mix_plan,
        divergence.audit_sources,
        lambda docs: language.identify_languages(docs, language.train(docs)).select(
            "doc_id", "language", "margin"
        ),
    ],
    ids=["sharding", "repeats", "mixing", "divergence", "language"],
)
def test_results_are_unchanged_after_scan_task_retry(spark, data_dir, operator):
    @F.udf("boolean")
    def fail_on_first_attempt(doc_id):
        if TaskContext.get().attemptNumber() == 0 and doc_id == 700:
            raise ConnectionError("executor lost")
        return True

    docs = jobs.read(spark, data_dir, "documents")
    assert collect_sorted_rows(
        operator(docs.filter(fail_on_first_attempt("doc_id")))
    ) == collect_sorted_rows(operator(docs))
