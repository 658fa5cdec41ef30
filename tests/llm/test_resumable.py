from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stopclock.errors import MissingInputError
from stopclock.llm.frames import checkpoint_and_free_shuffle
from stopclock.llm.resumable import run_stages
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import create_arrow_table


class TwoStagePipeline:
    """Two-stage pipeline that records which stages ran and can be made to fail in the second stage."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = folder / "output"
        self.give(12)

    def give(self, num_docs):
        pq.write_table(
            create_arrow_table(DOCUMENT_SCHEMA, [(n, "x") for n in range(num_docs)]),
            self.folder / "documents.parquet",
        )

    def run(self, second="doc_id % 3 = 0", side_tables=()):
        self.called = []

        def make_stage(name, condition):
            def filter_docs(spark, docs, folder):
                self.called.append(name)
                return checkpoint_and_free_shuffle(docs).filter(condition)

            return name, filter_docs

        stages = [make_stage("halves", "doc_id % 2 = 0"), make_stage("thirds", second)]
        return run_stages(
            self.spark, stages, str(self.folder), str(self.output), side_tables
        )


@pytest.fixture
def job(spark, tmp_path):
    return TwoStagePipeline(spark, tmp_path)


def read_output_ids(results):
    return sorted(pq.read_table(results[-1].table)["doc_id"].to_pylist())


def test_failed_run_resumes_from_incomplete_stage(job):
    with pytest.raises(Exception, match="stopped"):
        job.run(second="if(doc_id > 6, raise_error('stopped'), true)")
    results = job.run()
    assert job.called == ["thirds"] and read_output_ids(results) == [0, 6]
    assert [result[:3] for result in results] == [("halves", 12, 6), ("thirds", 6, 2)]
    assert job.run() == results and job.called == []


@pytest.mark.parametrize(("size", "expected"), [(20, [0, 6, 12, 18]), (0, [])])
def test_changed_input_reruns_all_stages_and_preserves_previous_output(
    job, size, expected
):
    previous_results = job.run()
    job.give(size)
    assert read_output_ids(job.run()) == expected and job.called == ["halves", "thirds"]
    assert read_output_ids(previous_results) == [0, 6]


def test_reruns_stage_with_corrupt_metadata_or_output(job):
    job.run()
    # Simulate a truncated metadata file, then a corrupt Parquet file.
    (job.output / "thirds.json").write_text("")
    results = job.run()
    assert job.called == ["thirds"]
    next(Path(results[0].table).glob("part-*")).write_text("")
    assert read_output_ids(job.run()) == [0, 6] and job.called == ["halves", "thirds"]


def test_missing_input_table_raises_before_writing_output(job):
    with pytest.raises(MissingInputError, match="labels"):
        job.run(side_tables=["labels"])
    assert not job.output.exists()
