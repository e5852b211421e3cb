"""Tests for batched word splitting, window hashing, and task helpers."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.llm.postings import TERM_SPLITTER
from tallystar.llm.prefix_sums import with_prefix_sum
from tallystar.llm.tasks import (
    BATCH_BYTES,
    iter_chunks,
    map_batches,
    create_output_folder,
    published_file,
    materialize_and_cleanup,
)
from tallystar.llm.words import Splitter, window_hashes
from tallystar.session import materialize
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

SPLITTERS = [(Splitter(), brute_force.words), (TERM_SPLITTER, brute_force.terms)]


@pytest.mark.parametrize("splitter, expected", SPLITTERS)
@given(st.lists(st.none() | st.text("aZé🧰 \n\x00_9\x1c\x7f", max_size=12), max_size=8))
def test_batch_split_matches_per_text_split(splitter, expected, texts):
    words = splitter.split(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = pa.ListArray.from_arrays(words.offsets, words.vocabulary.take(words.codes))
    assert actual.to_pylist() == [expected(text) for text in texts]


@pytest.mark.parametrize("splitter, expected", SPLITTERS)
def test_spark_split_matches_brute_force(spark, splitter, expected):
    texts = [*EDGE_CASE_TEXTS, "".join(map(chr, range(300))) + "İK🧰"]
    words_df = documents(spark, enumerate(texts)).select(
        "text", splitter.column(F.col("text"))
    )
    assert all(actual == expected(text) for text, actual in words_df.collect())


@pytest.mark.parametrize("width", [1, 2, 4, 5, 13])
def test_hashes_match_iff_windows_are_equal(width):
    rng = np.random.default_rng(0)
    codes = rng.integers(2, size=50_000)
    hashes = window_hashes(
        rng.integers(2**64, size=2, dtype=np.uint64)[codes], width
    ).tolist()
    windows = brute_force.ngrams(codes.tolist(), width)
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )


def test_chunks_are_size_bounded_but_never_split_a_text():
    texts = ["a" * 100, None, "b" * 100, "long" * 200, "c", "d"]
    batches = [
        pa.record_batch({"text": batch_texts})
        for batch_texts in (texts[:2], texts[2:5], texts[5:])
    ]
    actual = [chunk["text"].to_pylist() for chunk in iter_chunks(batches, 300)]
    assert actual == [texts[:3], texts[3:4], texts[4:]]


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    batch_sizes_df = map_batches(texts_df, count_rows, "n long")
    assert max(batch_sizes_df.collect()).n <= BATCH_BYTES // 100_000 + 1


def test_prefix_sums_carry_across_range_partitions_of_skewed_group(spark, as_if_large):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, id % 2, NULL) AS team")
    prefix_sums_df = with_prefix_sum(df, "id", "before", ["id"], within=["team"])
    running_totals = {}
    for value, team, prefix_sum in sorted(prefix_sums_df.collect()):
        assert prefix_sum == running_totals.get(team, 0)
        running_totals[team] = prefix_sum + value


def test_file_is_published_only_after_successful_write(tmp_path):
    output_dir = tmp_path / "100% é #?"
    output_dir.mkdir()
    with pytest.raises(ConnectionError), published_file(
        f"file:{output_dir}/data"
    ) as file:
        file.write(b"half")
        raise ConnectionError
    assert not (output_dir / "data").exists()
    for _ in range(2):
        with published_file(f"file:{output_dir}/data") as file:
            file.write(b"whole")
    assert (output_dir / "data").read_bytes() == b"whole"


def test_rejects_non_empty_output_folder(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(RejectedInputError, match="not empty"):
        create_output_folder(spark, str(tmp_path))


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def build():
        df = materialize(spark.range(5))
        intermediate_files.extend(df.inputFiles())
        return df

    assert materialize_and_cleanup(spark, build).count() == 5
    assert intermediate_files and not any(
        Path(path.removeprefix("file://")).exists() for path in intermediate_files
    )
