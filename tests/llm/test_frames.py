from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocktake.llm import components, frames
from stocktake.llm.words import Words, iter_slices_by_size
from stocktake.sources.small import create_local_df
from tests.llm.corpus import reference_components, words_of


@given(st.lists(st.none() | st.text("ab é\n\t 😀")))
def test_word_splitting_matches_regex_reference(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert [
        words.values[start:end].to_pylist() for start, end in pairwise(words.bounds)
    ] == list(map(words_of, texts))


@given(st.lists(st.none() | st.text(max_size=9)))
def test_slices_cover_every_row_exactly_once(texts):
    assert [
        text
        for row_slice in iter_slices_by_size(pa.array(texts, pa.string()), 4)
        for text in texts[row_slice]
    ] == texts


@pytest.mark.parametrize("task_links, size", [(components.TASK_LINKS, 400), (0, 12)])
def test_connected_components_match_reference_on_path_star_and_random_graphs(
    spark, monkeypatch, task_links, size
):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(size), size)),
        *((5000, leaf) for leaf in range(1000, 2000)),
        *(
            (-1 - rng.randrange(size), -1 - rng.randrange(size))
            for _ in range(size * 3 // 4)
        ),
    ]
    expected = reference_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    actual = components.components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (vertex, root) for vertex, root in expected.items() if vertex != root
    )


def test_undersized_prefilter_has_false_positives_but_no_false_negatives(
    spark, monkeypatch
):
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 20)
    assert frames.prefilter(df, keys_df, "id").count() == 100
    monkeypatch.setattr(frames, "FILTER_BITS", 128)
    assert set(frames.prefilter(df, keys_df, "id").collect()) > set(keys_df.collect())


def test_rows_without_annotations_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = session.range(0, 300, 1, 3).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    annotations = docs.filter("text IN ('0', '1')").select(
        frames.document_key().alias("document"), "text"
    )
    actual = (
        frames.join_annotations(docs, annotations)
        .selectExpr("int(row.text)", "text", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in actual) == [
        (0, "0"),
        (1, "1"),
        *((i, None) for i in range(2, 300)),
    ]
    partition_pairs = {
        (i // 100, partition_id)
        for i, annotation, partition_id in actual
        if annotation is None
    }
    assert (
        len(partition_pairs)
        == len({partition_id for _, partition_id in partition_pairs})
        == 3
    )
