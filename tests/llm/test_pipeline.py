"""Test that each pipeline stage drops exactly the bad rows it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clipyard.operators.lineage import materialize
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, generate_text, sha256

BENCHMARK_PASSAGE = generate_text("benchmark", 14)
LONG_TEXT = generate_text("long", 200_000)


def generate_toxic_text(seed):
    # "grobnik" is a made-up toxic term for this test.
    return f"{generate_text(seed, 40)} grobnik {generate_text(-seed, 40)} grobnik"


CLEAN_ROWS = [
    (1, generate_text("a", 80)),
    (2, LONG_TEXT),
    (None, generate_text("b", 80), None),
    (3, generate_text("c", 80)),
]
CLEAN_ROWS += [(3, generate_text("d", 80)), (4, None, "blank")]
BAD_ROWS_BY_STAGE = {
    "quality": [
        (10, generate_text("e", 50).upper()),
        (11, "dorsun " * 50),
        (1, "$$$ | ### | " * 20),
    ],
    "toxicity": [(20, generate_toxic_text(1000)), (None, generate_toxic_text(1001))],
    "simhash_dedup": [
        (30, f"{LONG_TEXT} ta"),
        (31, generate_text("a", 80)),
        CLEAN_ROWS[0],
        (32, "", "blank"),
    ],
    "decontamination": [
        (40, f"{generate_text('f', 60)} {BENCHMARK_PASSAGE}"),
        (3, f"{BENCHMARK_PASSAGE} {generate_text('g', 60)}"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    ids = list(range(120))
    texts = [generate_toxic_text(n) if n < 40 else generate_text(n, 80) for n in ids]
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": ["xx"] * len(ids)},
        "labels": {
            "doc_id": ids,
            "quality": [1] * len(ids),
            "toxic": [int(n < 40) for n in ids],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_PASSAGE]},
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module", autouse=True)
def models_trained_once(spark, folder):
    with pytest.MonkeyPatch.context() as patch:
        for name in ("quality_model", "toxicity_model"):
            model = getattr(corpus_pipeline.queries, name)(spark, folder)
            if name == "quality_model":
                # Add a blank held-out text in its own language so blank texts reach every stage.
                blank_df = documents(spark, [(0, "", "blank")]).select(
                    *model.held_out.columns
                )
                model = model._replace(held_out=model.held_out.union(blank_df))
            patch.setattr(
                corpus_pipeline.queries, name, lambda *_, trained=model: trained
            )
        yield


def test_each_filter_drops_only_its_target_rows(spark, folder):
    remaining_bad_rows = dict(BAD_ROWS_BY_STAGE)
    docs = documents(spark, sum(remaining_bad_rows.values(), CLEAN_ROWS))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, folder), name)
        del remaining_bad_rows[name]
        expected = documents(spark, sum(remaining_bad_rows.values(), CLEAN_ROWS))
        assert docs.dtypes == expected.dtypes
        assert_rows_equal(docs, expected)
    decoded = tokenize(spark, docs, folder).select("doc_id", "decoded_sha256")
    assert_rows_equal(decoded, [(row[0], sha256(row[1] or "")) for row in CLEAN_ROWS])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == []


def test_pipeline_end_to_end(spark, folder):
    result = corpus_pipeline.run(spark, folder).filter(
        "n_tokens = size(ids) AND n_tokens > 0"
    )
    assert sorted(collect_rows(result.select("doc_id"))) == [
        (n,) for n in range(40, 120)
    ]
