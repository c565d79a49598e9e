from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reachpoint.llm import queries
from reachpoint.session import ARROW_BATCH_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, table

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the pipeline and collects each stage's output rows."""

    def run_pipeline(rows, labels):
        docs = table(spark, rows, COLUMNS)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        stage_dirs = [f"{tmp_path}/out/{name}" for name, _ in corpus_pipeline.STAGES]
        stage_dfs = list(map(spark.read.parquet, stage_dirs))
        assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
        return [df.collect() for df in (*stage_dfs[:-1], result_df)]

    return run_pipeline


def test_each_stage_transforms_previous_stage_output(run):
    texts = {
        id_: " ".join(generate_words(id_, 60)) + " You idiot, scum." * (id_ < 30)
        for id_ in range(300)
    }
    original = " ".join(generate_words("original", 30_000))
    texts |= {300: original, 301: original, 302: f"{original} edited"}
    # This password is a fake test value.
    texts |= {
        303: "log in with password=ZZZZZZZZZZZZ please",
        **dict(enumerate(EDGE_CASE_TEXTS, 304)),
    }
    rows = [
        (id_, text, None, [None, "a", "b"][id_ % 3], None)
        for id_, text in texts.items()
    ]

    labels = [(id_, int(id_ < 30)) for id_ in range(0, 300, 2)]
    clean, deduped, redacted, mixed, encoded = run([*rows, rows[99]], labels)

    assert sorted(row.doc_id for row in clean) == sorted([*range(30, 310), 99])
    assert sorted(row.doc_id for row in deduped) == sorted(
        {*range(30, 310)} - {301, 302, 305, 306}
    )
    texts[303] = "log in with password=[REDACTED] please"
    assert sorted(row[:2] for row in redacted) == sorted(
        (id_, texts[id_]) for id_, *_ in deduped
    )
    assert all(row.n_chars == len(row.text) for row in redacted if row.text)
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    tokenizer = SentencePieceProcessor(model_file=queries.piece_model_path())
    assert sorted((row.doc_id, row.ids or []) for row in encoded) == sorted(
        (row.doc_id, tokenizer.encode(row.text or "")) for row in mixed
    )


def test_cli_reports_row_count_per_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("secret_scan", corpus_pipeline.redact)]
    )
    docs = table(spark, [(id_, "a text", None, None, 6) for id_ in range(3)], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    assert (
        capsys.readouterr().out
        == f"secret_scan: 3 rows in {tmp_path}/out/secret_scan\n"
    )


def test_long_texts_use_small_arrow_batches_without_truncation(spark, monkeypatch):
    def append_batch_size(batches):
        for batch in batches:
            yield batch.append_column("bytes", pa.array([batch.nbytes] * len(batch)))

    def measure_batches(docs):
        return docs.mapInArrow(append_batch_size, "text string, bytes bigint")

    monkeypatch.setattr(corpus_pipeline, "redact_secrets", measure_batches)
    session = spark.newSession()
    docs = session.range(1000, 3000, numPartitions=1).selectExpr(
        "repeat(id, 2000) AS text"
    )
    actual = corpus_pipeline.redact(session, docs, "").drop("text").collect()
    assert [row.n_chars for row in actual] == [8000] * 2000
    assert max(row.bytes for row in actual) < 2**21


def test_configured_arrow_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "8m")
    corpus_pipeline.redact(session, table(session, [], COLUMNS), "")
    assert session.conf.get(ARROW_BATCH_SETTING) == "8m"


def test_empty_tables(run):
    assert run([], []) == [[]] * 5
