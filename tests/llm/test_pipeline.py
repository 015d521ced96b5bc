"""Tests for each stage of the corpus pipeline. The injected documents and PII values are synthetic."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from hearthmark.sources.scratch import stage_as_parquet
from tests.llm.corpora import add_conflicting_columns
from tests.support import read_rows, table_folder


def write_documents(output_dir: Path, docs: list[dict]) -> str:
    source_dir = table_folder("sf0.001")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{source_dir}/{name}.parquet", output_dir)
    schema = pq.read_schema(f"{source_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(docs, schema), output_dir / "documents.parquet")
    return str(output_dir)


def test_each_stage_filters_only_expected_documents(spark, tmp_path):
    source_dir = table_folder("sf0.001")
    docs = read_rows(source_dir, "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_rows(source_dir, "labels") if row["quality"]
    }
    words = [
        word
        for doc in docs
        if doc["doc_id"] in high_quality_ids
        for word in doc["text"].split()
        if word.rstrip(".,").isalpha()
    ]
    base_texts = [" ".join(words[start::29][:400]) for start in range(4)]
    injected_texts = {
        -1: base_texts[0],
        -2: f"{base_texts[0]} again",
        -3: f"{base_texts[1]} {read_rows(source_dir, 'benchmark')[0]['text']}",
        -4: f"{base_texts[2]} call 202-555-0143",
        -5: base_texts[3].replace(" ", " | "),
        -6: None,
        -7: "",
        -8: " ".join(words[::-1] * 5),
        None: base_texts[3],
    }
    injected_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    folder = write_documents(tmp_path, docs + injected_docs * 2)

    df, stage_outputs = (
        add_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet")),
        {},
    )
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = stage_as_parquet(stage(spark, df, folder))
        stage_outputs[name] = dict(df.select("doc_id", "text").collect())
    assert [set(texts) & set(injected_texts) for texts in stage_outputs.values()][
        :4
    ] == [
        {-1, -2, -3, -4, -8, None},
        {-2, -3, -4, -8},
        {-2, -4, -8},
        {-2, -4, -8},
    ]
    assert high_quality_ids <= set(stage_outputs["quality"]) and set(
        stage_outputs["mixing"]
    ) <= set(stage_outputs["pseudonyms"])
    assert stage_outputs["pseudonyms"][-2] == injected_texts[-2]
    assert stage_outputs["pseudonyms"][-4] != injected_texts[-4] and stage_outputs[
        "pseudonyms"
    ][-4].startswith(base_texts[2])
    retained_word_count = sum(
        len(text.split()) for text in stage_outputs["pseudonyms"].values()
    )
    assert (
        abs(
            sum(len(row.text.split()) for row in df.collect())
            - 1.5 * retained_word_count
        )
        < 20
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()


def test_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    def make_stub_stage(name: str):
        def stage(spark, docs_df, folder):
            started_stages.append(name)
            suffix = (
                raise_error("made-up fault")
                if started_stages == ["a", "b"]
                else lit(name)
            )
            return docs_df.withColumn("text", concat("text", suffix))

        return name, stage

    started_stages = []
    folder = write_documents(tmp_path, [{"doc_id": 1, "text": ""}])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in "abc"]
    )
    with pytest.raises(Exception, match="made-up fault"):
        corpus_pipeline.resume(spark, folder, f"{tmp_path}/work")
    [row] = corpus_pipeline.resume(spark, folder, f"{tmp_path}/work").collect()
    assert row.text == "abc" and started_stages == ["a", "b", "b", "c"]
