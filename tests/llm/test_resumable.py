import pytest
from pyspark.sql.functions import col, length, raise_error, upper, when

from cartlake.llm.resumable import run_stages
from tests.llm.support import create_documents_df, collect_sorted_rows


def drop_short(docs):
    return docs.filter(length("text") > 1)


def shout(docs):
    return docs.withColumn("text", upper("text"))


def break_off(docs):
    return docs.withColumn(
        "text",
        when(col("doc_id") == 2, raise_error("staged crash")).otherwise(col("text")),
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path):
    docs = create_documents_df(spark, ["a", "bb", "cc", None])
    with pytest.raises(Exception, match="staged crash"):
        run_stages(docs, [("filter", drop_short), ("case", break_off)], tmp_path, {})
    report = run_stages(docs, [("filter", break_off), ("case", shout)], tmp_path, {})
    assert [(stage["stage"], stage["rows"]) for stage in report] == [
        ("filter", 2),
        ("case", 2),
    ]
    assert [
        row["text"]
        for row in collect_sorted_rows(spark.read.parquet(report[-1]["path"]))
    ] == ["BB", "CC"]
    assert (
        run_stages(docs, [("filter", break_off), ("case", break_off)], tmp_path, {})
        == report
    )


def test_resume_rejects_changed_settings_or_stages(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert (
        run_stages(empty_df, [("case", shout)], tmp_path, {"corpus": "a"})[0]["rows"]
        == 0
    )
    with pytest.raises(ValueError, match="differs in corpus"):
        run_stages(empty_df, [("case", shout)], tmp_path, {"corpus": "b"})
    with pytest.raises(ValueError, match="differs in stages"):
        run_stages(empty_df, [("filter", drop_short)], tmp_path, {"corpus": "a"})
