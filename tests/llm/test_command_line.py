from lendwheel.llm import __main__ as command_line


def test_exports_query_to_directory_named_after_it(
    spark, small_data, output_dir, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(
        ["repetition_verdicts", "--input", small_data, "--output", output_dir]
    )
    exported_df = spark.read.parquet(f"{output_dir}/repetition_verdicts")
    assert (
        exported_df.count()
        == spark.read.parquet(f"{small_data}/documents.parquet").count()
    )
