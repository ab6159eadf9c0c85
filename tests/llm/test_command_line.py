"""Test the command-line interface for the corpus operators."""

from __future__ import annotations

import pytest

from leadloom.llm.__main__ import main
from tests.llm.corpus import read_sample_rows


def test_command_writes_result_and_prints_output_path(
    spark, sample_dir, tmp_path, capsys
):
    main(["chat-windows", sample_dir, str(tmp_path)])
    windows = spark.read.parquet(capsys.readouterr().out.strip())
    assert set(windows.select("conv_id").collect()) == set(
        read_sample_rows(sample_dir, "conversations", "conv_id")
    )


def test_unset_tokenizer_dir_raises_descriptive_error(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        main(["token-counts", sample_dir, str(tmp_path)])
