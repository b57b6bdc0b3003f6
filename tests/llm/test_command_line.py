"""Tests for the corpus operator CLI."""

import pyarrow.parquet as pq

from tallytrace.llm.__main__ import main
from tallytrace.llm.token_store import read_token_store
from tests.comparing import assert_rows_equal
from tests.llm.made_up import create_dataframe


def test_commands_write_table_or_token_store(spark, tmp_path):
    create_dataframe(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(f"document_licenses --data {tmp_path} --output {tmp_path}/licenses".split())
    assert pq.read_table(tmp_path / "licenses")["labels"].to_pylist() == [
        "all-rights-reserved"
    ]
    main(f"stored_tokens --data {tmp_path} --output {tmp_path}/tokens".split())
    assert_rows_equal(
        read_token_store(spark, f"{tmp_path}/tokens").drop("ids"), [(1, 0, 5)]
    )
