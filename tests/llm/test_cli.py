"""Test the CLI for the corpus operators."""

import json

import pytest

from logwright.llm.cli import main
from tests.llm.corpus import COLUMNS
from tests.support import values, write_parquet


@pytest.fixture
def tables(tmp_path):
    write_parquet(
        tmp_path / "documents.parquet",
        COLUMNS,
        [(1, "One"), (2, "one"), (3, "two"), (4, "six")],
    )
    return str(tmp_path)


def test_writes_output_and_refuses_to_overwrite(spark, tables, capsys):
    output_path = f"{tables}/copies"
    main(["exact-dedup", tables, output_path])
    assert json.loads(capsys.readouterr().out) == {"result": output_path, "rows": 4}
    with pytest.raises(SystemExit):
        main(["license-scan", tables, output_path])
    assert values(spark.read.parquet(output_path), "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_passes_flags_to_plan(spark, tables):
    main(
        [
            "min-cost-reshard",
            tables,
            f"{tables}/places",
            "--shards",
            "2",
            "--moved-to",
            f"{tables}/shards",
        ]
    )
    assert values(spark.read.parquet(f"{tables}/shards"), "doc_id", "shard") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
