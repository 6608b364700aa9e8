"""End-to-end tests for the CLI commands."""

import pytest

from tallyhall.cli import main
from tallyhall.queries.catalog import QUERIES, get_reference_sql
from tallyhall.sources.tables import table_path
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("table", ["orphan_alerts", "error_rates"])
def test_stream_command_output_matches_reference_sql(warehouse, awkward, table):
    main(
        [
            "stream",
            table,
            "--topic",
            table_path(awkward, "topic_messages"),
            "--warehouse",
            str(warehouse.root),
        ]
    )
    assert_matches_sql(
        warehouse.read(table), get_reference_sql(f"stream_{table}"), awkward
    )


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith((".", "?")) for line in lines)
