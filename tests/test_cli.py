"""The command line lists every named query with its one-line summary."""

from salesmart.__main__ import main, named_queries


def test_list_shows_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    names = [line.split()[0] for line in out]
    assert names == sorted(named_queries())
    assert {"sales_lines", "warehouse_build", "streaming_monthly_revenue", "check_unique"} <= set(names)
    assert all(len(line.split(None, 1)) == 2 for line in out)
