from ledgerline.__main__ import main, reports


def test_cli_lists_reports(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "top_orders" in out and "span_interval_merge" in out
    assert {"top_orders", "customers_by_region", "audience_summary"} <= set(reports())
