"""The command-line runner finds every job and passes parameters through."""

from chainscope.__main__ import _value, jobs


def test_every_plan_job_is_runnable_by_name():
    names = set(jobs())
    for expected in ("monthly_transactions", "top_donors", "daily_features", "price_models",
                     "ledger_line_validation", "approx_hot_addresses", "feature_tuple_text_roundtrip"):
        assert expected in names
    assert not any(n.startswith("_") for n in names)


def test_parameter_values_are_typed():
    assert _value("20") == 20 and _value("0.5") == 0.5
    assert _value("1ExampleAddress") == "1ExampleAddress"
    assert _value("(1, 7)") == (1, 7)


def test_cli_runs_a_job(spark, sf01, capsys):
    from chainscope.__main__ import main

    main(["monthly_trend", sf01, "--show", "3"])
    assert "number_transactions" in capsys.readouterr().out
