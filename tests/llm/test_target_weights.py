"""Budgets that follow given shares, with shortages made up by the nearest relatives."""

import pytest

from orderweave.llm.mixing import leaf_budgets

LEAVES = [("web", "en", "a", 1000), ("web", "en", None, 1000), ("web", "de", "a", 50), ("books", "en", "c", 4000), ("books", "en", "d", 4000)]


@pytest.mark.parametrize(
    ("shares", "budgets"),
    [
        ({("web",): 0.25}, None),
        # German has 100 tokens in two passes, so English takes the rest of the web's 800
        ({("web",): 0.8, ("books",): 0.2, ("web", "de"): 0.5, ("web", "en", None): 0.75}, [175, 525, 100, 100, 100]),
        # the web has 4,100 tokens in two passes at most, and the unnamed books take all the rest
        ({("web",): 1.0}, [500, 500, None, 0, 0]),
        ({("web",): 0.0}, [0, 0, 0, 500, 500]),
    ],
)
def test_budgets_follow_the_shares(spark, shares, budgets):
    leaves = spark.createDataFrame(LEAVES, "domain string, lang string, source string, tokens bigint")
    rows = {tuple(r)[:3]: r.budget for r in leaf_budgets(leaves, 1000, max_epochs=2, shares=shares).collect()}
    got = [rows[leaf[:3]] for leaf in LEAVES]
    assert sum(got) == pytest.approx(1000)
    if budgets is None:
        assert sum(got[:3]) == pytest.approx(250)
    elif None in budgets:
        assert sum(got[:3]) == pytest.approx(1000, rel=1e-6) and got[2] == pytest.approx(100, rel=1e-6)
    else:
        assert got == pytest.approx(budgets, abs=1e-3)
