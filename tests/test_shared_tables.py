"""The experiment on the shared star-schema tables, against known arm totals for August 1997."""

from __future__ import annotations

from decimal import Decimal

import pytest

from armature.plans import experiment
from conftest import data_root

# Arm totals (group, visitors, conversions, revenue) for 1997-08-01 to 1997-08-31 with seed 7.
EXPECTED = {
    "sf0.001": [("A", 63, 10, Decimal("1966657.26")), ("B", 87, 10, Decimal("2218416.92"))],
    "sf0.01": [("A", 746, 99, Decimal("21214342.46")), ("B", 754, 90, Decimal("20460711.61"))],
}


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_tpch_arm_totals(spark, folder):
    got = sorted(tuple(r) for r in experiment.tpch_experiment_arm_kpis(spark, f"{data_root()}/{folder}").collect())
    assert got == EXPECTED[folder]
