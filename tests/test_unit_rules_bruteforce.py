"""The six ordered unit rules for physical exposure, against a plain-Python reading of them."""

import pyarrow.parquet as pq

from desklake.plans import physical


def test_unit_rules_match_python(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    rates = pq.read_table(f"{base}/unit_conversions.parquet").to_pylist()
    oil = {r["from_unit"]: r["conversion"] for r in rates if r["to_unit"] == "BBL" and r["from_unit"] in ("MT", "Tonnes")}
    to_target = {}
    for r in rates:
        if r["to_unit"] == "MMBtu" and r["from_unit"] not in ("MT", "Tonnes"):
            to_target.setdefault(r["from_unit"], set()).add(r["conversion"])

    def rules(unit, curve):
        if unit in ("day", "Percentage", "EUR", "GBP", "USD"):
            return [(unit, 1.0)]
        if curve == "JLC":
            return [("BBL", 1.0)]
        if unit in ("MT", "Tonnes"):
            return [("BBL", oil[unit])] if oil.get(unit) is not None else [(unit, 1.0)]
        found = [r for r in to_target.get(unit, set()) if r is not None]
        return [("MMBtu", r) for r in found] or [(unit, 1.0)]

    facts = pq.read_table(f"{base}/physical_exposure.parquet").to_pylist()
    want = sorted(((f["trade_id"], str(f["run_datetime"])[:19], u, r) for f in facts
                   for u, r in rules(f["curve_delta_uom"], f["curve_name"])), key=_key)
    got = sorted(((r.trade_id, str(r.run_datetime)[:19], r.conformed_uom, r.conversion_rate)
                  for r in physical.unit_rules(spark, base).collect()), key=_key)
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in want]
    assert all(abs(x[3] - y[3]) < 1e-12 for x, y in zip(got, want))


def _key(row):
    return tuple("" if v is None else str(v) for v in row)
