import pytest

from reelstar.operators.constraints import Field, TableSpec
from reelstar.operators.integrity import check_integrity
from tests.support import final_plan, make_df, collect_sorted


@pytest.mark.parametrize("kind", ["bigint", "decimal(19,0)"])
def test_unreferenced_primary_keys_use_bitmap_aggregation(spark, kind):
    key_values = [
        *range(-70, 200),
        -64,
        -1,
        63,
        64,
        64,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    keys_df = make_df(spark, [(key,) for key in key_values], "id bigint")
    checks_df = check_integrity(
        {"fact": keys_df.selectExpr(f"CAST(id AS {kind}) AS id")},
        {"fact": TableSpec("fact", "", (Field("id", "bigint"),))},
        {"fact": len(key_values)},
    )
    observed = dict(collect_sorted(checks_df.select("check_name", "observed")))
    assert observed == {"row_count": len(key_values), "duplicate_pks": 7, "null_pks": 2}
    assert "partial_bit_or" in final_plan(checks_df)
