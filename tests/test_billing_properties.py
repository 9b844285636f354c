"""Randomized properties of the billing split: cents add up and each line is within a cent of its share."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators import billing as ops

line = st.tuples(
    st.integers(min_value=1, max_value=4),  # member
    st.one_of(st.none(), st.integers(min_value=-500_000, max_value=5_000_000)),  # cents
    st.one_of(st.none(), st.integers(min_value=-2, max_value=6)),  # persons covered
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=25))
def test_split_adds_up_and_stays_within_a_cent(spark, lines):
    rows = [(1, 1, m, i, None if c is None else Decimal(c) / 100, w) for i, (m, c, w) in enumerate(lines)]
    counted = spark.createDataFrame(
        rows, "tenant_id long, period_id long, member_id long, selection_id long, amount decimal(18,2), covered int")
    detail = ops.billing_detail(counted).collect()
    totals = {r.member_id: r.total_amount for r in ops.billing_summary(counted).collect()}
    sums = {}
    for r in detail:
        sums[r.member_id] = sums.get(r.member_id, Decimal(0)) + r.allocated
    assert sums == totals
    by_member = {}
    for m, c, w in lines:
        by_member.setdefault(m, []).append((c or 0, 1 if w is None else w))
    for r in detail:
        member_lines = by_member[r.member_id]
        weights = [w for _, w in member_lines]
        if any(w < 0 for w in weights) or sum(weights) == 0:
            continue
        total = sum(c for c, _ in member_lines)
        share = Fraction(total * r.weight, sum(weights))
        assert abs(Fraction(int(r.allocated * 100)) - share) < 1


def split(spark, lines):
    rows = [(1, 1, 1, i, Decimal(c), w) for i, (c, w) in enumerate(lines)]
    counted = spark.createDataFrame(
        rows, "tenant_id long, period_id long, member_id long, selection_id long, amount decimal(18,2), covered int")
    return [r.allocated for r in ops.billing_detail(counted).orderBy("selection_id").collect()]


def test_negative_weights_split_by_the_floor(spark):
    assert split(spark, [("-0.01", -1), ("0.00", -1)]) == [Decimal("0.00"), Decimal("-0.01")]


def test_large_totals_keep_every_cent(spark):
    assert sum(split(spark, [("9000000000000000.08", 1), ("0.00", 1), ("0.00", 5)])) == Decimal("9000000000000000.08")
