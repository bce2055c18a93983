"""Ranges of months answered from stored summaries, against exact counts over all rows."""

from lotlens.plans import queries


def ranges(months):
    return [(a, b) for a in sorted(months) for b in sorted(months) if a <= b]


def test_price_thresholds_of_all_ranges(spark, sf001):
    prices = {}
    for r in queries.attributed_bids(spark, sf001).select("month", "lot_id", "hammer", "value").collect():
        held = prices.setdefault(r["month"], {}).setdefault(r["lot_id"], [None, 0])
        held[0], held[1] = r["hammer"], max(held[1], r["value"] or 0)
    prices = {m: [h or v for h, v in lots.values() if h or v] for m, lots in prices.items()}
    found = {(r["from_month"], r["to_month"]): r for r in queries.price_thresholds_by_period(spark, sf001).collect()}
    assert found.keys() == set(ranges({m for m, p in prices.items() if p}))
    assert spark.table("price_summaries").count() == len({a for a, _ in found})
    for (a, b), r in found.items():
        held = [p for m, own in prices.items() if a <= m <= b for p in own]
        assert r["lots"] == len(held)
        for cut, price in ((0.5, r["p50"]), (0.8, r["p80"])):
            assert price in held
            assert sum(p < price for p in held) <= (cut + 0.01) * len(held) and sum(p <= price for p in held) >= (cut - 0.01) * len(held)


def test_reach_of_all_ranges(spark, sf001):
    st = queries.stages(spark, sf001)
    bids = {(r["month"], r["attribution"] or "uncertain", r["user_id"]) for r in st.attributed_bids.where("user_id is not null").collect()}
    wins = {(r["month"], r["user_id"]) for r in st.settled_bids.where("user_id is not null and winning_sign = 'win'").collect()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in queries.channel_reach_by_period(spark, sf001).collect()}
    expected = {}
    for a, b in ranges({m for m, _, _ in bids}):
        users, won = {}, {u for m, u in wins if a <= m <= b}
        for m, channel, user in bids:
            if a <= m <= b:
                users.setdefault(channel, set()).add(user)
        for channel, own in users.items():
            others = set().union(*(u for c, u in users.items() if c != channel))
            expected[a, b, channel] = len(own), len(own & others), len(own - won)
    # Few enough users for the sketches to hold each of them.
    assert found == expected
