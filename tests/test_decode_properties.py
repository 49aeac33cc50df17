"""Generated order messages decode the same in Spark and in the brute-force
decoder, whatever the serialisation style."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.sources import messages

from . import brute

text = st.text(alphabet=st.sampled_from(list("abcXYZ 男女é-_.0123456789")), min_size=0, max_size=8)
money = st.integers(0, 10_000_000).map(lambda c: c / 100)
field_values = {
    "orderId": st.one_of(text, st.integers(0, 10**12)),
    "userName": text, "gender": st.one_of(st.sampled_from(["男", "女"]), st.none()),
    "goodsType": text, "brand": st.one_of(text, st.integers(0, 999), st.none()),
    "orderTimeSeries": st.one_of(st.integers(1_700_000_000_000, 1_800_000_000_000),
                                 st.integers(1, 10**6).map(str), st.none()),
    "num": st.one_of(st.integers(1, 8), st.integers(1, 8).map(float), st.integers(1, 8).map(str),
                     st.just(2.5), st.none()),
    "totalPrice": st.one_of(money, money.map(str), st.none()),
}
order = st.fixed_dictionaries({}, optional=field_values)
style = st.sampled_from(["plain", "spaced", "single", "unquoted", "padded", "trailing"])


def render(obj, how):
    if how == "spaced":
        return json.dumps(obj, ensure_ascii=True, separators=(", ", ": "))
    body = json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
    if how == "single" and "'" not in body and '\\"' not in body:
        return body.replace('"', "'")
    if how == "unquoted":
        for key in obj:
            body = body.replace(f'"{key}":', f"{key}:", 1)
        return body
    if how == "padded":
        return "  \t" + body + " \n"
    if how == "trailing":
        return body + " #"
    return body


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.tuples(order, style), min_size=1, max_size=40))
def test_decode_matches_brute_force(spark, batch):
    # Made-up order messages in the shapes a topic delivers.
    values = [render(o, how) for o, how in batch]
    df = spark.createDataFrame(list(enumerate(values)), "feed_offset long, value string")
    got = {r.feed_offset: r for r in messages.decode_orders(df, keep=("feed_offset",)).collect()}
    for i, value in enumerate(values):
        ok, fields = brute.decode(value)
        t = brute.typed(fields)
        r = got[i]
        assert r.decoded == ok, value
        assert (r.event_ms, r.num, r.total_price, r.gender) == \
            (t["event_ms"], t["num"], t["total_price"], t["gender"]), value
        if isinstance(json.loads(json.dumps(batch[i][0])).get("brand"), int):
            assert r.brand == str(batch[i][0]["brand"])
