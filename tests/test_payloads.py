"""Fields of result pages, and offers whose itineraries are kept once. All payloads are made up."""

import json

import pyarrow as pa
import pytest

from farewatch.operators import payloads as P
from farewatch.plans.history_jobs import compact_offers

OFFERS = "id bigint, date bigint, journey bigint, price double, currency string, raw_response string"


def test_fields_of_any_depth_have_a_path_and_a_type():
    deep = '{"a": [{"b": 1, "c": null}, {"b": "x"}, []], "d": {"e": true}, "a.b": 2.5}'
    assert sorted(P.field_types(deep)) == sorted([
        ("a", "array"), ("a[]", "object"), ("a[]", "array"), ("a[].b", "number"), ("a[].b", "string"),
        ("a[].c", "null"), ("d", "object"), ("d.e", "boolean"), ("a.b", "number"),
    ])
    for other in (None, "", "[1]", "3", '{"a": ', '{"a": NaN}', "[" * 100_000):
        assert P.field_types(other) == []


def test_fields_are_listed_for_few_pages_at_a_time():
    n = 3 * P.PAGES_AT_ONCE + 1
    bodies = [None if k % 5 == 0 else '{"a": {"b": 1}}' for k in range(n)]
    pages = pa.table({"scrape_ts": range(n), "route": [1] * n, "travel_date": [None] * n, "page_no": [0] * n, "body": bodies})
    pieces = list(P.page_fields(iter(pages.to_batches())))
    assert max(len(set(piece["scrape_ts"].to_pylist())) for piece in pieces) <= P.PAGES_AT_ONCE
    got = sorted((row["scrape_ts"], row["path"], row["type"]) for piece in pieces for row in piece.to_pylist())
    assert got == [(k, *field) for k in range(n) if k % 5 for field in (("a", "object"), ("a.b", "number"))]


@pytest.fixture
def offers(spark):
    ride, detour = '[{"to": "b", "from": "a"}]', '[{"from": "a", "to": "c"}, {"from": "c", "to": "b"}]'
    payloads = [
        (1, 10, f'{{"legs": {ride}, "token": "t", "hint": null}}'),
        (1, 20, f'{{"legs": {detour}, "price": {{"amount": 7.10}}}}'),
        (1, 30, '{"token": "u", "legs": [ {"from":"a","to":"b"} ]}'),  # the first one again, written otherwise
        (2, 10, f'{{"legs": {ride}}}'), (2, 20, '{"legs": []}'),
        (3, 10, None), (3, 20, '{"legs": ['), (3, 30, '{"legs": null, "x": 1}'), (3, 40, "[]"), (None, 10, f'{{"legs": {ride}}}'),
    ]
    return spark.createDataFrame([(n, d, j, None, None, p) for n, (j, d, p) in enumerate(payloads)], OFFERS)


def test_each_itinerary_is_kept_once_and_offers_come_back(spark, offers, tmp_path):
    kept = compact_offers(offers, str(tmp_path / "compact"))
    got = {(r.journey, r.first_date, r.last_date, r.n_offers, len(json.loads(r.legs))) for r in kept.collect()}
    assert got == {(1, 10, 30, 2, 1), (1, 20, 20, 1, 2), (2, 10, 10, 1, 1), (2, 20, 20, 1, 0), (None, 10, 10, 1, 1)}

    def parsed(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return text

    slim = spark.read.parquet(str(tmp_path / "compact" / "offers"))
    assert all("legs" not in parsed(r.raw_response) for r in slim.where("itinerary is not null").collect())
    back = {r.id: parsed(r.raw_response) for r in P.restore_offers(slim, kept).collect()}
    assert back == {r.id: parsed(r.raw_response) for r in offers.collect()}


def test_lost_itineraries_are_noticed(spark, offers, tmp_path):
    split = P.split_itineraries(offers)
    whole = P.restore_offers(split.drop("legs"), P.itineraries(split))
    assert P.content_sum(whole) == P.content_sum(offers)
    partly = P.restore_offers(split.drop("legs"), P.itineraries(split).where("first_date < 20"))
    assert P.content_sum(partly) != P.content_sum(offers)
