"""Shards by jump consistent hashing: places are stable, even and gapless."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.llm.sharding import deal_to_shards, jump

from .corpus import SCHEMA, documents, rows


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    places = keys.select(*[F.struct(*jump(F.col("id"), n)) for n in (1, 2, 7, 8, 40, 41)]).collect()
    for one, two, seven, eight, forty, more in places:
        assert one[0] == 0 and one[1] == two[0] and seven[1] == eight[0] and forty[1] == more[0]
        assert eight[0] in (seven[0], 7) and more[0] in (forty[0], 40)
    count = Counter(p[4][0] for p in places)
    assert set(count) == set(range(40)) and 380 < min(count.values()) and max(count.values()) < 620
    assert 350 < sum(p[4][0] != p[5][0] for p in places) < 630  # about one in 41


def test_slots_have_no_gaps_and_rows_stay_whole(spark):
    docs = documents(spark).withColumn("shard", F.lit("a column of the caller"))
    found = deal_to_shards(docs, "doc_id", 5).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.row.text for r in found) == Counter(r[1] for r in rows())
    assert len({(r.row.doc_id, r.shard) for r in found}) == len({r[0] for r in rows()})
    odd = spark.createDataFrame([(None, None, None, None, 0, "x", 1)] * 3, SCHEMA)
    assert sorted(r.slot for r in deal_to_shards(odd, "doc_id", 5).collect()) == [0, 1, 2]
    assert deal_to_shards(odd.limit(0), "doc_id", 5).count() == 0
