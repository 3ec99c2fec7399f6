"""Which pairs of texts the Jaccard join compares; all texts are made up for the tests."""

import random

from tarmac.llm import components, jaccard


def members(spark, rows):
    return spark.createDataFrame(rows, "token long, d long, n int, pos int, g long")


def test_every_pair_that_can_be_linked_is_compared(spark):
    rng = random.Random(5)
    rows = []
    for token in range(30):
        for d in rng.sample(range(1000), 25):
            n = rng.choice([1, 2, 4, 7, 8, 100, 115, 127, 128, 133, 140, 170])
            rows.append((token, d, n, rng.randrange(jaccard.prefix_length(n)), d % rng.choice([2, 5, 1000])))
    expected = set()
    for t, d, n, pos, g in rows:
        for t2, d2, n2, pos2, g2 in rows:
            most = min(n - pos, n2 - pos2)
            if t == t2 and d < d2 and g != g2 and 100 * most >= 75 * (n + n2 - most):
                expected.add((d, d2))
    found = [tuple(r) for r in jaccard._apart(members(spark, rows)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_texts_of_one_template_make_no_pairs(spark, monkeypatch):
    # 85 common words and 15 of each text's own: 81 of 111 shingles are common, just below the threshold.
    common = " ".join(f"t{k}" for k in range(85))
    texts = [(i, f"{common} " + " ".join(f"own{i}x{k}" for k in range(15))) for i in range(600)]
    pairs, apart = [], jaccard._apart
    monkeypatch.setattr(jaccard, "_apart", lambda placed: pairs.append(apart(placed)) or pairs[-1])
    report = jaccard.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert report.where("component_id <> doc_id").isEmpty()
    assert pairs[0].isEmpty()


def test_links_of_a_hot_node_are_split(spark):
    star = spark.range(1, 200_000).selectExpr("0L as u", "id as v")
    both = components.stored(star.union(star.selectExpr("v", "u")), "test-links")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.files.maxPartitionBytes": "200k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = both.join(components._smallest(both), "u")
        assert joined.where("m = 0").count() == joined.count() == 2 * 199_999
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "skew=true" in plan
