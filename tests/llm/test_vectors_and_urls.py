import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import url_filter, vector_dedup, vector_search

VECTOR = "vec_id long, embedding array<float>, label int, rank string"


def vectors(spark, points, labels=None, start=0):
    rows = [(start + i, [float(x) for x in p], int(labels[i]) if labels is not None else None, "r") for i, p in enumerate(points)]
    odd = [(90_000, None, 1, "r"), (90_001, [0.0] * points.shape[1], 1, "r"), (90_002, [float("nan")] * points.shape[1], 1, "r"),
           (90_003, [None] + [1.0] * (points.shape[1] - 1), 1, "r"), (90_004, [float("inf")] * points.shape[1], 1, "r")]
    return spark.createDataFrame(rows + odd, VECTOR)


def test_search_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))).astype(np.float32)
    points[1000:1400] = points[7]  # one very common vector
    frame = vectors(spark, points)
    got = vector_search.nearest(frame, frame.where("vec_id % 20 = 0"), k=20, shard_rows=1000).toPandas()
    scores = points.astype(float) @ points.astype(float).T
    hits = total = 0
    for query, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        assert query not in set(part.vec_id) and part["rank"].tolist() == list(range(1, 21))
        assert np.allclose(part.score, scores[query, part.vec_id], atol=1e-12)
        mine = scores[query].copy()
        mine[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(mine, 9)))[:20]
        hits, total = hits + len(set(best) & set(part.vec_id)), total + 20
    assert got.query_id.nunique() == 150 and hits / total >= 0.9
    few = vector_search.nearest(frame.where("vec_id < 4"), frame.where("vec_id = 0"))
    assert few.count() == 3
    assert vector_search.nearest(frame.limit(0), frame).count() == 0


def test_vector_links_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 32))
    near = base[rng.integers(0, 60, 700)] + rng.normal(size=(700, 32)) * 0.13
    points = np.concatenate([base, near, np.repeat(base[:1], 150, axis=0), base[5:6] * 3]).astype(np.float32)
    labels = np.where(rng.random(len(points)) < 0.9, 1, 2)
    frame = vectors(spark, points, labels)
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(points))
    for _ in range(len(points)):
        new = np.where(linked, group, len(points)).min(axis=1)
        new = np.minimum(new, group)
        if (new == group).all():
            break
        group = new
    # Small regions, so that labels are cut and large groups compared in blocks.
    got = vector_dedup.near_duplicate_vectors(frame, region_rows=150).toPandas().set_index("vec_id").sort_index()
    assert len(got) == len(points) + 5 and (got.kept == (got.component_id == got.index)).all()
    assert (got.n_links[90_000:] == 0).all() and got.kept[90_000:].all()
    mine = got[:len(points)]
    assert mine.n_links.to_numpy().sum() >= 0.999 * linked.sum() and (mine.n_links <= linked.sum(axis=1)).all()
    assert (mine.component_id == group).mean() > 0.999
    assert vector_dedup.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_url_rules_and_mined_rules(spark):
    rules = {"org/": "allow", "shop.org/es/": "block", "com/de/": "block", "com/fr/": "allow"}
    urls = {1: "http://a.SHOP.org/es/1?x=1", 2: "https://shop.org/en/", 3: "http://notshop.org/es/", 4: "http://a.com/de/5#t",
            5: None, 6: "no scheme", 7: "ftp://x.com", 8: "http://x.com?q=://b.org/", 9: "http://n.net/de/77", 10: "http://n.net/fr/8"}
    many = [(1000 + i, f"http://h{i % 9}.com/{'de' if i % 2 else 'fr'}/{i}") for i in range(300)]
    pages = spark.createDataFrame(list(urls.items()) + many + many[:3], "page_id long, url string").withColumn("verdict", F.lit(0))
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 303
    by = {r.page_id: tuple(r)[1:5] for r in got}
    assert by[1] == ("a.shop.org", "/es/1", "shop.org/es/", "block")
    assert by[2] == ("shop.org", "/en/", "org/", "allow")
    assert by[3] == ("notshop.org", "/es/", "org/", "allow")
    assert by[4] == ("a.com", "/de/5", "com/de/", "block")
    assert by[5] == by[6] == ("", "", None, "allow")
    assert by[7] == ("x.com", "", None, "allow") and by[8] == ("x.com", "", None, "allow")
    assert by[9][2:] == (None, "block") and by[10][2:] == (None, "allow")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
