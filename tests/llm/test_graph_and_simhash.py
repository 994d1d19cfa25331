import numpy as np
import xxhash

from loanlens.llm import simhash
from loanlens.operators import graph
from loanlens.operators.graph import connected_components
from loanlens.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_loose_ends(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)]
    links += [tuple(map(int, rng.integers(1000, 1080, 2))) for _ in range(60)]
    frame = spark.createDataFrame(links + [(7, 7), (8, None), (None, None)] + links[:5], "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    want = smallest_reachable({n for link in links for n in link}, links)
    loops = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in want.items() if n not in loops}
    assert connected_components(frame.limit(0)).count() == 0


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition(prose):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "One", "one TWO", "ÉCOLE École x a b", prose(rng, 500), "a b c " * 90]
    assert [fingerprint(t and t.encode(), 3) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_match_a_comparison_of_all_pairs(spark, prose):
    rng = np.random.default_rng(3)
    texts = [None, "", "short one"]
    for _ in range(25):
        words = prose(rng, 400).split()
        texts.append(" ".join(words))
        for _ in range(rng.integers(0, 4)):
            words[rng.integers(0, 400)] = "changed"
            texts.append(" ".join(words))
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert any(0 < (prints[a] ^ prints[b]).bit_count() for a, b in links)
    want = smallest_reachable(prints, links)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", want[i]) for i in prints}

    kept = drop_near_duplicates(docs.unionByName(docs.limit(1).selectExpr("CAST(NULL AS LONG) doc_id", "text", "fingerprint")))
    assert sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i)) == [*sorted(set(want.values())), None]
    assert kept.columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_keys_are_never_broadcast(spark, tmp_out):
    spark.range(3000).selectExpr("id", "xxhash64(id) AS fingerprint").write.parquet(f"{tmp_out}/prints")
    pairs = close_fingerprints(spark.read.parquet(f"{tmp_out}/prints"), 3)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_no_table_of_documents_is_broadcast(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return shared(df)

    shared = graph.shared
    monkeypatch.setattr(graph, "shared", noted)
    monkeypatch.setattr(simhash, "shared", noted)
    docs = spark.range(60).selectExpr("id AS doc_id", "concat('a b c d e f g h i j k l m n o p ', id % 20) AS text")
    noted(drop_near_duplicates(docs))
    assert sum("SortMergeJoin" in plan for plan in plans) > 2
    assert not [plan for plan in plans if "Broadcast" in plan]
