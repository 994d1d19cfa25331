import math
import os
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import conversation_trie, phrases, word_lattice

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def expected_nodes(conversations: dict[int, tuple]) -> Counter:
    """Brute force: the trie's nodes without their names."""
    members, nodes = defaultdict(list), Counter()
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        saved = sum((len(members[p]) - 1) * len((p[-1][1] or "").split()) for p in below if p)
        nodes[min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children[prefix],
              sum(not children[p] for p in below), saved] += 1
    return nodes


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_trie_nodes_equal_brute_force(spark, ranges):
    # Invented chat turns.
    rng = np.random.default_rng(ranges)
    conversations = {i: tuple((str(rng.choice(["user", "tool"])), "so it is " * int(rng.integers(0, 3)))
                              for _ in range(int(rng.integers(0, 6)))) for i in range(1, 150)}
    conversations |= {1000 + i: (("user", "hello there"),) * 30 for i in range(20)}  # a common conversation
    conversations |= {2000 + i: (("user", "hello there"),) * i for i in range(1, 9)}  # each begins the next
    rows = [(conv, turn, role, text, 1.5) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows += [(3000, None, None, None, None), (3000, 0, "user", "after the unnumbered turn", None), (None, 1, "user", "of no one", None)]
    conversations[3000] = (("", ""), ("user", "after the unnumbered turn"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node double")
    found = {r.conv_id for r in turns.select("conv_id").distinct().collect()}
    conversations = {c: t for c, t in conversations.items() if c in found}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        nodes = conversation_trie.prefix_trie(conversation_trie.conversation_paths(turns)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = Counter((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes)
    assert got == expected_nodes(conversations)
    assert len({r.node for r in nodes}) == len(nodes)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.conversation_paths(none)).count() == 0
    silent = spark.sql("SELECT id AS conv_id, CAST(array() AS array<struct<turn: string, words: bigint>>) AS path FROM range(3, 5)")
    (root,) = conversation_trie.prefix_trie(silent).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (3, 0, 2, 0, 1, 0)


def expected_collocations(texts: list, min_count: int, top: int) -> set:
    """Brute force over every phrase of every piece of text."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            parts = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(parts)
            for size, start in product(range(1, 5), range(len(parts))):
                if start + size <= len(parts):
                    counts[lang or "und"][tuple(parts[start:start + size])] += 1
    result = set()
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        scored = []
        for phrase, a in known.items():
            score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            if phrase not in inner:
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        result |= {(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], start=1)}
    return result


def test_collocations_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vocabulary = ["New", "York", "the", "city", "of", "é", "a b", "x", "in"]
    texts = [("".join(str(rng.choice(vocabulary)) + str(rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " \r\n"]))
                      for _ in range(int(rng.integers(0, 60)))), ["en", "fr", None][i % 3]) for i in range(240)]
    texts += [("in New York City " * 50, "en"), (None, "en"), ("", None), ("...", "only marks"), ("the " * 3000, "fr")]
    docs = spark.createDataFrame([(*t, 7) for t in texts], "text string, lang string, words int")
    got = {tuple(r) for r in phrases.collocations(docs, min_count=12, top=40).collect()}
    assert got == expected_collocations(texts, 12, 40) and len(got) > 80
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_spelling_sums_all_segmentations():
    pieces = {p: math.log(w) for p, w in {"▁": .1, "▁a": .2, "a": .1, "b": .15, "ab": .05, "ba": .1, "▁ab": .02}.items()}

    def every_cut(text: str) -> float:
        return 1.0 if not text else sum(math.exp(w) * every_cut(text[len(p):]) for p, w in pieces.items() if text.startswith(p))

    for word in ("a", "ab", "aba", "abbab", ""):
        assert word_lattice.spelling(word, pieces, [0.0] * 256, 3) == pytest.approx(math.log(every_cut("▁" + word)))
    assert word_lattice.spelling("é", pieces, [-3.0] * 256, 3) == pytest.approx(math.log(.1) - 6)
    assert word_lattice.spelling("ab" * 4000, pieces, [0.0] * 256, 3) < -700  # too small for a plain product


@pytest.mark.skipif(not os.path.exists(PIECES), reason="TOKENIZER_DIR names no tokenizer files")
def test_likelihood_of_texts(spark, prose):
    rng = np.random.default_rng(12)
    texts = [prose(rng, int(rng.integers(1, 300))) for _ in range(300)] + [None, "", "�☃" * 50, "z" * 30_000, "THE the"]
    rows = [(i, text, i % 5 != 0) for i, text in enumerate(texts)] + [(7, texts[7], True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ours boolean")
    result = word_lattice.score_texts(docs, F.col("ours"), PIECES).toPandas()
    assert len(result) == len(rows)
    tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split() + ["\n"] for _, text, _ in rows]
    counts = Counter(word for words, (_, _, ours) in zip(tokens, rows) if ours for word in words)
    total = sum(counts.values())
    for (doc, _, ours), words in zip(rows, tokens):
        got = result[result.doc_id == doc].iloc[0]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got.base_score == pytest.approx(base) and got.learned == ours and got.score < 0
    # New prose is likelier than the same letters in another order.
    new = [prose(rng, 80) for _ in range(20)]
    mixed = [" ".join("".join(rng.permutation(list(word))) for word in text.split()) for text in new]
    more = spark.createDataFrame([(i, t, False) for i, t in enumerate(new + mixed, start=10_000)], docs.schema)
    scores = word_lattice.score_texts(docs.unionByName(more), F.col("ours"), PIECES).where("doc_id >= 10000").toPandas().set_index("doc_id").score
    assert (scores.sort_index().to_numpy()[:20] > scores.sort_index().to_numpy()[20:]).all()
    assert word_lattice.score_texts(docs.limit(0), F.col("ours"), PIECES).count() == 0
    assert word_lattice.score_texts(docs.where("doc_id = 0"), F.lit(False), PIECES).first().train_tokens == 0
