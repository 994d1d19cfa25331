import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import language_id, licenses, line_dedup, mixing, packing, quality

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_boilerplate_is_dropped_per_host(spark):
    rows = [(i, f"menu\nown line {i}\n\n  menu ", "a") for i in range(20)]
    rows += [(100 + i, f"menu\nother {i}" if i < 1 else f"text {i}", "b") for i in range(30)]
    rows += [(200 + i, "copied page\nsecond line", "c") for i in range(40)]  # copies are one page
    rows += [(300 + i, f"footer\n{i}", None) for i in range(8)] + [(400, None, "a"), (401, "", "a"), (402, "menu", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lost", F.lit(1))
    out = line_dedup.drop_boilerplate(docs)
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and len(got) == len(rows)
    for i, text, source in rows:
        gone = {"a": "menu", None: "footer"}.get(source)
        assert got[i] == (text and "\n".join(line for line in text.split("\n") if line.strip() != gone))
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_headers_on_few_pages_of_a_host_are_dropped(spark):
    heads = {i: f"header {i % 3}" for i in range(0, 27)}  # three headers, each on 3 % of the pages
    rows = [(i, f"{heads.get(i, f'title {i}')}\nown line {i}\nline of two pages {i // 2}", "a") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {i: text.split("\n", 1)[1] if i in heads else text for i, text, _ in rows}


def test_small_hosts_lose_their_boilerplate(spark):
    rows = [(i, f"menu\nown line {i}\nline of two pages {i // 2}", "four" if i < 4 else "ten") for i in range(14)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {i: text.removeprefix("menu\n") for i, text, _ in rows}


def test_white_space_around_lines_does_not_matter(spark):
    own = [f"own {i}\n\nsecond {i}\n" for i in range(20)]
    for variant in (lambda text: text, lambda text: text.replace("\n", "\r\n"), lambda text: text.replace("\n", "\t\n\x0b")):
        docs = spark.createDataFrame([(i, variant("menu\n" + text), "a") for i, text in enumerate(own)],
                                     "doc_id long, text string, source string")
        got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs).collect()}
        assert got == {i: variant("menu\n" + text).split("\n", 1)[1] for i, text in enumerate(own)}


def test_quality_learns_one_bad_part_and_scores_odd_texts(spark, prose):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        text = prose(rng, int(rng.integers(60, 400)))
        if i % 4 == 0:
            text += "\n" + prose(rng, 150).upper().replace(" ", "!! ")
        rows.append((i, text, int(i % 4 != 0)))
    rows += [(1000, None, 1), (1001, "", None), (1002, "x" * 100_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(frame.drop("quality"), frame.where("doc_id < 200").select("doc_id", "quality"))
    scored = frame.select("*", quality.quality_score(model, F.col("text")).alias("score")).toPandas()
    assert scored["score"].between(0, 1).all()
    test = scored[(scored.doc_id >= 200) & (scored.doc_id < 1000)]
    assert ((test.score >= 0.5) == (test.quality == 1)).mean() > 0.97
    nothing = quality.train(frame.limit(0).drop("quality"), frame.limit(0).select("doc_id", "quality"))
    assert nothing.score([b"any", None]).tolist() == [0.5, 0.5]


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(5)
    bags = [rng.random((n, quality.FEATURES)).astype(np.float32) for n in (1, 3, 2)]
    labels, weight = np.array([1, 0, 1]), np.ones(3)
    def loss(model):
        first = np.array([0, 1, 4])
        score = model.forward(np.concatenate(bags), first)["score"]
        return -np.mean(np.where(labels == 1, np.log(score), np.log(1 - score)))
    losses = [loss(quality.fit(bags, labels, weight, steps=n, decay=0)) for n in (1, 20, 200)]
    assert losses[0] > losses[1] > losses[2] and losses[2] < 0.01


def test_language_of_held_out_texts(spark, prose):
    rng = np.random.default_rng(6)
    rows = [(i, prose(rng, int(rng.integers(5, 200)), lang), lang) for i, lang in enumerate(["en", "fr", "de"] * 80)]
    odd = [(900, None, "en"), (901, "", None), (902, "123 !? \n", "fr"), (903, "ÜNG SCHKEIT" * 5000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 150"))
    found = docs.select("doc_id", "lang", language_id.identify(model, F.col("text")).alias("f")).select("doc_id", "lang", "f.*").toPandas()
    found.columns = ["doc_id", "truth", "lang", "score"]
    test = found[(found.doc_id >= 150) & (found.doc_id < 900)]
    assert (test.lang == test.truth).mean() > 0.97 and found.score.between(0, 1).all()
    assert found.set_index("doc_id").lang[[900, 901, 902, 903]].tolist() == ["und", "und", "und", "de"]
    assert (model.weights == 0).mean() > 0.5
    assert language_id.train(docs.limit(0)).predict("some text") == ("und", 0.0)


def test_license_notices_are_told_from_talk_about_licences(spark):
    lines = {"Released under the MIT License.": "MIT", "licensed under the apache license, version 2.0": "Apache-2.0",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "My fishing license has expired again.": "unknown",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "Copyright and licence of the Example Press, 1999.": "unknown"}
    text = "\n".join(f"plain line {i}\n{line}" for i, line in enumerate(lines))
    docs = spark.createDataFrame([(1, text, "f"), (2, None, "f"), (3, "", "f"), (4, "nothing here", "f")],
                                 "doc_id long, text string, family string")
    found = licenses.find_licenses(docs).collect()
    assert {(r.doc_id, r.text): r.family for r in found} == {(1, line): family for line, family in lines.items()}
    assert {r.paragraph for r in found} == {1, 3, 5, 7, 9, 11}


def test_notices_without_the_word_licence_are_found(spark):
    lines = {"All rights reserved.": "unknown", "Released under GPL v3": "GPL-3.0", "CC BY 4.0": "CC-BY-4.0",
             "CC BY-NC 4.0": "CC-BY-NC-4.0", "Released under MIT": "MIT"}
    plain = ["Sie kam mit dem Zug.", "The film was released under another title.", "All seats are reserved."]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate([*lines, *plain])], "doc_id long, text string")
    assert {r.text: r.family for r in licenses.find_licenses(docs).collect()} == lines


def test_licences_with_similar_names_are_told_apart(spark):
    lines = {
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1", "Licensed under the Apache License, Version 1.0.": "unknown",
        "Licensed under CC BY 3.0.": "CC-BY-3.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY 2.5.": "unknown",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause", "Released under the three-clause BSD license.": "BSD-3-Clause",
        "This project is not licensed under the terms of the MIT license.": "unknown",
        "Licensed under the MIT License or the Apache License, Version 2.0.": "unknown",
        "WTFPL applies.": "WTFPL", "Veröffentlicht unter der MIT-Lizenz.": "MIT"}
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.text: r.family for r in licenses.find_licenses(docs).collect()} == lines


def test_the_version_on_the_next_line_counts(spark):
    header = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License\n"
              "as published by its authors; either version 2\nof the License, or any later version.")
    docs = spark.createDataFrame([(1, header), (2, header.replace("version 2", "version 3"))], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): r.family for r in licenses.find_licenses(docs).collect()}
    assert found[2, 1] == "GPL-3.0" and found[1, 1] in ("unknown", "GPL-2.0")


def test_prose_holds_no_licences(spark, prose):
    rng = np.random.default_rng(5)
    docs = spark.createDataFrame([(i, prose(rng, 60, lang)) for i, lang in enumerate(["en", "fr", "de"] * 50)], "doc_id long, text string")
    assert licenses.find_licenses(docs).count() == 0
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices_are_judged_whole(spark):
    gpl = ["# This program is free software: you can redistribute it and/or modify",
           "# it under the terms of the GNU General Public License as published by"]
    mit = ["Permission is hereby granted, free of charge, to any person", "obtaining a copy of this software and associated",
           "documentation files (the Software), to deal in it"]
    texts = ["\n".join(["# Copyright of the author", *gpl, "", "import os"]), "\n".join(["My license has expired.", *mit, "plain"]),
             "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nThe license fee is due."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): (r.family, r.notice) for r in licenses.find_licenses(docs).collect()}
    assert {at: family for at, (family, _) in found.items()} == {
        (0, 0): "unknown", (0, 1): "GPL-3.0", (0, 2): "GPL-3.0", (1, 0): "unknown", (1, 1): "MIT",
        (2, 0): "MIT", (2, 1): "Apache-2.0", (2, 2): "unknown"}
    assert found[0, 1][1] == found[0, 2][1] == "\n".join(gpl) and found[1, 1][1] == "\n".join(mit)


def test_hypergeometric_draws(spark):
    columns = [F.lit(n).cast("long") for n in (300, 1000, 120)]
    drawn = spark.range(8000).select(mixing.hypergeometric(*columns, F.col("id")).alias("x")).toPandas()["x"]
    assert abs(drawn.mean() - 36) < 0.25 and abs(drawn.std() - 4.709) < 0.15
    edge = spark.range(50).select(*[mixing.hypergeometric(*[F.lit(n).cast("long") for n in case], F.col("id")).alias(name)
                                    for name, case in {"none": (0, 9, 4), "all": (9, 9, 4), "rest": (7, 9, 9)}.items()])
    assert {tuple(r) for r in edge.collect()} == {(0, 4, 7)}


def test_mixture_meets_its_targets(spark):
    rng = np.random.default_rng(8)
    rows = [(i, ["a", "b", "c", "big", None][min(4, int(rng.exponential(1.2)))], int(rng.integers(0, 90))) for i in range(3000)]
    rows += [(5000, "empty", 0), (5001, "a", 4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    options = dict(block_words=500, shard_words=6000)
    got = mixing.plan_mixture(docs, **options).select("doc.*", "source_size", "target", "taken", "draws").toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), known=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    # Texts are taken whole, so a source misses its target by up to half a text.
    largest = got.groupby("source", dropna=False)["size"].max()
    assert (by["size"] == by.known).all() and ((by.taken - by.target).abs() <= largest / 2 + 1).all()
    assert (got.taken % got["size"].clip(lower=1) == 0).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    # Below its limit, every source has the same share of its weight, and none above it.
    order = sorted(set(got.source.dropna())) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    level = [r.target / weight[s if isinstance(s, str) else None] for s, r in by.iterrows() if r.target < 2 * r["size"] - 1e-6]
    assert max(level) == pytest.approx(min(level))
    words = got.explode("draws").dropna(subset=["draws"])
    shards = words.groupby(words.draws.map(lambda d: d.shard)).draws.apply(lambda ds: sum(d.words for d in ds))
    assert len(shards) > 8 and shards.max() < 2.5 * shards.mean()
    again = mixing.plan_mixture(docs.repartition(5), **options).select("doc.doc_id", "taken").toPandas()
    assert again.set_index("doc_id").taken.sort_index().equals(got.set_index("doc_id").taken.sort_index())
    assert mixing.plan_mixture(docs.limit(0)).count() == 0


def test_mixed_texts_repeat_and_stay_whole(spark):
    rows = [(i, f"d{i}  one\ttwo\nthree {i}", "s" if i % 5 else "t", i) for i in range(200)] + [(900, None, "s", 0), (901, "", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mixing.mix(docs, block_words=50, shard_words=100)
    texts = {i: t for i, t, _, _ in rows}
    got = out.collect()
    assert out.columns == docs.columns and all(texts[r.doc_id] == r.text for r in got)
    assert sum(len(r.text.split()) for r in got) == pytest.approx(1.5 * 1000, abs=6)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_packing_is_an_exact_round_trip(spark, prose):
    rng = np.random.default_rng(9)
    texts = [None, "", "a  b \n\n c", "x <|endoftext|> y", " " * 1_200_000 + "a", "b" + "\n" * 1_200_000] + [prose(rng, int(rng.integers(1, 900))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = packing.pack(docs, TOKENIZER).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, part in got.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert part.doc_tokens.eq(len(ids)).all() and part.length.sum() == len(ids)
        for row in part.itertuples():
            assert packing.zlib.crc32(ids[row.start:row.start + row.length].tobytes()) == row.ids_crc32
    got = got.sort_values(["sequence_id", "offset"])
    sequences = got.groupby("sequence_id")
    assert (sequences.length.sum() <= 1024).all()
    assert (sequences.length.cumsum() == got.length + got.offset).reindex(got.index).all()
    assert got.length.sum() / (1024 * sequences.ngroups) > 0.97
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_a_task_reads_the_tokenizer_definition_once():
    class Definition(str):
        reads = 0

        def encode(self, *args):
            Definition.reads += 1
            return super().encode(*args)

    with open(TOKENIZER, encoding="utf-8") as file:
        encode = packing.encoder(Definition(file.read()))
    assert [len(encode(text)) for text in ["", "a", "a a"] * 5] == [0, 4, 8] * 5
    assert Definition.reads == 1


def test_windows_are_near_equal():
    sizes = np.random.default_rng(10).integers(1, 257, 900)
    loads = np.bincount(packing.balanced_windows(sizes, 100), weights=sizes)
    assert loads.sum() == sizes.sum() and loads.max() - loads.min() <= 0.02 * loads.mean()
    assert packing.balanced_windows(np.array([5]), 1).tolist() == [0]
    assert np.bincount(packing.fill(np.array([600, 600, 600]), 1024)).tolist() == [1, 1, 1]
