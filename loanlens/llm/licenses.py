"""Finding licence notices with a trained paragraph classifier.

A multinomial logistic regression on word n-grams judges every line. It knows one class for every
licence family, one for notices of no known family and one for ordinary text. A family counts only above a
probability measured on notices that training has not seen, and only if the notice also holds most of
a name or text of the family and nothing that sets another one apart. A notice may be wrapped over a few
lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.reuse import shared

UNKNOWN, ORDINARY = "unknown", "ordinary"


def _versions(names: list[str], *versions: str) -> list[str]:
    return [f"{name}{link}{version}" for name in names for version in versions for link in (" ", " v", ", version ")]


# Names by which works refer to their licence.
NAMES = {
    "MIT": ["MIT License", "MIT-Lizenz", "licence MIT", "licencia MIT"],
    "Apache-1.1": _versions(["Apache License", "Apache"], "1.1"),
    "Apache-2.0": _versions(["Apache License", "Apache"], "2.0"),
    "GPL-2.0": _versions(["GNU General Public License", "GNU GPL", "GPL"], "2", "2.0"),
    "GPL-3.0": _versions(["GNU General Public License", "GNU GPL", "GPL"], "3", "3.0"),
    "LGPL-2.1": _versions(["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "2.1"),
    "LGPL-3.0": _versions(["GNU Lesser General Public License", "GNU LGPL", "LGPL"], "3", "3.0"),
    "AGPL-3.0": _versions(["GNU Affero General Public License", "GNU AGPL", "AGPL"], "3", "3.0"),
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "two-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "three-clause BSD license", "New BSD License"],
    "MPL-2.0": _versions(["Mozilla Public License", "MPL"], "2.0"),
    "ISC": ["ISC License"],
    "WTFPL": ["WTFPL"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero"],
} | {
    f"CC-BY{short}-{version}": [f"CC BY{short} {version}", f"Creative Commons Attribution{long} {version}",
                                f"Creative Commons Attribution{long} {version} International License"]
    for short, long in {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives",
                        "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}.items()
    for version in ("3.0", "4.0")
}
# First sentences of licences and of their notices, where these do not give the name in one of the forms above.
TEXTS = {
    "MIT": ["Released under MIT.", "Licensed under MIT.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["You may not use this file except in compliance with the License. You may obtain a copy at apache.org/licenses/LICENSE-2.0"],
    "GPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    UNKNOWN: [
        "All rights reserved.", "All rights reserved. No licence is granted.", "Copyright of the author. Do not redistribute without permission.",
        "Copyright of the publisher.", "Copyright 2020 by the authors.", "This text is in the public domain.",
        "A driving license is required for this position.", "The license fee is due every year.", "My license has expired.",
        "The software is provided under a proprietary license agreement.", "She was licensed to practise medicine.",
        "See the license terms of the vendor.", "This file has no license.", "Alle Rechte vorbehalten.", "Tous droits réservés.",
        "Todos los derechos reservados."],
    ORDINARY: [
        "", "He gave his permission and left.", "The warranty covers parts and labour.", "The film was released under a new title.",
        "All seats are reserved.", "Version 2.0 of the game was released in May.", "This project is free of charge for members.",
        "He works under the terms agreed last year.", "The general public is not permitted to use the source of the river.",
        "She may obtain a copy of the file at the office.", "Any person can modify the form with or without the software.",
        "The rights of the authors were discussed.", "Creative people share common work.", "Er kam mit dem Zug unter der Brücke an.",
        "Das Buch wurde unter anderem Titel veröffentlicht.", "Le film est publié sous un autre titre.", "Se publicó bajo la lluvia."],
}
# How notices name a licence. The last three are kept for calibration.
PHRASES = ["{}", "{} applies.", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.",
           "This work is licensed under the {}.", "Distributed under the terms of the {}.", "Veröffentlicht unter der {}.",
           "Publié sous {}.", "Publicado bajo la {}.", "See the {} for details.",
           "This project is available under the {}.", "You may use the code under the terms of {}.", "Es gilt die {}."]
CALIBRATION = 3
# Licences without a class, to learn what `unknown` ones look like.
OTHERS = ["Artistic License", "Eclipse Public License", "Open Font License", "Academic Free License", "license of the vendor",
          "Microsoft Public License", "zlib license", "European Union Public Licence", "customer license agreement",
          "CC BY 2.0", "Creative Commons Attribution-ShareAlike 2.0"]
# What sets licences with similar names apart.
MARKS = {
    "mit": r"\bmit[\s-]+li[cz]en|\b(under|licence|licencia)\s+(the\s+)?mit\b", "apache": r"\bapache", "gnu": r"\b[al]?gpl|\bgnu\b",
    "lesser": r"\blesser\b|\blibrary general\b|\blgpl", "affero": r"\baffero\b|\bagpl", "bsd": r"\bbsd\b",
    "two clauses": r"\b(2|two)[\s-]+clause|\bsimplified bsd", "three clauses": r"\b(3|three)[\s-]+clause|\bnew bsd",
    "mozilla": r"\bmozilla\b|\bmpl\b", "isc": r"\bisc\b", "wtfpl": r"\bwtfpl\b", "zero": r"\bcc[\s-]?0|\bcommons zero",
    "attribution": r"\bcc[\s-]by\b|\battribution\b", "share alike": r"\bshare-?alike\b|\bby(-n[cd])?-sa\b",
    "not commercial": r"\bnon-?commercial\b|\bby-nc\b", "no derivatives": r"\bno-?deriv|\bby(-nc)?-nd\b",
    "denied": r"\b(not|never|no longer|nicht)\b[^.!?]{0,40}\b(licen[sc]ed|released|distributed|available|covered|under|unter)\b",
}
VERSION = r"(?:\bv|version|licen[sc]e|gpl|apache|mpl|cc0|by|-sa|-nc|-nd|attribution|alike|commercial|derivatives)[\s,.v-]*(\d{1,2}(?:\.\d+)?)(?![\d-])"
OPENING = 10  # words of a text by which its first line is known where it is wrapped
RUN = 6  # lines over which a notice may be wrapped


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+]+|\.(?!\p{N})"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.lit(1), F.size(words))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _text_grams(text: Column) -> Column:
    return _let(_words(text), _grams)


def _marks(text: Column) -> Column:
    """The `MARKS` and version numbers that a text holds."""
    lower = F.lower(text)
    versions = F.transform(F.regexp_extract_all(lower, F.lit(VERSION), F.lit(1)), lambda v: F.regexp_replace(v, r"\.0$", ""))
    return F.array_distinct(F.concat(F.array_compact(F.array(*[F.when(lower.rlike(rule), mark) for mark, rule in MARKS.items()])), versions))


def _notice(texts: Column, overlap: float) -> Column:
    """The line `text`, or the run of lines around it that holds most of one of the notices `texts` (their n-grams).

    A run counts if it reaches `overlap` where the line alone does not, and if the line adds a word
    and a pair at least to what its neighbours hold of the notice. The shortest of equal runs wins.
    Returns the `notice` and, if it holds one of `texts`, the `rest` of its last sentence on the lines after it.
    """
    def held(known: Column, grams: Column) -> Column:
        return F.size(F.array_intersect(known, grams))

    def telling(text: Column) -> Column:
        return F.array_intersect(_text_grams(text), F.flatten(texts))

    def judge(run: Column) -> Column:
        head = F.slice("before", F.size("before") - run["above"] + 1, run["above"])
        tail = F.slice("after", F.lit(1), run["below"])
        whole = F.array_join(F.concat(head, F.array("text"), tail), "\n")
        grams = F.struct(whole.alias("text"), telling(whole).alias("whole"),
                         telling(F.array_join(F.concat(head, tail), "\n")).alias("rest"))
        share = lambda g: F.array_max(F.transform(texts, lambda known: F.when(
            held(known, g["whole"]) - held(known, g["rest"]) >= 2, held(known, g["whole"]) / F.size(known))))
        return _let(grams, lambda g: F.struct(share(g).alias("share"), (-run["above"] - run["below"]).alias("short"),
                                              g["text"].alias("text"), run["below"].alias("below")))

    runs = F.array(*[F.struct(F.lit(above).alias("above"), F.lit(size - 1 - above).alias("below"))
                     for size in range(2, RUN + 1) for above in range(size)])
    fitting = F.filter(runs, lambda run: (run["above"] <= F.size("before")) & (run["below"] <= F.size("after")))
    best = F.array_max(F.filter(F.transform(fitting, judge), lambda run: run["share"] >= overlap))
    alone = _let(_text_grams(F.col("text")), lambda grams: F.exists(texts, lambda known: held(known, grams) / F.size(known) >= overlap))
    found = F.when(~alone, F.struct(best["text"].alias("notice"), best["below"].alias("below")))
    line = F.struct(F.col("text").alias("notice"), F.when(alone, 0).alias("below"))

    def with_rest(run: Column) -> Column:
        later = F.array_join(F.slice("after", run["below"] + 1, F.lit(RUN - 1)), "\n")
        sentence = F.regexp_extract(later, r"^(?s)(.*?)(?:[.!?](?=\s|$)|\n\s*\n|$)", 1)
        return F.struct(run["notice"].alias("notice"), F.when(run["below"].isNotNull() & ~run["notice"].rlike(r"[.!?]\s*$"), sentence).otherwise("").alias("rest"))

    return _let(F.when(found["notice"].isNotNull(), found).otherwise(line), with_rest)


def _table(spark: SparkSession, rows: list[tuple[str, str, bool]], flag: str) -> DataFrame:
    """`family`, `text`, a `flag` and the text's `grams`."""
    return (spark.createDataFrame(rows, f"family string, text string, {flag} boolean")
            .withColumn("grams", _text_grams(F.col("text"))))


def templates(spark: SparkSession) -> DataFrame:
    """Names and texts of all families: `family`, `known` (n-grams and marks of each), `texts` (n-grams of long ones) and `allowed` marks."""
    rows = [(family, text, kind is TEXTS and len(text.split()) >= OPENING) for kind in (NAMES, TEXTS) for family, texts in kind.items()
            if family not in (UNKNOWN, ORDINARY) for text in texts]
    marked = _table(spark, rows, "long").withColumn("marks", _marks(F.col("text")))
    return marked.groupBy("family").agg(
        F.collect_list(F.struct("grams", "marks")).alias("known"), F.collect_list(F.when(F.col("long"), F.col("grams"))).alias("texts"),
        F.array_distinct(F.flatten(F.collect_list("marks"))).alias("allowed"))


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """Classifier, its classes in order, and the probability from which a family is accepted.

    It learns every name in most of `PHRASES`. The others are kept for calibration: the threshold is the
    one that best parts names of known licences from those of `OTHERS` there. Single words of notices
    are ordinary text, unless they are names or speak of licences.
    """
    rows = [(family, part, False) for family, texts in TEXTS.items() for text in texts
            for part in {text, " ".join(text.split()[:OPENING])}]
    for i, phrase in enumerate(PHRASES):
        aside = i >= len(PHRASES) - CALIBRATION
        rows += [(family, phrase.format(name), aside) for family, names in NAMES.items() for name in names]
        rows += [(UNKNOWN, phrase.format(name), aside) for j, name in enumerate(OTHERS) if aside == (j % 3 == 2)]
    table = _table(spark, rows, "aside")
    names = [name.lower() for names in NAMES.values() for name in names]
    single = (table.where("NOT aside").select(F.explode("grams").alias("text")).distinct()
              .where(~F.col("text").contains(" ") & ~F.col("text").rlike("li[cz]en|copyright|gpl|^cc") & ~F.col("text").isin(names))
              .select(F.lit(ORDINARY).alias("family"), "text", F.lit(False).alias("aside"), F.array("text").alias("grams")))
    classes = sorted({*NAMES, *TEXTS})
    label = (F.array_position(F.array(*map(F.lit, classes)), F.col("family")) - 1).cast("double")
    # Ordinary lines are by far the most frequent ones.
    weight = F.when(F.col("family") == ORDINARY, 10.0).when(F.col("family") == UNKNOWN, 4.0).otherwise(1.0)
    table = shared(table.unionByName(single).withColumns({"label": label, "weight": weight}))
    model = Pipeline(stages=[
        CountVectorizer(binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=0.0003, elasticNetParam=0.5, maxIter=100),
    ]).fit(table.where("NOT aside"))
    tried = model.transform(table.where("aside")).select(
        (F.col("family") != UNKNOWN).alias("known"), F.array_max(vector_to_array("probability")).alias("probability"),
        F.array(*map(F.lit, classes))[F.col("prediction").cast("int")].alias("guess")).where(~F.col("guess").isin(UNKNOWN, ORDINARY))
    pairs = [(row.probability, row.known) for row in tried.collect()]  # as many as names times phrases
    gain = lambda limit: sum(1 if known else -10 for probability, known in pairs if probability >= limit)
    return model, classes, max((probability for probability, _ in pairs), key=lambda limit: (gain(limit), limit))


def find_licenses(docs: DataFrame, overlap: float = 0.7) -> DataFrame:
    """Licence notices in whole texts: `doc_id`, `paragraph` (its number, from 0), `text`, `family`,
    `probability`, `overlap`, `notice`.

    A paragraph is a line. Lines of ordinary text are not returned, and lines that speak of licensing
    without a confirmed family are `unknown`. A family is confirmed when its probability is high enough,
    when the notice holds at least the share `overlap` of the words and word pairs of one of its names or
    texts, and when nothing in the notice sets it apart from the family: another version, other terms, a
    second licence or a "not". Where a notice is wrapped, neighbouring lines are judged together: `notice`
    is the text judged, and each of its lines that speaks of licensing is a row. NULL and empty texts have
    no lines; repeated rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    model, classes, threshold = train(spark)
    known = shared(templates(spark))
    class_name = F.array(*map(F.lit, classes))[F.col("prediction").cast("int")]
    ordinary = vector_to_array("probability")[classes.index(ORDINARY)]
    lines = (docs.select("doc_id", F.split("text", "\n").alias("lines"))
             .select("doc_id", "lines", F.posexplode("lines").alias("paragraph", "text"))
             .select("doc_id", "paragraph", "text", _text_grams(F.col("text")).alias("grams"),
                     F.slice("lines", F.greatest(F.lit(1), F.col("paragraph") - RUN + 2), F.least("paragraph", F.lit(RUN - 1))).alias("before"),
                     F.slice("lines", F.col("paragraph") + 2, F.lit(RUN - 1)).alias("after")))
    speaking = model.transform(lines).where(ordinary < 0.5).select("doc_id", "paragraph", "text", "before", "after")

    all_texts = known.agg(F.flatten(F.collect_list("texts")).alias("texts"))  # one row
    judged = (speaking.crossJoin(F.broadcast(all_texts))
              .select("doc_id", "paragraph", "text", _notice(F.col("texts"), overlap).alias("found"))
              .select("doc_id", "paragraph", "text", "found.notice", F.concat_ws("\n", "found.notice", "found.rest").alias("whole"))
              .withColumns({"grams": _text_grams(F.col("whole")), "marks": _marks(F.col("whole"))}))
    guessed = model.transform(judged).select("doc_id", "paragraph", "text", "notice", "grams", "marks", class_name.alias("guess"),
                                             F.array_max(vector_to_array("probability")).alias("probability"))
    fitting = F.filter("known", lambda k: F.size(F.array_except(k["marks"], F.col("marks"))) == 0)
    share = F.array_max(F.transform(fitting, lambda k: F.size(F.array_intersect(k["grams"], F.col("grams"))) / F.size(k["grams"])))
    compared = (guessed.join(F.broadcast(known), F.col("guess") == F.col("family"), "left")  # one row per family
                .withColumn("overlap", F.coalesce(share, F.lit(0.0))))
    sure = ((F.col("probability") >= threshold) & (F.col("overlap") >= overlap)
            & (F.size(F.array_except("marks", "allowed")) == 0))
    return compared.select("doc_id", "paragraph", "text", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"),
                           "probability", "overlap", "notice")
