"""License notices in texts by an exact set-similarity join with notice templates.

A text is cut into blocks of words that overlap by half, so every notice of up to half
a block lies whole in one of them; the longer a template, the longer its blocks.  A block
matches a template when it holds at least the threshold share of the template's words.  The join is exact but looks at few
blocks: words are ordered by their frequency in the corpus, rarest first, and only
blocks that share one of a template's first words can reach the threshold (prefix
filter), only blocks with enough words at all (length filter), and only where the words
after the first common one still suffice (positional filter).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.spans import ascii_lower, let
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import packed, read_text_table

# Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Paragraphs of common license notices and the label of each.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance": "apache",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
    "so": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or "
    "copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with the software or the use or other dealings in the software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as "
    "is basis without warranties or conditions of any kind either express or implied": "apache",
    "see the license for the specific language governing permissions and limitations under the license": "apache",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty "
    "of merchantability or fitness for a particular purpose": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including "
    "but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "the software is provided as is and the author disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness in no event shall the author be liable for any special direct indirect or "
    "consequential damages": "isc",
}
# Short notices, whose words must stand in a row, and their labels.  CC BY with a restriction has the label of CC BY too.
NOTICES = [
    *[(notice, "cc-by") for notice in ("licensed under cc by", "cc by 4 0", "cc by 3 0", "cc by 2 0")],
    *[(f"cc by {more}", label) for more in ("nc", "sa", "nd") for label in ("cc-by", f"cc-by-{more}")],
    ("cc0", "cc0"), ("licensed under mit", "mit"), ("licensed under apache", "apache"), ("licensed under gpl", "gpl"),
    ("gnu gpl", "gpl"), ("bsd license", "bsd"), ("isc license", "isc"), ("mozilla public license", "mpl"),
    *[(f"spdx license identifier {name}", name) for name in ("mit", "apache", "gpl", "bsd", "mpl", "isc")],
]
THRESHOLD = 0.8
ROOM = 1.5          # words from one block to the next for each word of a template; blocks are twice as long
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
HITS = "array<struct<at:int,word:string>>"


def _phrase_places(hits: Column, phrase: str) -> Column:
    """First word of every place where the words of ``phrase`` stand in a row."""
    words = phrase.split()

    def stands(hit: Column, i: Column) -> Column:
        found = hit["word"] == words[0]
        for k, word in enumerate(words[1:], 1):
            later = F.get(hits, i + k)
            found = found & F.coalesce((later["word"] == word) & (later["at"] == hit["at"] + k), F.lit(False))
        return found
    return F.transform(F.filter(hits, stands), lambda hit: hit["at"])


def template_words(docs: DataFrame, keep: list[str], vocabulary: list[str]) -> DataFrame:
    """Per row: n_words and the places of the words that any phrase or template uses."""
    words = F.array_remove(F.split(ascii_lower(F.col("text")), NOT_WORD), "")

    def places(found: Column) -> Column:
        placed = F.transform(found, lambda word, i: F.when(
            word.isin(vocabulary), F.struct(i.alias("at"), word.alias("word"))))
        return F.struct(F.size(found).cast("long").alias("n_words"),
                        F.filter(placed, lambda hit: hit.isNotNull()).cast(HITS).alias("hits"))

    return packed(docs, keep).select("doc", "row", let(words, places).alias("found")).select("doc", "row", "found.*")


def _step(template: str) -> int:
    """Words from one block to the next: a power of two, so that templates share blocks."""
    return 1 << math.ceil(math.log2(ROOM * len(template.split())))


def matching_blocks(found: DataFrame, templates: list[tuple[str, str, float]]) -> DataFrame:
    """(row, block, label, share) of every block that holds enough of a template's words;
    ``templates`` has the text, the label and the least share of each."""
    counts = {r["word"]: r["uses"] for r in found.select(F.explode("hits.word").alias("word"))
              .groupBy("word").agg(F.count("*").alias("uses")).collect()}
    vocabulary = sorted({w for t, *_ in templates for w in t.split()}, key=lambda w: (counts.get(w, 0), w))
    order = {word: i for i, word in enumerate(vocabulary)}
    spark = found.sparkSession
    prefixes = []
    for t, (text, label, least) in enumerate(templates):
        ranks = sorted({order[w] for w in text.split()})
        need = math.ceil(least * len(ranks) - 1e-9)
        prefixes += [(t, i, rank, len(ranks), need, ranks, label, _step(text))
                     for i, rank in enumerate(ranks[:len(ranks) - need + 1])]
    prefix = F.broadcast(spark.createDataFrame(
        prefixes, "template int, t_at int, rank int, size int, need int, ranks array<int>, label string, step int"))
    ranked = F.broadcast(spark.createDataFrame(
        sorted({(w, order[w], _step(t)) for t, *_ in templates for w in t.split()}), "word string, rank int, step int"))
    leading = sorted({rank for _, _, rank, *_ in prefixes})
    first_words = F.array(*[F.lit(vocabulary[rank]) for rank in leading])
    step = F.floor(F.col("at") / F.col("step"))
    blocks = (found.where(F.arrays_overlap("hits.word", first_words)).select("row", F.explode("hits").alias("hit"))
              .select("row", "hit.*").join(ranked, "word")
              .select("row", "step", "rank", F.explode(F.array(step - 1, step)).alias("block"))
              .groupBy("row", "step", "block").agg(F.array_sort(F.collect_set("rank")).alias("words"))
              .where(F.arrays_overlap("words", F.array(*map(F.lit, leading)))))
    after = F.least(F.col("size") - F.col("t_at"), F.size("words") - F.col("b_at"))
    before = F.least(F.col("t_at"), F.col("b_at"))
    shared = F.size(F.array_intersect("words", "ranks"))
    return (blocks.select("*", F.posexplode("words").alias("b_at", "rank")).join(prefix, ["step", "rank"])
            .where((F.size("words") >= F.col("need")) & (before + after >= F.col("need")))
            .where(shared >= F.col("need"))
            .groupBy("row", "block", "template", "label").agg(F.max(shared / F.col("size")).alias("share")))


def scan_licenses(docs: DataFrame, keep: list[str], templates: dict[str, str] | None = None,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: doc (a struct of the columns ``keep``), n_words, places (first words of
    all license phrases), phrase_labels, labels (phrases, short notices and templates) and score: 1
    where a phrase or short notice stands, else the largest share of a template that one block holds.

    A null or empty text has no words, no labels and score 0.  Rows are told apart by a
    number given when they are first written, so repeated or null ids do no harm.  An
    empty table gives an empty table."""
    notices = NOTICES if templates is None else []
    templates = TEMPLATES if templates is None else templates
    wanted = [(text, label, threshold) for text, label in templates.items()]
    vocabulary = sorted({w for text in [*PHRASES, *templates, *dict(notices)] for w in text.split()})
    found = staged(template_words(docs, keep, vocabulary), "license-words")
    best = matching_blocks(found, wanted).groupBy("row").agg(
        F.max("share").alias("share"), F.collect_set("label").alias("matched"))
    places = {label: _phrase_places(F.col("hits"), phrase) for phrase, label in PHRASES.items()}
    named = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label)) for label, p in places.items()]))
    noticed = F.array_compact(F.array(F.lit(None).cast("string"), *[
        F.when(F.array_contains("hits.word", notice.split()[-1]) & (F.size(_phrase_places(F.col("hits"), notice)) > 0), label)
        for notice, label in notices]))
    out = (found.withColumn("noticed", noticed).join(best, "row", "left")
           .withColumn("places", F.array_sort(F.concat(*places.values())))
           .withColumn("phrase_labels", F.array_sort(named)))
    labels = F.array_sort(F.array_union(F.array_union("phrase_labels", "noticed"),
                                      F.coalesce("matched", F.array().cast("array<string>"))))
    score = F.when((F.size("places") > 0) | (F.size("noticed") > 0), F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0)))
    return out.select("doc", "n_words", "places", "phrase_labels", labels.alias("labels"), score.alias("score"))


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: where license phrases stand, the licenses found and how sure they are."""
    found = scan_licenses(read_text_table(spark, base, "documents"), ["doc_id"])
    return found.select("doc.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").cast("long").alias("first_word"),
                        F.array_max("places").cast("long").alias("last_word"),
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
