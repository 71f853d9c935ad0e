"""Personal data in texts, and the words that give it away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern and checked by rule.  Words that stand near an identifier are then judged by
information theory: over the whole corpus, the pointwise mutual information of a word
and an identifier says how much of the identifier's information content the word
reveals.  A word that gives away too much is removed wherever it stands, in all texts.

Everything is an SQL expression or a join; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.spans import SPANS, as_spans, count_kind, let, matches, replace_spans, span_list
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import packed, read_text_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# The guards before a pattern only skip starts inside a run that has failed already; they keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
WORD = r"(?<!\p{L})\p{L}{3,}(?!\p{L})"

CONTEXT_CHARS = 64      # code points on either side of an identifier in which words count as near
DOUBT = 0.455           # squared z of a one-sided 75 % bound: few different surroundings say less
OPEN_BITS = 0.5         # a word that leaves less than this open about an identifier gives it away
CHANCE_SHARE = 0.5      # share of an identifier's information content that a word may reveal by chance


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The Luhn check: every second digit from the right counts double."""
    def weight(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, double).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weight) % 10 == 0


def identifiers(text: Column) -> Column:
    """Sorted spans of the direct identifiers in a text that is not null."""
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    email = F.when(text.contains("@"), matches(text, EMAIL)).otherwise(nothing)
    ip = F.filter(matches(text, IP), lambda m: m["value"].rlike(BYTE_PARTS))
    card = F.filter(matches(text, CARD), lambda m: F.when(
        F.length(_digits(m["value"])).between(12, 19), _luhn(_digits(m["value"]))).otherwise(False))
    phone = F.filter(F.when(text.contains("+"), matches(text, PHONE)).otherwise(nothing),
                     lambda m: F.length(_digits(m["value"])).between(9, 15))
    return F.array_sort(F.concat(*[as_spans(found, i, kind)
                                   for i, (kind, found) in enumerate(zip(KINDS, (email, ip, card, phone)))]))


def _words_near(text: Column, spans: Column) -> Column:
    """The whole words on either side of each identifier: entity, term, start, end and a
    hash of the surroundings, which is the same for copies."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))

    def near(span: Column) -> Column:
        # offsets in the padded text are one higher than in the text
        begin = F.greatest(span["start"] + 1 - CONTEXT_CHARS, F.lit(0))
        before = F.substring(padded, begin + 1, span["start"] + 1 - begin)
        after = F.substring(padded, span["end"] + 2, F.lit(CONTEXT_CHARS))
        context = F.xxhash64(before, after)

        def terms(window: Column, offset: Column) -> Column:
            # a word at the window's edge may be cut, so a character must stand on either side of it
            inside = F.filter(matches(window, WORD),
                              lambda m: (m["start"] > 0) & (m["end"] < F.length(window)))
            return F.transform(inside, lambda m: F.struct(
                span["value"].alias("entity"), F.lower(m["value"]).alias("term"), m["value"].alias("value"),
                (m["start"] + offset - 1).alias("start"), (m["end"] + offset - 1).alias("end"),
                context.alias("context")))

        return F.concat(terms(before, begin), terms(after, span["end"] + 1))

    return F.flatten(F.transform(spans, near))


def _disclosing(docs: DataFrame, found: DataFrame, near: DataFrame) -> DataFrame:
    """(entity, term): words whose mutual information with an identifier comes within
    OPEN_BITS of all its information content, over the whole corpus.

    What a word leaves open depends on its own uses alone, so a rare word does not become
    suspicious because the corpus grows; one use near an identifier is never enough.

    The share of a word's uses that stand near the identifier is estimated from below, by
    the number of different surroundings, so copies of one text are no further evidence."""
    pairs = staged(near.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"),
                                                      F.count("*").alias("together")),
                   "term-pairs")
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(WORD), F.lit(0))).alias("term"))
    # counted before the join, so that a frequent word is one row of each task
    terms = words.groupBy("term").agg(F.count("*").alias("uses"))
    mentions = (found.select("row", F.explode("spans").alias("s")).select("row", F.col("s.value").alias("entity"))
                .distinct().join(pairs.select("entity").distinct(), "entity")
                .groupBy("entity").agg(F.count("*").alias("rows")))
    content = -F.log2(F.col("rows") / F.lit(float(max(1, found.count()))))
    share = F.least(F.lit(1.0), F.col("together") / F.col("uses")) * F.col("contexts") / (F.col("contexts") + DOUBT)
    revealed = content + F.log2(share)
    return staged(pairs.join(terms, "term").join(mentions, "entity")
                  .where((content > 0) & (revealed >= F.greatest(content - OPEN_BITS, content * CHANCE_SHARE))).select("entity", "term"),
                  "disclosing-terms")


def _terms_of_rows(found: DataFrame, text: Column, disclosing: DataFrame) -> DataFrame:
    """(row, pattern): for every text with disclosing words, a pattern that finds them all."""
    words = found.select("row", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))).alias("term"))
    own = F.array_join(F.array_sort(F.collect_set("term")), "|")
    return staged(words.join(disclosing.select("term").distinct(), "term").groupBy("row").agg(
        F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), own, F.lit(r")(?!\p{L})")).alias("pattern")), "disclosing-places")


def locate_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of ``docs``: doc (a struct of the columns ``keep``), identifiers (the spans
    of direct ones) and spans (these and the disclosing words outside them, wherever they
    stand), sorted by start.

    A null text counts as empty and has no spans.  Rows are told apart by a number given
    when they are first written, so repeated or null ids do no harm.  An empty table
    gives an empty table."""
    located = let(identifiers(F.col("text")), lambda spans: F.struct(
        spans.alias("spans"), F.when(F.size(spans) > 0, _words_near(F.col("text"), spans)).alias("near")))
    kept = "text" in keep
    own = [] if kept else ["text"]      # the texts are needed again
    found = staged(packed(docs, keep).select("doc", "row", "text", located.alias("located"))
                   .select("doc", "row", *own, "located.*"), "personal-data")
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit("")) if kept else F.col("text")
    near = found.select("row", F.explode("near").alias("n")).select("row", "n.*")
    disclosing = _disclosing(docs, found, near)
    places = _terms_of_rows(found, text, disclosing)
    outside = F.filter(as_spans(matches(text, F.col("pattern")), len(KINDS), TERM), lambda t: ~F.exists(
        "spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    extra = F.when(F.col("pattern").isNotNull(), outside).otherwise(F.array().cast(SPANS))
    return found.join(places, "row", "left").select(
        "doc", F.col("spans").alias("identifiers"), F.array_sort(F.concat("spans", extra)).alias("spans"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced by their kind in
    brackets, for example ``[EMAIL]``, and n_chars brought up to date.  Texts without
    any stay as they are, null texts included."""
    found = locate_personal_data(docs, docs.columns)
    text = F.when(F.size("spans") > 0, replace_spans(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    clean = found.withColumn("clean", text)
    changed = {"text": F.col("clean"), "n_chars": F.when(F.size("spans") > 0, F.length("clean").cast("long"))
               .otherwise(F.col("doc").getField("n_chars")) if "n_chars" in docs.columns else None}
    return clean.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many identifiers of each kind, a digest of their spans, and all spans."""
    found = locate_personal_data(read_text_table(spark, base, "documents"), ["doc_id"])
    own = F.col("identifiers")
    return found.select("doc.doc_id", *[count_kind(own, kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(span_list(own), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
