"""Benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed placeholders, all
other words lose their case.  Windows of template words are hashed and joined with those
of the benchmark.  Where a question's windows line up in a document, the values behind
the placeholders are compared: enough windows with the same values are a copy by
themselves, and a re-parameterised copy replaces each value by one other value, which a
coincidence does not.

Everything is an SQL expression or a join; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.spans import let
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import read_text_table

WINDOW = 8
PASSAGE_WORDS = 13      # template words in a row that make a copy; shorter questions count when whole
MIN_PLAIN = 4           # words in a window that are no placeholders
BROADCAST_WINDOWS = 1_000_000   # a larger benchmark is joined by a shuffle
# The table that tells which hashes the benchmark may have stands in the query's plan, of which
# Spark's driver keeps printed copies: its bytes are few, and each holds BITS slots as one ASCII character.
SLOT_BYTES, BITS = 1 << 19, 7
COMMON_SHARE = 1 / 1000     # an item shorter than a window in more documents than this is a common phrase

# Placeholders are single characters of the private use area, in which no text has words.
# FIRST is a capital that may start a name or only a sentence; JOIN ties the parts of one number or name.
NUMBER, NAME, UNIT, FIRST, JOIN = "\ue000", "\ue001", "\ue002", "\ue003", "\ue004"
PLAIN, EITHER, VALUE = 0, 1, 2      # kinds of template words; EITHER stands for a FIRST
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hours hour minutes minute seconds second days "
         "day weeks week months month years year km/h mph percent dollars dollar euros euro pounds pound cents cent "
         "meters meter metres metre kilometers kilometres miles mile inches inch feet foot grams kilograms liters "
         "litres gallons degrees")
# A capital after a word, number or comma starts a name; one after a full stop may start any word.
NAME_START = r" (?=\p{Lu}\p{Ll})(?<=[\p{Ll}\p{N},;] )"
OTHER_CAPITAL = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])"
# Kinds in a row without which no window of a text is dense; most texts need no closer look.
MAYBE_DENSE = rf"{VALUE}(?:[01]{{0,{MIN_PLAIN - 1}}}{VALUE}){{{WINDOW - MIN_PLAIN}}}|[12]{{{WINDOW // 2}}}"
BETWEEN_WORDS = r"[^\p{L}\p{N}\uE000-\uE004]+"


def _marked(text: Column) -> Column:
    """The text with a mark before every capitalised word; whole numbers and names of several words are one word."""
    named = F.regexp_replace(F.regexp_replace(text, NAME_START, " " + NAME), OTHER_CAPITAL, FIRST)
    joined = F.regexp_replace(named, rf"([{NAME}{FIRST}][\p{{L}}\p{{N}}]++) (?={NAME})", f"$1{JOIN}")
    return F.when(joined.rlike("[0-9][.,][0-9]"), F.regexp_replace(joined, "[.,](?<=[0-9].)(?=[0-9])", JOIN)).otherwise(joined)


def _words(marked: Column) -> Column:
    return F.array_remove(F.split(marked, BETWEEN_WORDS), "")


def _template(marked: Column) -> Column:
    """The words of a marked text, with a placeholder for each name, number and unit."""
    names = F.regexp_replace(marked, rf"[{NAME}{FIRST}][\p{{L}}\p{{N}}]++{JOIN}[\p{{L}}\p{{N}}{NAME}{JOIN}]++", NAME)
    named = F.regexp_replace(names, rf"([{NAME}{FIRST}])[\p{{L}}\p{{N}}]++", "$1")
    numbers = F.regexp_replace(F.lower(named), rf"[0-9][\p{{L}}\p{{N}}{JOIN}]*", NUMBER)
    units = "|".join(sorted(UNITS.replace("/", " ").split(), key=len, reverse=True))
    return _words(let(numbers, lambda n: F.when(n.contains(NUMBER), F.regexp_replace(
        n, rf"(?<={NUMBER} )(?:{units})(?![\p{{L}}\p{{N}}])", UNIT)).otherwise(n)))


def _parts(text: Column) -> Column:
    """words (lower case), kinds and hashes of a text's template words."""
    def of_marked(marked: Column) -> Column:
        return let(_template(marked), lambda template: F.struct(
            _words(F.replace(F.replace(F.lower(marked), F.lit(NAME), F.lit("")), F.lit(FIRST), F.lit(""))).alias("words"),
            F.transform(template, lambda t: F.when(t == FIRST, EITHER).when(t.isin(NUMBER, NAME, UNIT), VALUE)
                        .otherwise(PLAIN)).alias("kinds"),
            F.transform(template, lambda t: F.xxhash64(F.when(t == FIRST, NAME).otherwise(t))).alias("hashes")))
    return let(_marked(F.coalesce(text.cast("string"), F.lit(""))), of_marked)


def _dense(kinds: Column) -> Column:
    """Whether a window has too few plain words to tell a copy when the values differ."""
    return (F.size(F.array_remove(kinds, VALUE)) < MIN_PLAIN) | (F.size(F.array_remove(F.array_remove(kinds, VALUE), EITHER)) < 2)


def _hash(words: Column, kinds: Column, hashes: Column) -> Column:
    """The hash of a window: of its template, or of its own words where it is dense."""
    return F.when(_dense(kinds), F.xxhash64(words)).otherwise(F.xxhash64(hashes))


def _slot(hashed: Column) -> tuple[Column, Column]:
    """The byte and the bit in it that stand for a hash."""
    return F.pmod(hashed, F.lit(SLOT_BYTES)).cast("int"), F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(BITS)).cast("int")


def hash_slots(windows: DataFrame) -> bytes:
    """A table of fixed length with a bit set wherever a window's hash falls."""
    byte, bit = _slot(F.col("hash"))
    used = windows.groupBy(byte.alias("byte")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), bit)).alias("bits")).toArrow()
    slots = bytearray(SLOT_BYTES)
    for at, bits in zip(used["byte"].to_pylist(), used["bits"].to_pylist()):
        slots[at] = bits
    return bytes(slots)


def template_windows(texts: DataFrame, keep: list[str], sizes: list[int], slots: bytes) -> DataFrame:
    """The columns ``keep``, at, hash and words of the windows of each of ``sizes`` template
    words whose hash falls into one of ``slots``.  All others go before they become rows."""
    def listed(window: Column) -> Column:
        byte, bit = _slot(window["hash"])
        return F.getbit(F.ascii(F.substring(F.lit(slots), byte + 1, F.lit(1))), bit) == 1

    def windows(parts: Column, size: int) -> Column:
        def window(i: Column, dense: bool) -> Column:
            words, kinds, hashes = (F.slice(parts[c], i, size) for c in ("words", "kinds", "hashes"))
            return F.struct(i.alias("at"), (_hash(words, kinds, hashes) if dense else F.xxhash64(hashes)).alias("hash"))
        last = F.size(parts["words"]) - size + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        closer = F.transform(starts, lambda i: window(i, True))
        if size < WINDOW:
            return closer
        return F.when(F.array_join(parts["kinds"].cast("array<string>"), "").rlike(MAYBE_DENSE), closer).otherwise(
            F.transform(starts, lambda i: window(i, False)))

    def with_words(parts: Column, size: int) -> Column:
        return F.transform(F.filter(windows(parts, size), listed), lambda w: F.struct(
            w["at"].alias("at"), w["hash"].alias("hash"), F.slice(parts["words"], w["at"], size).alias("words")))

    found = let(_parts(F.col("text")), lambda parts: F.concat(*[with_words(parts, size) for size in sizes]))
    # the outer form asks for the windows only once; texts too short for one drop out after it
    return texts.select(*keep, F.explode_outer(found).alias("w")).where("w is not null").select(*keep, "w.*")


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of the benchmark, and how many each item needs: ``needed`` with the same values,
    ``needed_changed`` with others.  An item shorter than a window is one window.

    The first word of a sentence may stand within one elsewhere, so a window also has the
    hashes it gets when such a word changes its case."""
    def forms(words: Column, kinds: Column, hashes: Column) -> Column:
        own = F.transform(words, lambda w: F.xxhash64(w))

        def turned(at: Column) -> Column:
            """The window with the case of the word at ``at`` changed, or of all first words if that is -1."""
            def swaps(i: Column) -> Column:
                return (i == at) | ((at == -1) & (F.get(kinds, i) == EITHER))
            new_kinds = F.transform(kinds, lambda k, i: F.when(swaps(i) & (k != VALUE), EITHER - k).otherwise(k))
            new_hashes = F.transform(hashes, lambda h, i: F.when(~swaps(i) | (F.get(kinds, i) == VALUE), h)
                                     .when(F.get(kinds, i) == EITHER, F.get(own, i)).otherwise(F.xxhash64(F.lit(NAME))))
            return _hash(words, new_kinds, new_hashes)
        return F.array_distinct(F.concat(F.array(_hash(words, kinds, hashes)),
                                         F.transform(F.sequence(F.lit(-1), F.size(words) - 1), turned)))

    parts = staged(benchmark.select("item_id", "text").distinct().select("item_id", _parts(F.col("text")).alias("p"))
                   .select("item_id", "p.*").where(F.size("words") > 0), "benchmark-words")
    size = F.least(F.size("words"), F.lit(WINDOW))
    cut = F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.struct(
        i.alias("item_at"), *[F.slice(c, i, size).alias(c) for c in ("words", "kinds", "hashes")]))
    most = F.lit(PASSAGE_WORDS - WINDOW + 1)
    windows = parts.select("item_id", F.xxhash64("words").alias("item_text"), cut.alias("cut")).select(
        "item_id", "item_text", F.least(F.size("cut"), most).alias("needed"),
        F.least(F.size(F.filter("cut", lambda w: ~_dense(w["kinds"]))), most).alias("needed_changed"),
        F.explode("cut").alias("w")).select("*", "w.*")
    return staged(windows.select(
        "item_id", "item_text", "needed", "needed_changed", "item_at", F.col("words").alias("item_words"), "kinds",
        F.explode(forms(F.col("words"), F.col("kinds"), F.col("hashes"))).alias("hash")), "benchmark-windows")


def _differ(pair: Column) -> Column:
    return pair["item"] != pair["doc"]


def _consistent(found: Column, needed: Column) -> Column:
    """Whether ``needed`` windows in a row give each value of the item one value in the text.
    Values further away have no say, and two of the item's may become the same."""
    def one_each(i: Column) -> Column:
        return let(F.array_distinct(F.flatten(F.slice(found, i, needed)["pairs"])),
                   lambda pairs: F.size(F.array_distinct(pairs["item"])) == F.size(pairs))
    return F.exists(F.sequence(F.lit(1), F.greatest(F.size(found) - needed + 1, F.lit(1)).cast("int")), one_each)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, windows, window_words, reparameterised): the documents that hold a
    passage of a benchmark item, in its own words or with other values in its places.

    An item of fewer than WINDOW words must stand in a text as a whole, so an item of one
    common word is found in many.  A null text matches nothing.  Rows without a doc_id are
    reported as such; repeated rows and items count once.  An empty table on either side
    gives an empty table."""
    items = _benchmark_windows(benchmark)
    small = items.count() <= BROADCAST_WINDOWS
    sizes = sorted({WINDOW, *[r[0] for r in items.select(F.size("item_words")).distinct().collect()]})
    texts = docs.select("doc_id", F.col("text"), F.xxhash64("doc_id", "text").alias("row"))
    windows = template_windows(texts, ["doc_id", "row"], sizes, hash_slots(items))
    # windows of another size than the item's can only share a hash by chance
    meeting = staged(windows.join(F.broadcast(items) if small else items, "hash")
                     .where(F.size("words") == F.size("item_words")), "benchmark-hits")
    # one group for each place where an item may stand in a text
    pairs = F.zip_with("item_words", "words", lambda a, b: F.struct(a.alias("item"), b.alias("doc")))
    values = F.filter(pairs, lambda p, i: F.get("kinds", i) != PLAIN)
    same_plain = ~F.exists(F.filter(pairs, lambda p, i: F.get("kinds", i) == PLAIN), _differ)
    same = ~F.exists("pairs", _differ)
    places = (meeting.where(same_plain).withColumn("pairs", values)
              .groupBy("doc_id", "row", "item_id", "item_text", "needed", "needed_changed",
                       (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.count_distinct("item_at").alias("windows"), F.max(F.size("item_words")).alias("window_words"),
                   F.count_distinct(F.when(same, F.col("item_at"))).alias("verbatim"),
                   F.array_sort(F.collect_set(F.struct("item_at", "pairs"))).alias("found")))
    copied = F.col("verbatim") >= F.col("needed")
    changed = ((F.col("needed_changed") > 0) & (F.col("windows") >= F.col("needed_changed"))
               & _consistent(F.col("found"), F.col("needed_changed")))
    return (places.where(copied | changed)
            .groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"), F.max("window_words").alias("window_words"),
                                              F.min(~copied).alias("reparameterised")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.  Rows are removed by
    doc_id; rows that have none stay.

    An item of a few words that many documents hold, such as "yes", is no sign of a copy and
    removes none of them."""
    found = staged(contaminated(docs, benchmark), "benchmark-passages")
    most = max(1.0, COMMON_SHARE * docs.count())
    common = (found.where(F.col("window_words") < WINDOW).groupBy("item_id").agg(F.count("*").alias("docs"))
              .where(F.col("docs") > most))
    copies = found.join(common, "item_id", "left_anti").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contaminated(read_text_table(spark, base, "documents"), read_text_table(spark, base, "benchmark"))
