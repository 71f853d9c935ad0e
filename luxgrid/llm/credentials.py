"""Secrets in texts, and the weaker parts of credentials that only matter together.

Assignments of passwords and tokens, access key ids and long hex strings are reported
wherever they stand.  User names, endpoints and opaque keys mean little on their own:
they are candidates, linked by an interval join to the other parts of a credential in
the same scope, and reported only when a complementary part is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from luxgrid.llm.spans import SPANS, as_spans, count_kind, matches, span_list
from luxgrid.llm.staging import staged
from luxgrid.llm.tables import packed, read_text_table

KINDS = ("assign", "access", "hex")
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
ASSIGNED_CHARS = 6

CANDIDATES = ("user", "endpoint", "opaque")
USER = r"""(?i:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]+"""
ENDPOINT = r"""(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+"""
# A link's host and path are matched as one piece, so that no part of them is taken for a key.
OPAQUE = r"""(?<![a-z])[a-z]{2,}+://[^\x00-\x20"'<>?#]+|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}"""
# Random keys change between digits, small and capital letters all the time, names made of words seldom.
CHANGE = r"[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])|[A-Z](?=[0-9])"
CHARS_PER_CHANGE = 5
# What each kind contributes to a credential; only parts of different roles complete each other.
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identity", "user": "identity",
         "endpoint": "endpoint"}
SCOPE_CHARS = 200


def secrets(text: Column) -> Column:
    """Sorted spans of the secrets that stand on their own; ``text`` must not be null."""
    assign = F.filter(matches(text, ASSIGN),
                      lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= ASSIGNED_CHARS)
    found = (assign, matches(text, ACCESS), matches(text, HEX))
    return F.array_sort(F.concat(*[as_spans(f, i, kind) for i, (kind, f) in enumerate(zip(KINDS, found))]))


def candidates(text: Column) -> Column:
    """Spans of parts that only count beside others.  An opaque key mixes both cases and digits
    in random order and is no part of a link's host or path."""
    opaque = F.filter(matches(text, OPAQUE), lambda m: ~m["value"].contains("://") & m["value"].rlike("[a-z]")
                      & m["value"].rlike("[A-Z]") & m["value"].rlike("[0-9]")
                      & (F.regexp_count(m["value"], F.lit(CHANGE)) * CHARS_PER_CHANGE > F.length(m["value"])))
    found = (matches(text, USER), matches(text, ENDPOINT), opaque)
    return F.concat(*[as_spans(f, len(KINDS) + i, kind) for i, (kind, f) in enumerate(zip(CANDIDATES, found))])


def _role(kind: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), kind)


def _linked(found: DataFrame) -> DataFrame:
    """(row, linked): the candidates with a complementary part at most SCOPE_CHARS away,
    one of the two being a secret.

    Both sides are dealt into cells of SCOPE_CHARS, so a part meets only its surroundings."""
    def cells(begin: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(F.greatest(begin, F.lit(0)) / SCOPE_CHARS), F.floor(end / SCOPE_CHARS)))

    weak = (found.select("row", F.explode("weak").alias("w")).withColumn("role", _role(F.col("w.kind")))
            .withColumn("cell", cells(F.col("w.start") - SCOPE_CHARS, F.col("w.end") + SCOPE_CHARS)))
    parts = (found.where(F.size("weak") > 0).select("row", F.explode(F.concat("spans", "weak")).alias("p"))
             .withColumn("p_role", _role(F.col("p.kind"))).withColumn("cell", cells(F.col("p.start"), F.col("p.end"))))
    near = ((F.col("p.start") <= F.col("w.end") + SCOPE_CHARS) & (F.col("p.end") >= F.col("w.start") - SCOPE_CHARS)
            & ((F.col("p.end") <= F.col("w.start")) | (F.col("p.start") >= F.col("w.end"))))
    complementary = (F.col("role") != F.col("p_role")) & ((F.col("role") == "secret") | (F.col("p_role") == "secret"))
    return weak.join(parts, ["row", "cell"]).where(near & complementary).groupBy("row").agg(
        F.collect_set("w").alias("linked"))


def locate_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of ``docs``: doc (a struct of the columns ``keep``), secrets (the spans that
    stand on their own) and spans (these and the linked candidates), sorted by start.

    A null text counts as empty.  Rows are told apart by a number given when they are
    first written, so repeated or null ids do no harm.  An empty table gives an empty
    table."""
    found = staged(packed(docs, keep).select("doc", "row", secrets(F.col("text")).alias("spans"),
                                             candidates(F.col("text")).alias("weak")), "secrets")
    return found.join(_linked(found), "row", "left").select(
        "doc", F.col("spans").alias("secrets"),
        F.array_sort(F.concat("spans", F.coalesce("linked", F.array().cast(SPANS)))).alias("spans"))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many secrets of each kind, a digest of their spans, and all spans."""
    found = locate_secrets(read_text_table(spark, base, "documents"), ["doc_id"])
    own = F.col("secrets")
    return found.select("doc.doc_id", *[count_kind(own, kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(span_list(own), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
