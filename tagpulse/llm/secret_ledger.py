"""Secrets in every version of every document, with no content ever scanned twice by the same rule.

Texts are addressed by a digest of their content. A ledger records which rule versions have seen which
content and what they found, so a run only scans contents that are new or whose rules have changed, and
findings are joined back to all documents, paths or revisions that hold the content. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has at least ``least`` characters; raise ``version`` when it changes."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Listed in the order in which findings with the same start are given.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)

SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


def blob_id(text: str = "text") -> Column:
    """The address of a content; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _spans(rule: Rule, place: int) -> Column:
    """Where a rule's matches stand (in code points), from the text between them and their own lengths."""
    gaps = F.split("text", rule.pattern, -1)
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(f"all_{place}")).alias("gap"), F.col(f"all_{place}").alias("all"),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["all"])
        found = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    return F.when(F.size(f"all_{place}") > 0, F.aggregate(parts, begin, step, lambda done: done["found"])).otherwise(F.array().cast(SPANS))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (``blob``, ``rules`` that scanned it now, ``spans``) for the contents of ``docs``.

    Contents that all ``rules`` have seen in ``ledger`` give no row. Append the result to the ledger.
    """
    names = [rule.name for rule in rules]
    blobs = docs.select(blob_id().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).where(F.col("rule").isin(names)) \
            .groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    now = F.array_except(F.array(*map(F.lit, names)), "seen")
    matches = [F.when(~F.array_contains("seen", rule.name), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
               .otherwise(F.array().cast("array<string>")).alias(f"all_{i}") for i, rule in enumerate(rules)]
    return blobs.withColumn("now", now).where(F.size("now") > 0).select("blob", "text", "now", *matches) \
        .select("blob", F.col("now").alias("rules"), F.array_sort(F.concat(*[_spans(rule, i) for i, rule in enumerate(rules)])).alias("spans"))


def findings(docs: DataFrame, ledger: DataFrame, keep: tuple = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``keep`` columns of every row with ``spans``, all that the ledger knows of its content, by start.

    Spans are structs of ``start``, ``place`` (of the rule), ``end`` and ``kind``, in code points, ends exclusive.
    Null and empty texts have none; repeated rows get equal results. Findings of superseded rule versions in
    ledger rows that also hold a current rule are not told apart, so start a new ledger when dropping a rule.
    """
    names = F.array(*[F.lit(rule.name) for rule in rules])
    known = ledger.where((F.size("spans") > 0) & F.arrays_overlap("rules", names)).select("blob", F.explode("spans").alias("span")) \
        .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    return docs.select(*keep, blob_id().alias("blob")).join(known, "blob", "left") \
        .select(*keep, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redacted(text: str = "text", spans: str = "spans", mask: str = "[REDACTED]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    source = F.col(text)

    def step(done: Column, span: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(source, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, begin, step, lambda done: F.concat(done["out"], F.substring(source, done["at"] + 1, F.length(source))))
    return F.when(F.size(spans) > 0, masked).otherwise(source)
