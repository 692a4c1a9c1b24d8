"""Secrets in documents, with a ledger of the texts already scanned.

Texts are addressed by their SHA-256, so a text that many documents or versions
share is one blob. The ledger holds, for each blob, the versions of the rules that
have read it and what they found. A scan reads only blobs that some rule version
has not seen, appends the result to the ledger, and joins the findings back to
every document with that text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildrange.session import work_dir
from wildrange.sinks import path_exists
from wildrange.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from left to right without overlap, whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}-{self.version}"


#: Public formats of credentials.
RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
FINDINGS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def blob(text: Column) -> Column:
    """Address of a text; NULL counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def matches(text: Column, rule: Rule) -> Column:
    """What a rule matches in ``text``, with the text between the matches; NULL where there is nothing."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("held"),
    )
    return F.when(text.rlike(rule.pattern), parts)


def findings(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob, found`` for the texts in which a rule of their array ``todo`` finds something; blobs may repeat."""
    text = F.coalesce("text", F.lit(""))
    each = [
        F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), F.when(F.array_contains("todo", r.name), matches(text, r)).alias("parts"))
        for i, r in enumerate(rules)
    ]
    hits = blobs.select("blob", F.monotonically_increasing_id().alias("row"), F.inline(F.array(*each))).where("parts is not null")
    parts = hits.select("blob", "row", "rank", "kind", "least", F.posexplode("parts").alias("nth", "part")).select("*", "part.*")
    order = Window.partitionBy("row", "rank").orderBy("nth")
    start = F.sum(F.col("before") + F.coalesce("size", F.lit(0))).over(order) - F.col("size")
    found = parts.withColumn("start", start).where("size is not null and held >= least")
    one = F.struct("start", "rank", "kind", (F.col("start") + F.col("size")).alias("end"))
    return found.groupBy("blob").agg(F.array_sort(F.collect_set(one)).cast(FINDINGS).alias("found"))


def secret_blobs(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Texts of ``docs`` or of earlier scans that hold secrets, reading only what ``ledger`` has not seen.

    Args:
        docs: Has ``doc_id`` and ``text``; other columns are ignored. Rows with the
            same ``doc_id`` can be versions of one document.
        ledger: Folder of the ledger on shared storage, made on first use. A scan
            appends in one step at its end, so one that fails leaves it as it was.
        rules: What to look for. A rule with a new ``version`` reads all texts again.

    Returns:
        ``blob`` (see :func:`blob`) and ``found``, an array of ``start, rank, kind,
        end`` by start and then by the order of ``rules``, with code points from 0
        and the end exclusive. Texts without secrets do not appear.
    """
    spark, names = docs.sparkSession, F.array(*[F.lit(r.name) for r in rules])
    addressed = docs.select("doc_id", "text", blob(F.col("text")).alias("blob"))
    todo = addressed.groupBy("blob").agg(F.min(F.struct("doc_id"))["doc_id"].alias("reader")).withColumn("todo", names)
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        todo = todo.join(seen, "blob", "left").withColumn("todo", F.array_except("todo", F.coalesce("seen", F.array().cast("array<string>")))).drop("seen")
    todo = todo.where(F.size("todo") > 0)
    reader = todo.withColumnRenamed("blob", "address")
    unread = addressed.join(reader, F.col("doc_id").eqNullSafe(F.col("reader")) & (F.col("blob") == F.col("address")))
    entries = todo.select("blob", F.col("todo").alias("rules")).join(findings(unread, rules), "blob", "left")
    entries.write.mode("append").parquet(ledger)

    current = spark.read.parquet(ledger).where("found is not null").select("blob", "rules", F.explode("found").alias("one"))
    valid = reduce(Column.__or__, [(F.col("one.kind") == r.kind) & F.array_contains("rules", r.name) for r in rules])
    ranks = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    one = F.struct("one.start", ranks[F.col("one.kind")].alias("rank"), "one.kind", "one.end")
    return current.where(valid).groupBy("blob").agg(F.array_sort(F.collect_set(one)).cast(FINDINGS).alias("found"))


def secret_scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``found`` (see :func:`secret_blobs`) for every row of ``docs``; the array is empty where there is no secret."""
    found = secret_blobs(docs, ledger, rules)
    addressed = docs.select("doc_id", blob(F.col("text")).alias("blob"))
    return addressed.join(found, "blob", "left").select("doc_id", F.coalesce("found", F.array().cast(FINDINGS)).alias("found"))


def without_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; all rows and columns stay."""
    found = secret_blobs(docs, ledger, rules).select(F.col("blob").alias("_blob"), F.col("found").alias("_found"))
    joined = docs.join(found, blob(F.col("text")) == F.col("_blob"), "left")
    clean = F.when(F.col("_found").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_found")))
    return joined.select(*[clean.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])


def masked(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``found`` replaced; spans that overlap become one mask."""

    def before(i: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(F.slice(found, 1, i), lambda s: s["end"])), F.lit(0)).cast("int")

    def part(span: Column, i: Column) -> Column:
        gap = span["start"].cast("int") - before(i)
        return F.when((gap >= 0) & ((i == 0) | (gap > 0)), F.concat(F.substring(text, before(i) + 1, gap), F.lit(mask))).otherwise("")

    rest = F.substring(text, before(F.size(found)) + 1, F.length(text))
    return F.when(F.size(found) > 0, F.concat(F.array_join(F.transform(found, part), ""), rest)).otherwise(text)


def joined_spans(found: Column, kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of each finding, joined by commas; only of ``kinds`` if they are given."""
    some = found if kinds is None else F.filter(found, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of passwords, access keys and hexadecimal keys, a digest of their places, and all spans."""
    base = ["assign", "access", "hex"]
    found = secret_scan(read_table(spark, folder, "documents"), work_dir(spark, "secret-ledger"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.col("found"), base), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))
