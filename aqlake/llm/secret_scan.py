"""Incremental secret scans over every historical version of every file.

A ledger keeps, for each blob (the SHA-256 of a content) and each version of a rule, what
the scan found. A run scans only blob and rule-version pairs that the ledger lacks, each
blob once however many paths and versions share it, and joins the findings back to all of
them. Scanning is plain SQL expressions: no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqlake.session import new_run_dir
from aqlake.sources.storage import path_exists

SPANS = "array<struct<start:long,end:long>>"
BLOCK = 200  # findings of a text that are listed together


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, leftmost first and without overlap; those whose ``group`` has
    fewer than ``least`` characters are dropped. Raise ``version`` whenever one of them changes."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
         2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of the rule's findings in code points, end exclusive.

    The text between the findings gives their places: each starts after all that came before.
    Findings are added up in blocks, since adding one copies the list it is added to.
    """
    between = F.split(text, rule.pattern, -1)
    pairs = F.arrays_zip(between.alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))

    def once(value: Column, use) -> Column:
        """``use(value)`` with the value worked out a single time, however often it is used."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def split_up(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda i: F.slice(pairs, i, BLOCK))

    def reach(at: Column, pair: Column) -> Column:
        return at + F.length(pair["gap"]) + F.coalesce(F.length(pair["hit"]), F.lit(0))

    def add(done: Column, pair: Column) -> Column:
        begin, end = done["at"] + F.length(pair["gap"]), reach(done["at"], pair)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        found = F.coalesce(F.length(pair["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(found, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def spans_of(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda d: d["spans"])

    zero = F.lit(0).cast("long")

    def place(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, zero, reach))
        starts = F.aggregate(lengths, F.array(zero), lambda at, n: F.concat(at, F.array(F.element_at(at, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), spans_of))

    spans = once(once(pairs, split_up), place)
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def scan_new(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ``ledger`` folder lacks of ``versions`` (``content``) and append it.

    The ledger has a row for each blob and run: ``blob`` and ``results``, an array of ``kind``,
    ``version`` and ``spans``. One copy of a blob is chosen before the shuffle and after it, so
    a content with very many copies is never gathered.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col("content"), F.lit(""))
    blobs = versions.select(F.sha2(content.cast("binary"), 256).alias("blob"), content.alias("content"))
    one = F.row_number().over(Window.partitionBy("blob").orderBy("blob"))
    todo = blobs.withColumn("copy", one).where("copy = 1").drop("copy")
    have = F.array().cast("array<string>")
    if path_exists(spark, ledger):
        seen = (spark.read.parquet(ledger).select("blob", F.explode("results").alias("r"))
                .groupBy("blob").agg(F.collect_set(F.concat_ws("@", "r.kind", "r.version")).alias("seen")))
        todo, have = todo.join(seen, "blob", "left"), F.coalesce("seen", have)
    results = F.array(*[F.when(~F.array_contains(have, f"{r.kind}@{r.version}"), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
        find_spans(F.col("content"), r).alias("spans"))) for r in rules])
    names = [f"{r.kind}@{r.version}" for r in rules]
    todo = todo.where(F.size(F.array_except(F.array(*map(F.lit, names)), have)) > 0)
    todo.select("blob", F.array_compact(results).alias("results")).write.mode("append").parquet(ledger)


def findings(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` but for its ``content``, with ``found``: kind, start and end of each
    finding of the current rules, in order of start, then of the rules.

    A null content counts as empty and has no findings. Repeated rows give repeated results.
    """
    current = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}@{r.version}"), F.lit(i))])
    known = (versions.sparkSession.read.parquet(ledger).select("blob", F.explode("results").alias("r"))
             .withColumn("rank", F.element_at(current, F.concat_ws("@", "r.kind", "r.version")))
             .where("rank is not null").select("blob", "rank", "r.kind", F.explode("r.spans").alias("s")))
    by_blob = known.groupBy("blob").agg(F.array_sort(F.collect_set(
        F.struct("s.start", "rank", "s.end", "kind"))).alias("found"))
    blob = F.sha2(F.coalesce("content", F.lit("")).cast("binary"), 256)
    return (versions.select(*[c for c in versions.columns if c != "content"], blob.alias("blob"))
            .join(by_blob, "blob", "left").drop("blob")
            .withColumn("found", F.coalesce("found", F.array().cast(by_blob.schema["found"].dataType))))


def secret_report(spark, tables_root: str, ledger: str | None = None) -> DataFrame:
    """The secrets in every document: counts by kind and the spans, with their digest.

    Give the same ``ledger`` folder again to scan only what is new since the last run.
    """
    ledger = ledger or new_run_dir(spark, "secret-ledger")
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    versions = docs.select("doc_id", F.col("text").alias("content"))
    scan_new(versions, ledger)
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("found", lambda s: s["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
             for r in RULES]
    return (findings(versions, ledger).select("doc_id", *count, spans.alias("spans"))
            .select("doc_id", "n_assign", "n_access", "n_hex",
                    F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans"))
