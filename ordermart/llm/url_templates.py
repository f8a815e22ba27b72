"""URL filtering by host rules and by templates of paths, judged from labelled pages.

The paths of each host form a tree as deep as they are. A segment that varies from page
to page (it holds a number, or has too few pages to judge) becomes a wildcard, so
thousands of addresses share one template. Branches under the same parent whose share of poor pages does not
differ significantly from their common share are merged. A template is rejected when
its share of poor pages, smoothed towards that of its parent, is too high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import materialize
from ordermart.sources.raw import source_path

FEWEST = 10  # pages with a segment, below which it is variable
SMOOTHING = 10.0  # labelled pages that the parent's share counts for
DEVIATION = 2.0  # standard errors by which a separate branch differs
REJECT = 0.5  # share of poor pages
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host (with all its subdomains), start of the path, and verdict. The longest rule that fits wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``templates``: the host and each longer template of the path.

    The tree grows by one level at a time over the distinct paths without their numbers.
    Under a template with fewer than ``FEWEST`` pages, one wildcard stands for the rest.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    pages = pages.withColumn("_shape", F.concat(F.array("host"), shape))
    level = materialize(
        pages.groupBy("_shape")
        .agg(F.count("*").alias("_pages"))
        .select("_shape", "_pages", F.slice("_shape", 1, 1).alias("templates"), (F.size("_shape") == 1).alias("_ended"))
    )
    tree, depth = level.where("_ended"), 1
    while not (going := level.where("not _ended")).isEmpty():
        going = going.withColumn("_parent", F.element_at("templates", -1)).withColumn("_segment", F.get("_shape", F.lit(depth)))
        counts = going.groupBy("_parent", "_segment").agg(F.sum("_pages").alias("_n"))
        siblings = counts.groupBy("_parent").agg(F.sum("_n").alias("_all"))
        segment = F.when(F.col("_n") >= FEWEST, F.col("_segment")).otherwise("*")
        depth += 1
        level = materialize(
            going.join(counts.join(siblings, "_parent"), ["_parent", "_segment"]).select(
                "_shape",
                "_pages",
                F.concat("templates", F.array(F.concat_ws("/", "_parent", segment))).alias("templates"),
                ((F.size("_shape") == depth) | (F.col("_all") < FEWEST)).alias("_ended"),
            )
        )
        tree = tree.unionByName(level.where("_ended"))
    return pages.join(tree.select("_shape", "templates"), "_shape").drop("_shape")


def judge_templates(pages: DataFrame) -> DataFrame:
    """``template`` and its smoothed ``poor_share``, from pages with ``templates`` and ``poor`` (0, 1 or null)."""
    labelled = pages.where("poor is not null")
    overall = labelled.agg((F.coalesce(F.sum("poor"), F.lit(0)) + 1) / (F.count("*") + 2)).first()[0]
    counts = materialize(
        labelled.select("poor", F.posexplode("templates").alias("depth", "template"), "templates")
        .groupBy("depth", "template", F.get("templates", F.col("depth") - 1).alias("parent"))
        .agg(F.sum("poor").alias("poor"), F.count("*").alias("n"))
    )
    shares = counts.where("depth = 0").select(
        "template", ((F.col("poor") + SMOOTHING * overall) / (F.col("n") + SMOOTHING)).alias("poor_share")
    )
    done = shares
    for depth in range(1, (counts.agg(F.max("depth")).first()[0] or 0) + 1):
        above = shares.select(F.col("template").alias("parent"), F.col("poor_share").alias("_above"))
        branch = counts.where(F.col("depth") == depth).join(above, "parent")
        error = F.sqrt(F.col("_above") * (1 - F.col("_above")) / F.col("n"))
        alike = F.abs(F.col("poor") / F.col("n") - F.col("_above")) <= DEVIATION * error
        branch = branch.withColumn("_alike", alike)
        merged = branch.where("_alike").groupBy("parent").agg(F.sum("poor").alias("_poor"), F.sum("n").alias("_n"))
        poor = F.when(F.col("_alike"), F.col("_poor")).otherwise(F.col("poor"))
        n = F.when(F.col("_alike"), F.col("_n")).otherwise(F.col("n"))
        shares = materialize(
            branch.join(merged, "parent", "left").select(
                "template", ((poor + SMOOTHING * F.col("_above")) / (n + SMOOTHING)).alias("poor_share")
            )
        )
        done = done.unionByName(shares)
    return done


def filter_urls(
    pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES
) -> DataFrame:
    """Allow or block each page by the longest fitting rule, else by its template.

    ``labels`` has ``page_id`` and ``poor`` (1 for a page of poor quality). Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the page's ``template``. The longest
    template with labelled pages decides; without any, and for a null or malformed
    URL, the page is allowed. Repeated pages stay repeated.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = labels.where("page_id is not null").groupBy("page_id").agg(F.max("poor").alias("poor"))
    tree = materialize(with_templates(parsed).join(known, "page_id", "left"))
    shares = materialize(judge_templates(tree))
    template = F.element_at("templates", -1)
    distinct = tree.select(template.alias("_leaf"), F.explode("templates").alias("template")).distinct()
    verdicts = (
        distinct.join(shares, "template")
        .groupBy("_leaf")
        .agg(F.max_by("poor_share", F.length("template")).alias("_share"))
    )
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    learned = F.when((F.col("_share") >= REJECT) & (F.col("host") != ""), "block").otherwise("allow")
    return (
        tree.withColumn("_leaf", template)
        .join(verdicts, "_leaf", "left")
        .withColumn("_rule", rule)
        .select(
            "page_id",
            "host",
            "path",
            F.col("_rule.rule").alias("rule"),
            F.coalesce("_rule.verdict", learned).alias("verdict"),
            F.col("_leaf").alias("template"),
        )
    )


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page, learned from the labels of the documents that page addresses number."""
    pages = spark.read.parquet(source_path(sf_dir, "pages")).select("page_id", "url")
    labels = spark.read.parquet(source_path(sf_dir, "labels"))
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"([0-9]{1,18})[^0-9]*$", 1).try_cast("long")
    labelled = pages.withColumn("doc_id", number).join(labels.where("quality is not null"), "doc_id")
    return filter_urls(pages, labelled.select("page_id", (1 - F.col("quality")).alias("poor")))
