"""Which web addresses to crawl: by rules for hosts and paths, else by a classifier of how the address looks.

The classifier is a set of gradient-boosted trees. It learns from labelled
addresses, such as those of pages already fetched whose content turned out to
be junk, and reads only the address: lengths, depth, digits, entropy,
parameters, and how often addresses with the same host ending were blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host with its subdomains, start of the path, and what a rule says.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], part) -> Column:
    """``part(rule)`` of the longest rule that fits, else null; meant for up to some hundred rules."""
    fits = lambda r: F.concat(F.lit("."), host).endswith("." + r[0]) & path.startswith(r[1])
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*[F.when(fits(r), F.lit(part(r))) for r in ordered], F.lit(None).cast("string"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    whole = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(whole), F.lit(1))
    count = lambda text, pattern: F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")
    share = lambda sign: (F.length(whole) - F.length(F.replace(whole, sign, F.lit("")))) / length
    signs = F.array_distinct(F.filter(F.split(whole, ""), lambda c: c != ""))
    return {
        "length": F.length(whole).cast("double"), "host_length": F.length(host).cast("double"), "path_length": F.length(path).cast("double"),
        "depth": count(path, "/"), "host_parts": count(host, "."), "digits": count(whole, "0-9") / length,
        "path_digits": count(path, "0-9"), "hyphens": count(whole, "_-"), "parameters": count(F.substring_index(whole, "?", -1), "=&"),
        "fragment": F.contains(whole, F.lit("#")).cast("double"), "secure": whole.startswith("https").cast("double"),
        "entropy": F.aggregate(signs, F.lit(0.0), lambda total, s: total - share(s) * F.log2(share(s))),
    }


def labelled_by_content(pages: DataFrame, most_signs: float = 0.1) -> DataFrame:
    """url and ``blocked`` of pages (url, html): 1 where more than ``most_signs`` of the visible text are signs that prose doesn't use, or no text shows.

    Pages without an address or content are left out.
    """
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|\s+", "")
    shown = F.replace(shown, F.lit("&amp;"), F.lit("&"))
    signs = F.length(F.regexp_replace(shown, r"[\p{L}\p{M}\p{N}.,;:!?'\"()/-]+", ""))
    junk = signs > F.length(shown) * most_signs
    return pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", (junk | (F.length(shown) == 0)).cast("int").alias("blocked"))


@dataclass
class UrlModel:
    """Trees and the host endings they know; without trees, one score for all."""

    trees: GBTClassificationModel | None
    endings: DataFrame
    usual: float


def _described(urls: DataFrame) -> tuple[DataFrame, list[str]]:
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    return urls.withColumns({**features, "ending": F.substring_index("host", ".", -1)}), list(features)


def _vectors(described: DataFrame, names: list[str], endings: DataFrame, usual: float) -> DataFrame:
    known = described.join(F.broadcast(endings), "ending", "left").fillna({"ending_blocked": usual, "ending_seen": 0.0})
    return VectorAssembler(inputCols=[*names, "ending_blocked", "ending_seen"], outputCol="features").transform(known)


def learn_urls(labelled: DataFrame, most: int = 20_000, rounds: int = 20, depth: int = 3) -> UrlModel:
    """Trees from addresses (url, blocked 0 or 1).

    About ``most`` different addresses are used, drawn by a hash, so training
    costs the same at every size; one that occurs often counts once, by its
    mean label. Where only one label occurs, or none, no trees are grown.
    """
    total = labelled.agg(F.approx_count_distinct("url")).first()[0]
    part = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(total, 1)))
    each = labelled.where(part).groupBy("url").agg(F.round(F.avg("blocked")).alias("blocked")).coalesce(2)
    drawn, names = _described(each.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))
    drawn = drawn.persist()
    endings = (drawn.groupBy("ending").agg(((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("ending_blocked"),
                                           F.log1p(F.count("*")).alias("ending_seen"), F.sum("blocked").alias("blocked"), F.count("*").alias("n")))
    seen = endings.collect()  # no more rows than drawn addresses
    n, blocked = sum(r.n for r in seen), sum(r.blocked for r in seen)
    usual = (blocked + 1) / (n + 2)
    endings = drawn.sparkSession.createDataFrame([(r.ending, r.ending_blocked, r.ending_seen) for r in seen],
                                                 "ending string, ending_blocked double, ending_seen double")
    trees = None
    if 0 < blocked < n:
        trees = GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, seed=1).fit(_vectors(drawn, names, endings, usual))
    drawn.unpersist()
    return UrlModel(trees, endings, usual)


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: list[tuple[str, str, str]] = RULES, most: int = 20_000) -> DataFrame:
    """page_id, url, host, path, rule, verdict and score of every page (page_id, url).

    The longest rule that fits decides; the trees judge the rest. They are
    taught by ``labelled`` (url, blocked), or, without it, by the pages that
    rules decide: ``score`` is their chance of a block, and
    from 0.5 on the verdict is one. A null address has an empty host and path
    and is judged like any other. Repeated rows each get a row.
    """
    parts = pages.select("page_id", F.col("url").cast("string")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = parts.withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules, lambda r: r[0] + r[1]),
                               "says": longest_rule(F.col("host"), F.col("path"), rules, lambda r: r[2])})
    if labelled is None:
        labelled = ruled.where("says IS NOT NULL").select("url", (F.col("says") == "block").cast("int").alias("blocked"))
    model = learn_urls(labelled, most)
    if model.trees is None:
        scored = ruled.withColumn("score", F.lit(model.usual))
    else:
        described, names = _described(ruled)
        scored = model.trees.transform(_vectors(described, names, model.endings, model.usual)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("page_id", "url", "host", "path", "rule",
                         F.coalesce("says", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")
