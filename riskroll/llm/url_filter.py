"""URL filter: rules for hosts and paths, and a character model for the URLs that no rule covers.

Two smoothed Markov models of variable order learn the characters of accepted and of rejected URLs.
A URL is judged by the difference of its log-likelihoods for each character, against a threshold
calibrated on the URLs with known verdicts.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.llm.common import unused, written

#: Rules by place, a host and the start of a path.  A rule also covers the subdomains of its host.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Longest run of characters that a model counts: two characters of context and the next one.
#: With at most 38 characters, a model has at most 38 + 38^2 + 38^3 rows, whatever the data.
ORDER = 3
_OTHER = r"[^a-z0/._=&%?:\-]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that covers a host and path, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        here = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(here & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _plain(url: Column) -> Column:
    """All that follows the first :// of a URL, or all of it, in the models' alphabet: every digit is 0, every rare character a tilde."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")
    return F.regexp_replace(F.regexp_replace(F.lower(rest), "[0-9]", "0"), _OTHER, "~")


def _grams(urls: DataFrame) -> DataFrame:
    """A row for each place in plain and each run of 1 to ORDER characters that ends there."""
    padded = F.concat(F.lit("^" * (ORDER - 1)), F.col("plain"), F.lit("$"))
    spots = urls.withColumn("spot", F.explode(F.sequence(F.lit(ORDER), F.length(padded)))).withColumn("padded", padded)
    return spots.withColumn("gram", F.explode(F.array(
        *[F.substring("padded", F.col("spot") - (n - 1), F.lit(n)) for n in range(1, ORDER + 1)]))).drop("padded", "spot")


def character_model(urls: DataFrame, prior: float = 2.0) -> DataFrame:
    """(gram, gain) from urls (plain, accepted): gains of all runs that end at a character add up to its log-ratio.

    The chance of a character after a context is its count plus `prior` times its chance after the
    next shorter context.  Runs never seen add nothing, which is backing off to the shorter context.
    """
    counts = _grams(urls).groupBy("gram").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("yes"), F.count(F.when(~F.col("accepted"), 1)).alias("no"))
    counts = written(counts.withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)")), "gram-counts")
    same = Window.partitionBy("context")
    counts = counts.withColumns({"all_yes": F.sum("yes").over(same), "all_no": F.sum("no").over(same)})
    model = None
    for n in range(1, ORDER + 1):
        own = counts.filter(F.length("gram") == n)
        if model is None:
            own = own.withColumns({"shorter_yes": F.lit(1 / 40), "shorter_no": F.lit(1 / 40)})
            before = F.lit(0.0)
        else:
            shorter = level.select(F.col("gram").alias("end"), F.col("p_yes").alias("shorter_yes"), F.col("p_no").alias("shorter_no"))
            own = own.join(F.broadcast(shorter), F.expr("substring(gram, 2)") == F.col("end"))
            before = F.log(F.col("shorter_yes") / F.col("shorter_no"))
        level = (own.withColumns({f"p_{c}": (F.col(c) + prior * F.col(f"shorter_{c}")) / (F.col(f"all_{c}") + prior) for c in ("yes", "no")})
                 .withColumn("gain", F.log(F.col("p_yes") / F.col("p_no")) - before).select("gram", "p_yes", "p_no", "gain"))
        level = written(level, "gram-level")
        model = level if model is None else model.unionByName(level)
    return model.select("gram", "gain")


def judge_urls(pages: DataFrame, url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """pages with (host, path, rule, verdict, score) added; names that pages has already get an underscore.

    verdict is the rule's, or else the models': allow if score, the mean log-ratio of a character,
    reaches the threshold.  The models learn from the URLs that rules cover; if these are all
    allowed or all blocked, they cannot tell, and other URLs are allowed.  A URL without :// has an
    empty host and path, and is judged by the models; a null or empty one is allowed.
    """
    names = {c: unused(pages, c) for c in ("host", "path", "rule", "plain", "verdict", "score")}
    host, path, rule, plain, verdict, score = names.values()
    url = F.col(f"`{url_col}`")
    seen = (pages.withColumns({host: host_of(url), path: path_of(url)})
            .withColumn(rule, rule_for(F.col(host), F.col(path), rules)).withColumn(plain, _plain(url)))
    accepted = F.col(rule).isin([r for r, v in rules.items() if v == "allow"])
    urls = seen.select(F.col(plain).alias("plain"), F.when(F.col(rule).isNotNull(), accepted).alias("accepted"))
    model = character_model(urls.filter("accepted is not null"))
    texts = urls.groupBy("plain").agg(F.count(F.when(F.col("accepted"), 1)).alias("yes"), F.count(F.when(~F.col("accepted"), 1)).alias("no"))
    scores = written(
        _grams(texts).join(F.broadcast(model), "gram").groupBy("plain", "yes", "no")
        .agg((F.sum("gain") / (F.length("plain") + 1)).alias("score")), "url-scores")
    cut = _threshold(scores)
    scores = scores.select(F.col("plain").alias(plain), F.col("score").alias(score))
    known = F.when(accepted, "allow").when(F.col(rule).isNotNull(), "block")
    return (seen.join(scores.filter(F.col(plain) != ""), plain, "left").drop(plain)
            .withColumn(verdict, F.coalesce(known, F.when(F.col(score) < cut, "block"), F.lit("allow"))))


def _threshold(scores: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs: the highest mean of both classes' accuracy.

    The scores are counted in steps of 0.01, whose number does not depend on the data.
    """
    step = F.round(F.greatest(F.lit(-20), F.least(F.lit(20), "score")) * 100).cast("int")
    steps = scores.groupBy(step.alias("step")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).filter("yes + no > 0").orderBy("step").collect()
    yes, no = sum(r.yes for r in steps), sum(r.no for r in steps)
    if not yes or not no:
        return float("-inf")
    best, below_yes, below_no = (0.0, float("-inf")), 0, 0
    for last, r in zip([steps[0], *steps], steps):  # the cut lies halfway between two steps that have URLs
        best = max(best, (below_no / no + 1 - below_yes / yes, (last.step + r.step) / 200))
        below_yes, below_no = below_yes + r.yes, below_no + r.no
    return best[1]
