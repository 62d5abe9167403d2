"""URL filters: curated rules first, a boosted-tree model for everything else.

A rule is a host suffix with a path prefix, such as ``example.com/en/``.  URLs
that no rule covers are judged by gradient-boosted trees on lexical features:
length, depth, digit ratio, entropy, parameter counts, and how often labelled
URLs of the same site were blocked.  The model is trained on labelled URLs;
where no reviewed ones exist, :func:`labelled_by_content` makes labels from what
captured pages say, so that URLs can be judged before they are fetched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.sinks.work import saved

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# The trees are fitted on about this many labelled URLs at most, chosen by a hash.
TRAINING_ROWS = 20_000
FOLDS = 10
# Words of a page that mark it as spam, gambling, adult or advertising.
SEED_TERMS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx")
# A page with fewer words outside its menus and footers isn't worth fetching.
LEAST_WORDS = 50
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
FRAME = r"(?is)<(nav|header|footer|aside|form)\b.*?</\1\s*>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "length", "host_length", "path_length", "depth", "labels", "digit_ratio", "entropy", "parameters",
    "query_length", "hyphens", "secure", "suffix_blocked", "suffix_seen",
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain and whose path starts the URL's; else null."""

    def fits(rule: str) -> Column:
        domain, slash, rest = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)

    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))], F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    chars = F.array_sort(F.split(text, ""))
    counts = F.transform(F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda x: x == c)) / F.size(chars))
    return F.aggregate(counts, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _suffix(host: Column) -> Column:
    """The last three parts of a host."""
    return F.substring_index(host, ".", -3)


def lexical(urls: DataFrame) -> DataFrame:
    """Add the features that need no labels, and ``suffix`` (the last three parts of the host), to ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    number = lambda c: c.cast("double")
    return urls.withColumns({
        "length": number(F.length(url)),
        "host_length": number(F.length("host")),
        "path_length": number(F.length("path")),
        "depth": number(F.regexp_count("path", F.lit("/+[^/]"))),
        "labels": number(F.regexp_count("host", F.lit(r"\."))),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(number(F.size(F.split(query, "&")))),
        "query_length": number(F.length(query)),
        "hyphens": number(F.regexp_count("host", F.lit("-"))),
        "secure": number(url.startswith("https:").cast("int")),
        "suffix": _suffix(F.col("host")),
    })


def _rates(urls: DataFrame, overall: float) -> DataFrame:
    """Add ``suffix_blocked`` and ``suffix_seen`` from ``blocked`` and ``seen``, null where a suffix has no labelled URL."""
    seen = F.coalesce("seen", F.lit(0.0))
    # The overall rate weighs as much as one URL, so a single URL says little.
    return urls.withColumns({"suffix_blocked": (F.coalesce("blocked", F.lit(0.0)) + overall) / (seen + 1), "suffix_seen": seen})


def _assembled(urls: DataFrame) -> DataFrame:
    """Add ``features``."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls)


class UrlModel:
    """Fitted trees with the labelled URLs of each suffix: ``blocked`` and ``seen``."""

    def __init__(self, trees: GBTClassificationModel, suffixes: DataFrame, overall: float):
        self.trees, self.suffixes, self.overall = trees, suffixes, overall

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_probability`` to :func:`lexical` rows."""
        known = _rates(urls.join(self.suffixes, "suffix", "left"), self.overall)
        scored = self.trees.transform(_assembled(known))
        return scored.withColumn("block_probability", vector_to_array("probability")[1])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, trees: int = 10, depth: int = 4) -> UrlModel:
    """Fit on ``url``, ``host``, ``path`` and ``label`` (1.0: block).

    All rows count towards the suffixes; the trees are fitted on a hash sample
    of about ``rows`` at most.  A URL that is fitted has the rate of its suffix
    without its own label: URLs are dealt into folds, and its fold is left out.
    """
    fold = F.pmod(F.xxhash64(F.lit("fold"), "url"), F.lit(FOLDS)).alias("fold")
    count = F.count(F.lit(1)).cast("double")
    folds = saved(labelled.groupBy(_suffix(F.col("host")).alias("suffix"), fold).agg(F.sum("label").alias("blocked"), count.alias("seen")), "folds")
    suffixes = saved(folds.groupBy("suffix").agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen")), "suffixes")
    blocked, total = suffixes.agg(F.coalesce(F.sum("blocked"), F.lit(0.0)), F.coalesce(F.sum("seen"), F.lit(0.0))).first()
    overall = blocked / max(total, 1.0)
    share = min(1.0, rows / max(total, 1.0))
    picked = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20))
    sample = saved(lexical(picked).withColumn("fold", fold), "urls")
    own = folds.select("suffix", "fold", F.col("blocked").alias("own_blocked"), F.col("seen").alias("own_seen"))
    others = sample.join(suffixes, "suffix").join(own, ["suffix", "fold"]).withColumns({
        "blocked": F.col("blocked") - F.col("own_blocked"), "seen": F.col("seen") - F.col("own_seen"),
    })
    known = _assembled(_rates(others, overall))
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=42).fit(known.select("features", "label"))
    return UrlModel(fitted, suffixes, overall)


def labelled_by_content(pages: DataFrame, terms: tuple[str, ...] = SEED_TERMS, least: int = LEAST_WORDS) -> DataFrame:
    """``url`` and ``label`` of every page with ``url`` and ``html``.

    The label is 1.0 if the page's text has one of the terms as a word, or fewer
    than ``least`` words outside menus, headers, footers, asides and forms.
    """
    shown = F.regexp_replace("html", HIDDEN, " ")
    named = F.regexp_like(F.regexp_replace(shown, "<[^>]*>", " "), F.lit(rf"(?i)\b({'|'.join(terms)})\b"))
    prose = F.regexp_replace(F.regexp_replace(shown, FRAME, " "), "<[^>]*>", " ")
    thin = F.regexp_count(prose, F.lit(r"\S+")) < least
    return pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", (named | thin).cast("double").alias("label"))


def judge_urls(
    urls: DataFrame, rules: dict[str, str], labelled: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` of each row.

    ``labelled`` has ``url`` and ``label`` (1.0: block).  ``block_probability``
    is null where a rule decided.  A null URL has an empty host and path and is
    judged by the model.  If all labels agree, so do the model's verdicts.
    """
    parts = urls.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda e, r: e.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    ruled = ruled.withColumn("verdict", verdict)
    # Labels may cost a look at every page, so they are made once.
    known = saved(labelled.select("url", "label"), "labels").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    kinds = known.agg(F.min("label"), F.max("label")).first()
    if kinds[0] == kinds[1]:
        scored = ruled.withColumn("block_probability", F.lit(kinds[0] or 0.0))
    else:
        scored = train(known).score(lexical(ruled))
    open_ = F.col("rule").isNull()
    return scored.select(
        "page_id", "host", "path", "rule",
        F.when(open_, F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")).otherwise(F.col("verdict")).alias("verdict"),
        F.when(open_, F.col("block_probability")).alias("block_probability"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every URL of the pages table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, RULES, labelled_by_content(pages))
