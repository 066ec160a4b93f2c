"""URL filtering with pattern rules that are looked up by their rarest literal token.

Each rule names the tokens that every URL it matches must hold. The rule is filed under the
one that the fewest URLs hold. A URL's own tokens fetch its candidate rules, and regular
expressions run only on those, so the cost does not grow with URLs times rules.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_table


#: Letters and digits are tokens of their own, so ``casino`` is one of ``casino777``.
TOKEN = "[a-z]+|[0-9]+"
#: Words before and after a spam word in hosts that are about the matter and do not sell it.
AGAINST = "anti|no|stop|block|against|report"
ABOUT = "education|learning|literacy|school|care|health|safety|prevention|addiction|help|filter|filters|blocker|research"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in ``.`` + host + path; a higher ``rank`` wins."""

    name: str | None
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host with all its subdomains, where the URL's path starts with ``path``.

    It outranks all shorter site rules and every pattern rule. ``path`` begins with ``/``.
    """
    # the last part of a path may go on in a URL, so only parts closed by a slash are tokens
    closed = path.rpartition("/")[0]
    tokens = tuple(re.findall(TOKEN, f"{host}/{closed}".lower()))
    return UrlRule(host + path, rf"^[^/]*\.{re.escape(host)}{re.escape(path)}", tokens, verdict, len(host + path))


def word_rule(phrase: str) -> UrlRule:
    """Block hosts that hold a word, or words joined by hyphens, with or without digits at its ends.

    Hosts that are about the matter, like ``anti-spam`` or ``adult-education``, do not count.
    """
    pattern = rf"^[^/]*(?<![a-z])(?<!\b(?:{AGAINST})-){phrase}(?![a-z])(?!-(?:{ABOUT})\b)"
    return UrlRule(None, pattern, tuple(phrase.split("-")), "block", 0)


SITE_RULES = [
    site_rule("net", "/", "block"),
    site_rule("example.net", "/en/", "allow"),
    site_rule("example.com", "/de/", "block"),
    site_rule("org", "/fr/", "allow"),
]
#: Words in the hosts of spam, by what these hosts offer.
SPAM_WORDS = {
    "advertising": "ads adserver adservers adserve adtrack adtracker adclick adclicks advert adverts popads popunder popunders"
    " ad-server ad-servers ad-track ad-tracker ad-tracking ad-click ad-clicks banner-exchange",
    "spam": "spam spammer spammers spamming linkfarm link-farm clickbait free-traffic buy-followers buy-backlinks",
    "gambling": "casino casinos bets betting sportsbet sportsbook sportsbooks bookmaker bookmakers poker roulette blackjack jackpot jackpots"
    " baccarat gambling slot-machine slot-machines online-slots free-spins",
    "adult": "adult adults porn porno porns pornography xxx sex sexy sexcam sexcams nude nudes erotic erotica escort escorts hentai milf camgirl"
    " camgirls webcam-girls",
    "pills": "pills viagra cialis levitra tramadol xanax steroids online-pharmacy cheap-pharmacy cheap-meds weight-loss-pill diet-pill",
    "loans": "payday paydayloan paydayloans quick-loan quick-loans instant-loan instant-loans cash-advance easy-money fast-cash get-rich",
    "fakes": "warez keygen keygens cracked-software replica-watch replica-watches replica-bags fake-id free-iphone",
}
SPAM_RULES = [word_rule(phrase) for phrases in SPAM_WORDS.values() for phrase in phrases.split()]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case and path of a URL; both empty without ``://`` or for a null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)([^?#]*)", 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def filter_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Judge every URL; returns page_id, host, path, rule and verdict, one row per input row.

    The matching rule of the highest rank decides, among equals the first by name; URLs that
    match none are allowed. ``rule`` is null for those and for rules without a name. A null
    URL has an empty host and path and is allowed. Other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    judged = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"), F.concat(F.lit("."), host, path).alias("site")
    )
    tokens = judged.select("site").distinct().select(
        "site", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("site"), F.lit(f"({TOKEN})"), 1))).alias("token")
    )
    schema = "rule string, pattern string, tokens array<string>, verdict string, rank int"
    table = spark.createDataFrame([astuple(rule) for rule in rules], schema)
    counts = tokens.groupBy("token").count()
    filed = (
        table.withColumn("token", F.explode("tokens"))
        .join(counts, "token", "left")
        .groupBy("rule", "pattern", "verdict", "rank")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token"))
    )
    best = (
        tokens.join(filed, "token")
        .where(F.expr("site rlike pattern"))
        .groupBy("site")
        .agg(F.min(F.struct(-F.col("rank"), F.col("rule"), F.col("verdict"))).alias("best"))
    )
    return judged.join(best, "site", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def url_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URLs of all pages by the site rules and the spam words."""
    return filter_urls(read_table(spark, source_dir, "pages"), SITE_RULES + SPAM_RULES)
